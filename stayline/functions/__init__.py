"""Row-level SQL expression builders.

These functions take and return Spark SQL strings, so a model with hundreds of terms needs one JVM call rather
than thousands and still benefits from code generation. Wrap a result in ``F.expr`` to get a ``Column``.
"""
