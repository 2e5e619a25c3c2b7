"""Batch jobs. Each is a function that takes ``(spark, data_dir)`` and returns its main result as a DataFrame.

``data_dir`` holds the tables in ``stayline.schema.TABLE_SCHEMAS`` as ``<name>.parquet``. Keyword arguments are
consistent across jobs: ``input_path`` overrides the main input table, ``model_dir`` overrides the deployed model, and
``output_dir`` is where tables and reports are written (by default, a new directory under ``spark.checkpoint.dir``).
"""
