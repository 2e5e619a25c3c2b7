"""Helpers for building Spark SQL expression strings and applying them to DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lit(value: object) -> str:
    """Render a Python value as a SQL literal: floats as doubles, mappings as structs, other collections as arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        # Escape dollar signs to prevent Spark's ${variable} substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, Mapping):
        return struct(**{name: lit(field) for name, field in value.items()})
    if isinstance(value, Iterable):
        return array(map(lit, value))
    raise TypeError(f"No SQL literal for {value!r}")


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an ``IN`` predicate that tests ``value`` against the Python values in ``choices``."""
    return f"({value} IN ({', '.join(map(lit, choices))}))"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum expressions as a balanced tree, because Spark is slow to analyse long chains."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"


def without_codegen(value: str) -> str:
    """Wrap ``value`` so that its projection is excluded from whole-stage code generation.

    A projection too large to compile as one method would otherwise force the upstream scan and downstream
    aggregation onto the slower fallback path too. The isolated projection is still compiled, as many small methods.
    """
    return f"transform(array({value}), same -> same)[0]"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, each aliased to its keyword."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_expressions(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each named by its keyword and computed from the existing columns of ``df``."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def select_output_columns(
    df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Drop temporary columns by selecting those of ``original_df``, then ``added_columns``, with names escaped."""
    output_columns = [
        *(name for name in original_df.columns if name not in added_columns),
        *added_columns,
    ]
    return df.selectExpr(*(f"`{name.replace('`', '``')}`" for name in output_columns))


def explode_rows(rows: Iterable[Mapping[str, str]]) -> Column:
    """Explode each input row into a fixed list of rows, given as mappings from column name to expression."""
    return F.expr(f"inline({array(struct(**row) for row in rows)})")
