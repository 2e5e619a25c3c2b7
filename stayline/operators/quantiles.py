"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in a single task. This module counts and ranks them
across partitions, and the aggregate expressions below then select the required ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stayline.functions.numbers import finite
from stayline.functions.sql import array, with_expressions, lit, aliased_columns
from stayline.operators.ordering import with_running_aggregates


def value_counts(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the values of several named expressions of the same type in a single scan.

    The result has ``by``, ``column_name``, ``value``, ``n`` and ``n_missing``. Nulls form one row with ``n`` 0,
    so an all-null column still appears in the result.
    """
    unpivoted = df.selectExpr(
        *by, f"posexplode({array(columns.values())}) AS (_column, value)"
    )
    counts = unpivoted.groupBy(*by, "_column", "value").count()
    return counts.selectExpr(
        *by,
        f"{lit(list(columns))}[_column] AS column_name",
        "value",
        "if(value IS NULL, 0, count) AS n",
        "if(value IS NULL, count, 0) AS n_missing",
    )


def numeric_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_counts`` for numeric columns, treating NaN and infinities as missing."""
    return value_counts(df, {name: finite(name) for name in columns}, by)


def string_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``value_counts`` for columns cast to string, without normalisation."""
    return value_counts(df, {name: f"string({name})" for name in columns}, by)


def ranked_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``numeric_value_counts`` with the running count ``cum_n``, total ``all_n`` and column ``mean``."""
    counts = with_expressions(
        numeric_value_counts(df, columns, by), mass="coalesce(value * n, 0)"
    )
    ranked = with_running_aggregates(
        counts, [*by, "column_name"], ["value"], sums=["n", "mass"]
    )
    return with_expressions(ranked, mean="try_divide(all_mass, all_n)").drop(
        "mass", "cum_mass", "all_mass"
    )


def value_at_rank(rank: str) -> str:
    """Return a SQL aggregate over ``ranked_values`` for the value at a 1-based ascending rank."""
    return f"min(if(cum_n >= {rank}, value, NULL))"


def percentile(percent: int) -> str:
    """Return a SQL aggregate over ``ranked_values`` for a percentile, linearly interpolated between adjacent ranks."""
    low, high = (
        value_at_rank(f"((all_n - 1) * {percent} + {rounding_offset}) div 100 + 1")
        for rounding_offset in (0, 99)
    )
    return f"({low} + ({high} - {low}) * ((sum(n) - 1) * {percent} % 100 / 100))"


def squared_deviations() -> str:
    """Return a SQL aggregate over ``ranked_values`` for the sum of squared deviations from the mean."""
    return "if(min(value) = max(value), 0D, sum(n * pow(value - mean, 2)))"


def percentiles(
    df: DataFrame, column: str, percents: Mapping[str, int]
) -> dict[str, float]:
    """Return the named percentiles of a column, or an empty dict if it has no finite values."""
    row = (
        ranked_values(df, [column])
        .agg(*aliased_columns(**{name: percentile(p) for name, p in percents.items()}))
        .first()
    )
    return {name: value for name, value in row.asDict().items() if value is not None}
