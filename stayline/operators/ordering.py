"""Ranks and running totals over groups of any size.

A window function sends each group to a single task, or the whole table when there is no grouping. Here rows are
range-partitioned on the group and sort keys together, so a large group spans consecutive partitions. Each
partition is processed independently and then offset by the aggregates of the preceding partitions.

Range boundaries are sampled and may differ between evaluations, so the partitions are materialized before
they are reused. The ``order_by`` columns must uniquely identify rows within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions.sql import with_expressions, aliased_columns
from stayline.runtime import fits_broadcast, materialize

SortOrder = Sequence[str]


def rank(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    rank_col: str,
    size: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``rank_col``, and optionally the group's row count as ``size``.

    ``order_by`` lists column names, each optionally followed by ``DESC``. The result is sorted by group and rank.
    Range partitioning reads its input twice, so materialize an input that is expensive to compute. Callers that
    know the row count can set ``num_partitions`` to control the parallelism of the sort.
    """
    sort_keys = _sort_columns([*by, *order_by])
    partitioned_df = (
        df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else df.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        with_expressions(
            sorted_df,
            _slice="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )

    partition_stats = indexed_df.groupBy(*by, "_slice").agg(
        *aliased_columns(_first="min(_row)", _rows="count(*)")
    )
    offsets = partition_stats.select(
        *by,
        "_slice",
        *aliased_columns(
            _shift=f"coalesce(sum(_rows) OVER ({_preceding_partitions_window(by)}), 0) - _first + 1",
            _size=f"sum(_rows) OVER ({_partition_by_clause(by)})",
        ),
    )
    # Ungrouped input has one offset per partition. Grouping adds one per group, so check the size before broadcasting.
    offsets = materialize(offsets) if by else offsets
    if not by or fits_broadcast(offsets):
        joined_df = _join_partition_summaries(indexed_df, F.broadcast(offsets), by)
    else:
        joined_df = _join_partition_summaries(
            indexed_df, offsets.hint("merge"), by
        ).orderBy("_row")
    output_exprs = {rank_col: "_row + _shift", **({size: "_size"} if size else {})}
    return with_expressions(joined_df, **output_exprs).drop(
        "_slice", "_row", "_shift", "_size"
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within each group.

    Each column ``c`` in ``sums`` adds ``cum_c``, the cumulative sum including the current row, and ``all_c``,
    the group total. Each column in ``maxima`` adds ``prior_c``, the maximum over the preceding rows; for a
    column that is non-decreasing in sort order, this is the previous non-null value.
    """
    partitioned_df = materialize(
        with_expressions(
            df.repartitionByRange(*_sort_columns([*by, *order_by])),
            _slice="spark_partition_id()",
        )
    )

    window_prefix = (
        _partition_by_clause([*by, "_slice"])
        + f" ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    running_exprs = {
        **{f"cum_{c}": f"sum({c}) OVER ({window_prefix} CURRENT ROW)" for c in sums},
        **{
            f"all_{c}": f"sum({c}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
            for c in sums
        },
        **{
            f"prior_{c}": f"max({c}) OVER ({window_prefix} 1 PRECEDING)" for c in maxima
        },
    }
    # If adaptive query execution coalesced the data into one partition, no further shuffle or offsets are needed.
    if (num_partitions := partitioned_df.rdd.getNumPartitions()) <= 1:
        return with_expressions(partitioned_df.coalesce(1), **running_exprs).drop(
            "_slice"
        )

    partition_stats = partitioned_df.groupBy(*by, "_slice").agg(
        *aliased_columns(
            **{c: f"sum({c})" for c in sums}, **{c: f"max({c})" for c in maxima}
        )
    )
    group_window = _partition_by_clause(by)
    preceding_window = _preceding_partitions_window(by)
    cross_partition_exprs = {
        **{f"_before_{c}": f"sum({c}) OVER ({preceding_window})" for c in sums},
        **{f"_all_{c}": f"sum({c}) OVER ({group_window})" for c in sums},
        **{f"_before_{c}": f"max({c}) OVER ({preceding_window})" for c in maxima},
        "_slices": f"count(*) OVER ({group_window})",
    }
    # Only a partition's first and last groups can span other partitions, so at most two rows per partition remain.
    offsets = partition_stats.select(
        *by, "_slice", *aliased_columns(**cross_partition_exprs)
    ).filter("_slices > 1")

    # Repartition by ID to keep one task per range; hashing the IDs would give some tasks several and others none.
    partial_aggs = with_expressions(
        partitioned_df.repartitionById(num_partitions, "_slice"), **running_exprs
    )
    return with_expressions(
        _join_partition_summaries(partial_aggs, F.broadcast(offsets), by),
        **{f"cum_{c}": f"cum_{c} + coalesce(_before_{c}, 0)" for c in sums},
        **{f"all_{c}": f"coalesce(_all_{c}, all_{c})" for c in sums},
        **{f"prior_{c}": f"greatest(prior_{c}, _before_{c})" for c in maxima},
    ).drop("_slice", *cross_partition_exprs)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For small limits, Spark's window group limit optimization prunes each group before the shuffle, which
    mitigates skew. Limits above its threshold fall back to the range-partitioned ``rank``.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(*by).orderBy(*_sort_columns(order_by))
            ),
        )
    else:
        ranked_df = rank(df, by, order_by, rank_col)
    return with_expressions(
        ranked_df.filter(f"{rank_col} <= {limit}"), **{rank_col: f"int({rank_col})"}
    )


def _sort_columns(order_by: SortOrder) -> list[Column]:
    return [
        F.desc(key.removesuffix(" DESC")) if key.endswith(" DESC") else F.col(key)
        for key in order_by
    ]


def _partition_by_clause(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


def _preceding_partitions_window(by: Sequence[str]) -> str:
    """Build a window spec over preceding partition summaries. A group has at most one per shuffle partition."""
    return f"{_partition_by_clause(by)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _join_partition_summaries(
    df: DataFrame, summaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join each row to the summary for its group and partition, using null-safe equality on the join keys."""
    key_aliases = {key: f"_twin_{key}" for key in (*by, "_slice")}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return df.join(
        summaries.withColumnsRenamed(key_aliases), F.expr(join_condition), "left"
    ).drop(*key_aliases.values())
