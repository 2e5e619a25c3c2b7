"""Drift metrics between a baseline population and any number of later groups, such as months or uploaded files.

Both sides are first aggregated to value counts. The baseline is never replicated per group, so the cost scales
with the sum of the two input sizes rather than their product.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.numbers import (
    clamp,
    bucket_index,
    finite,
    ceil_percent,
    safe_divide,
)
from stayline.functions.sql import (
    balanced_sum,
    array,
    with_expressions,
    explode_rows,
    lit,
    aliased_columns,
    struct,
)
from stayline.operators.metrics import evaluate, filter_valid_scores
from stayline.operators.ordering import with_running_aggregates
from stayline.operators.quantiles import (
    numeric_value_counts,
    ranked_values,
    string_value_counts,
    value_at_rank,
)
from stayline.runtime import run_concurrently, broadcast_if_small, materialize
from stayline.schema import CATEGORICAL_ATTRIBUTES, NUMERIC_ATTRIBUTES

PREDICTION_COLUMN = "prediction"

# A column is flagged as drifted at or above this distance.
DRIFT_DISTANCE_THRESHOLD = 0.1

# Minimum shares of drifted columns to recommend retraining and to flag dataset-level drift.
RETRAIN_DRIFT_SHARE = 0.30
DATASET_DRIFT_SHARE = 0.5

# A PR-AUC drop above this value also triggers a retraining recommendation.
MAX_PR_AUC_DROP = 0.05

# Lower bound on bin shares in the population stability index, so that empty bins give finite terms.
MIN_BIN_SHARE = 0.0001

# The churn label if it is 0 or 1, otherwise null.
VALID_LABEL_EXPR = "if(churn IN (0, 1), churn, NULL)"

# Grid sizing for the range join against the baseline CDF: baseline rows per cell and maximum number of cells.
_ROWS_PER_CELL, _MAX_CELLS = 16, 1 << 22


class ValueCounts(NamedTuple):
    """Value counts of a table's numeric and categorical columns, sufficient to compute drift."""

    numbers: DataFrame
    levels: DataFrame


def numeric_distances(
    current: DataFrame, baseline: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact Kolmogorov-Smirnov and Wasserstein distances per group and column.

    The Wasserstein distance is normalized by the baseline standard deviation.
    """
    return numeric_distances_from_counts(
        numeric_value_counts(current, columns, by),
        numeric_value_counts(baseline, columns),
        by,
    )


def numeric_distances_from_counts(
    current_counts: DataFrame, baseline_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``numeric_distances`` from value counts with columns ``column_name, value, n``.

    Let F be the baseline CDF, Q its inverse and I the integral of Q. A value x that spans the group's
    cumulative shares from u to v contributes the integral of |Q - x| from u to v, which is
    ``x (2w - u - v) + I(u) + I(v) - 2 I(w)`` with w = F(x) clamped to [u, v]. The I terms of adjacent values
    cancel unless the two CDFs cross between them, so I is looked up only at crossings.
    """
    group_cols = [*by, "column_name"]
    cdf_df = materialize(_with_baseline_cdf(current_counts, baseline_counts, by))
    baseline_cdf = cdf_df.filter("NOT is_current")
    current_values = cdf_df.filter("is_current").select(
        *group_cols, "value", "n", "n_reference", "f", "f_below", "i"
    )
    current_cdf = with_expressions(
        with_running_aggregates(
            current_values, group_cols, ["value"], sums=["n"], maxima=["f"]
        ),
        u="try_divide(cum_n - n, all_n)",
        v="try_divide(cum_n, all_n)",
    )
    crossing_cols = aliased_columns(
        crossing="if(u > 0 AND u BETWEEN prior_f AND f, u, NULL)"
    )
    agg_cols = aliased_columns(
        n="sum(n)",
        n_reference="max(n_reference)",
        gap="max(if(n > 0, greatest(abs(f - v), abs(f_below - u)), NULL))",
        area=f"sum(value * (2 * {clamp('f', 'u', 'v')} - u - v) - if(f BETWEEN u AND v, 2 * i, 0))",
    )
    partial_aggs = materialize(
        current_cdf.groupBy(*group_cols, *crossing_cols).agg(*agg_cols)
    )
    totals = (
        partial_aggs.unionByName(
            _compute_crossing_integrals(partial_aggs, baseline_cdf, by),
            allowMissingColumns=True,
        )
        .groupBy(*group_cols)
        .agg(
            *aliased_columns(
                n_reference="max(n_reference)",
                n_current="sum(n)",
                ks="max(gap)",
                area="sum(area)",
            )
        )
    )
    # One row per compared column, so it can be broadcast.
    moments = baseline_cdf.groupBy("column_name").agg(
        *aliased_columns(
            mean="max(mean)",
            deviation="sqrt(sum(base * pow(value - mean, 2)) / sum(base))",
        )
    )
    wasserstein_expr = "if(ks = 0, 0D, abs(area + mean) / greatest(deviation, 0.001D))"
    distances = with_expressions(
        totals.join(F.broadcast(moments), "column_name", "left"),
        wasserstein=wasserstein_expr,
    )
    return distances.select(
        *group_cols,
        "n_reference",
        "n_current",
        "ks",
        "wasserstein",
        *_drift_flag_columns("wasserstein"),
    )


def categorical_distances(
    current: DataFrame, baseline: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the Jensen-Shannon distance and Pearson's chi-square statistic per group and column, ignoring nulls."""
    return categorical_distances_from_counts(
        string_value_counts(current, columns, by),
        string_value_counts(baseline, columns),
        by,
    )


def categorical_distances_from_counts(
    current_counts: DataFrame, baseline_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``categorical_distances`` from value counts with columns ``column_name, value, n``.

    Categories present on only one side contribute to both statistics in proportion to their count. They are
    therefore collapsed into one bucket per side, so a column with many unmatched values costs no extra work.
    """
    group_cols = [*by, "column_name"]
    baseline_lookup = broadcast_if_small(
        baseline_counts.filter("n > 0").selectExpr("column_name", "value", "n AS base")
    )
    # One row per compared column, so it can be broadcast.
    baseline_totals = baseline_lookup.groupBy("column_name").agg(
        *aliased_columns(all_base="sum(base)")
    )
    category_counts = (
        current_counts.join(baseline_lookup, ["column_name", "value"], "left")
        .groupBy(*group_cols, F.expr("if(base IS NULL, NULL, value)"))
        .agg(
            *aliased_columns(
                n="sum(n)",
                base="coalesce(max(base), 0)",
                new="count_if(n > 0 AND base IS NULL)",
            )
        )
        .join(F.broadcast(baseline_totals), "column_name", "left")
    )
    shares = with_expressions(
        category_counts,
        p="try_divide(base, all_base)",
        q=f"try_divide(n, sum(n) OVER (PARTITION BY {', '.join(group_cols)}))",
    )
    divergence = " + ".join(
        f"{side} * coalesce(ln(try_divide(2 * {side}, p + q)), 0)" for side in "pq"
    )
    n_baseline = "max(all_base)"
    baseline_only_share = "((max(all_base) - sum(base)) / max(all_base))"
    weighted_squared_diff = f"sum(try_divide(pow(p - q, 2), base + n)) * {n_baseline}"
    distances = shares.groupBy(*group_cols).agg(
        *aliased_columns(
            n_current="sum(n)",
            n_new_levels="sum(new)",
            js_distance=f"sqrt(abs(sum({divergence}) + {baseline_only_share} * ln(2)) / 2)",
            chi_square=f"({weighted_squared_diff} + {baseline_only_share}) * sum(n)",
        )
    )
    return distances.select("*", *_drift_flag_columns("js_distance"))


def stability_index(
    current: DataFrame, baseline: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) per group and column, binned by exact baseline deciles."""
    baseline_bins = _compute_decile_bins(baseline, columns)
    bin_exprs, count_exprs, results = {}, {}, []
    for name in columns:
        edges, shares = baseline_bins.get(name, ([], []))
        bin_exprs[f"_{name}"] = (
            f"if({finite(name)} IS NULL, NULL, {bucket_index(name, edges, '>')})"
        )
        count_exprs[f"_{name}_all"] = f"count(_{name})"
        terms = []
        for bin_idx, share in enumerate(shares):
            count_exprs[f"_{name}_{bin_idx}"] = f"count_if(_{name} = {bin_idx})"
            actual = f"greatest({safe_divide(f'_{name}_{bin_idx}', f'_{name}_all')}, {lit(MIN_BIN_SHARE)})"
            expected = lit(max(share, MIN_BIN_SHARE))
            terms.append(f"({actual} - {expected}) * ln({actual} / {expected})")
        psi = (
            f"if(_{name}_all > 0, {balanced_sum(terms)}, NULL)"
            if terms
            else "double(NULL)"
        )
        size_exprs = {"n_current": f"_{name}_all", "n_bins": lit(len(edges) + 1)}
        results.append({"column_name": lit(name), **size_exprs, "psi": psi})
    return (
        with_expressions(current, **bin_exprs)
        .groupBy(*by)
        .agg(*aliased_columns(**count_exprs))
        .select(*by, explode_rows(results))
    )


def column_drift(
    current: DataFrame, baseline: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``distance`` and ``drifted`` per group for each attribute, label and prediction column in both inputs."""
    common_cols = set(current.columns) & set(baseline.columns)
    return column_drift_from_counts(
        count_column_values(current, common_cols, by),
        count_column_values(baseline, common_cols),
        by,
    )


def count_column_values(
    df: DataFrame, columns: Collection[str], by: Sequence[str] = ()
) -> ValueCounts:
    """Return value counts for the attribute, label and prediction columns listed in ``columns``."""
    labelled_df = (
        with_expressions(df, churn=VALID_LABEL_EXPR) if "churn" in columns else df
    )
    return ValueCounts(
        numeric_value_counts(
            df,
            [
                name
                for name in (*NUMERIC_ATTRIBUTES, PREDICTION_COLUMN)
                if name in columns
            ],
            by,
        ),
        string_value_counts(
            labelled_df,
            [name for name in (*CATEGORICAL_ATTRIBUTES, "churn") if name in columns],
            by,
        ),
    )


def column_drift_from_counts(
    current: ValueCounts, baseline: ValueCounts, by: Sequence[str]
) -> DataFrame:
    """Compute ``column_drift`` from value counts."""

    def select_statistic(distances: DataFrame, statistic: str) -> DataFrame:
        statistic_cols = aliased_columns(statistic=lit(statistic), distance=statistic)
        return distances.select(
            *by, "column_name", "n_current", *statistic_cols, "drifted"
        )

    numeric_drift, categorical_drift = run_concurrently(
        current.numbers.sparkSession,
        [
            lambda: select_statistic(
                numeric_distances_from_counts(current.numbers, baseline.numbers, by),
                "wasserstein",
            ),
            lambda: materialize(
                select_statistic(
                    categorical_distances_from_counts(
                        current.levels, baseline.levels, by
                    ),
                    "js_distance",
                )
            ),
        ],
    )
    return numeric_drift.union(categorical_drift)


def drift_summary(drift_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize ``column_drift`` per group, and recommend retraining where enough columns have drifted.

    Every row has a prediction, so the largest per-column count is the group's ``current_rows``.
    """
    summary = drift_df.groupBy(*by).agg(
        *aliased_columns(
            current_rows="max(n_current)",
            n_columns="int(count(distance))",
            n_drifted="int(count_if(drifted))",
            drifted_columns="sort_array(collect_list(if(drifted, column_name, NULL)))",
            share_drifted=safe_divide("count_if(drifted)", "count(distance)"),
            _prediction=f"max(if(column_name = '{PREDICTION_COLUMN}', distance, NULL))",
        )
    )
    return with_expressions(
        summary,
        dataset_drift=f"share_drifted >= {lit(DATASET_DRIFT_SHARE)}",
        retrain=f"share_drifted >= {lit(RETRAIN_DRIFT_SHARE)}",
        prediction_distance="_prediction",
    ).drop("_prediction")


def performance_drop(
    current: DataFrame, baseline: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's PR-AUC of ``prob`` against ``y_true`` and its drop from the baseline PR-AUC."""
    current_metrics, baseline_metrics = run_concurrently(
        current.sparkSession,
        [
            lambda: evaluate(filter_valid_scores(current), ["pr_auc"], by),
            lambda: evaluate(filter_valid_scores(baseline), ["pr_auc"]).first(),
        ],
    )
    baseline_pr_auc = (
        f"double({lit(baseline_metrics.pr_auc if baseline_metrics else None)})"
    )
    group_sizes = current.groupBy(*by).agg(*aliased_columns(n_records="count(*)"))
    return group_sizes.join(current_metrics, list(by), "left").select(
        *by,
        "n_records",
        *aliased_columns(
            n_labelled="coalesce(n_rows, 0)",
            reference_pr_auc=baseline_pr_auc,
            current_pr_auc="pr_auc",
            pr_auc_drop=f"{baseline_pr_auc} - pr_auc",
            retrain=f"coalesce({baseline_pr_auc} - pr_auc > {lit(MAX_PR_AUC_DROP)}, false)",
        ),
    )


def _drift_flag_columns(distance_col: str) -> list[Column]:
    return aliased_columns(
        drifted=f"coalesce({distance_col} >= {lit(DRIFT_DISTANCE_THRESHOLD)}, false)"
    )


def _with_baseline_cdf(
    current_counts: DataFrame, baseline_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sort both inputs together and add the baseline CDF F at and just below each value, and the integral I(F).

    Each baseline count is emitted twice: as ``base``, sorted before equal current values, and as ``below``, after them.
    """
    boundary_rows = explode_rows(
        [
            {"turn": "0", "base": "n", "mass": "value * n", "below": "0L"},
            {"turn": "2", "base": "0L", "mass": "0D", "below": "n"},
        ]
    )
    baseline_df = baseline_counts.filter("n > 0").select(
        "column_name", "value", boundary_rows
    )
    current_df = current_counts.select(
        *by,
        "column_name",
        "value",
        "n",
        *aliased_columns(turn="1", base="0L", mass="0D", below="0L"),
    )
    combined_df = baseline_df.unionByName(current_df, allowMissingColumns=True)
    cumulative_df = with_running_aggregates(
        combined_df,
        ["column_name"],
        ["value", "turn", *by],
        sums=["base", "mass", "below"],
    )
    return cumulative_df.filter("turn < 2").select(
        *by,
        *("column_name", "value", "n", "base"),
        *aliased_columns(
            is_current="turn = 1",
            n_reference="all_base",
            mean="try_divide(all_mass, all_base)",
            f="try_divide(cum_base, all_base)",
            f_below="try_divide(cum_below, all_base)",
            i="try_divide(cum_mass, all_base)",
        ),
    )


def _compute_crossing_integrals(
    partial_aggs: DataFrame, baseline_cdf: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``2 I(u)`` for each CDF crossing u from the baseline CDF step that contains it.

    Exploding each step into the grid cells it spans turns this range join into an equi-join.
    """

    def cell_index_expr(share: str) -> str:
        return f"floor({share} * least(n_reference div {_ROWS_PER_CELL}, {_MAX_CELLS}))"

    cells_expr = f"explode(sequence({cell_index_expr('f_below')}, {cell_index_expr('f')})) AS cell"
    exploded_steps = baseline_cdf.selectExpr(
        "column_name", "value", "f_below", "f", "i", cells_expr
    )
    crossings = with_expressions(
        partial_aggs.filter("crossing IS NOT NULL"), cell=cell_index_expr("crossing")
    )
    matched_df = crossings.join(exploded_steps, ["column_name", "cell"]).filter(
        "f_below <= crossing AND crossing < f"
    )
    return matched_df.selectExpr(
        *by, "column_name", "2 * (i - (f - crossing) * value) AS area"
    )


def _compute_decile_bins(
    baseline: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[list[float], list[float]]]:
    """Return the distinct decile edges and the share of values in each bin for every non-empty column."""
    ranks = [ceil_percent("all_n", percent) for percent in range(10, 100, 10)]
    deciles_expr = array(
        struct(
            edge=value_at_rank(rank), reached=f"min(if(cum_n >= {rank}, cum_n, NULL))"
        )
        for rank in ranks
    )
    deciles_df = (
        ranked_values(baseline, columns)
        .groupBy("column_name")
        .agg(*aliased_columns(n="sum(n)", deciles=deciles_expr))
    )
    bins = {}
    for name, total, deciles in deciles_df.filter("n > 0").collect():
        cum_counts = dict(deciles)
        bins[name] = (
            list(cum_counts),
            [
                (high - low) / total
                for low, high in pairwise([0, *cum_counts.values(), total])
            ],
        )
    return bins
