"""Approximate aggregates with known error bounds, computed from fixed-size sketches without sorting the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayline.functions.numbers import logit, safe_divide
from stayline.functions.risk import HAS_CUSTOMER_ID
from stayline.functions.sql import with_expressions, explode_rows, lit, aliased_columns
from stayline.operators import metrics
from stayline.runtime import materialize

ROC_AUC_TOLERANCE = 0.002
PR_AUC_TOLERANCE = 0.005

# Scores are binned on the log-odds scale, so bins are narrowest near 0 and 1. There are about 18,000 bins in total.
_BINS_PER_LOG_ODDS = 256
_PROBABILITY_EPSILON = 1e-15

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def approx_distinct_expr(value: str, where: str = "true") -> str:
    """Return a SQL aggregate for the HyperLogLog distinct count, with a standard error under 1%."""
    return (
        f"hll_sketch_estimate(hll_sketch_agg(if({where}, xxhash64({value}), NULL), 14))"
    )


def estimate_capacity_cutoffs(
    predictions: DataFrame, by: Sequence[str], capacities: Sequence[int]
) -> DataFrame:
    """Estimate each group's distinct customer count and its ``probability`` cutoff for each capacity percentage."""
    fractions = lit([1 - capacity / 100 for capacity in capacities])
    estimates = predictions.groupBy(*by).agg(
        *aliased_columns(
            n_records="count(*)",
            cutoffs=f"percentile_approx(probability, {fractions}, {_QUANTILE_ACCURACY})",
            n_customers=approx_distinct_expr("customer_id", HAS_CUSTOMER_ID),
        )
    )
    per_capacity = explode_rows(
        {
            "capacity_percent": lit(capacity),
            "n_records": "n_records",
            "cutoff": f"cutoffs[{i}]",
        }
        for i, capacity in enumerate(capacities)
    )
    return estimates.select(*by, per_capacity, "n_customers")


def estimate_ranking_metrics(df: DataFrame, by: str) -> DataFrame:
    """Estimate ROC-AUC, PR-AUC and the distinct count of ``prob`` per ``by`` group, within the tolerances above.

    AUCs are computed from a histogram, which also bounds the error from the unknown ordering within each bin.
    Groups whose scores are too concentrated to meet the tolerances fall back to exact evaluation.
    """
    metric_names = ("n_churners", "roc_auc", "pr_auc")
    binned = materialize(_compute_binned_auc(df, by, metric_names))
    estimates = binned.filter("certain").drop("certain")
    fallback_groups = binned.filter("NOT certain").select(by)
    if not fallback_groups.isEmpty():
        estimates = estimates.unionByName(
            metrics.evaluate(
                df.join(fallback_groups, by, "left_semi"), metric_names, [by]
            )
        )
    return estimates.join(
        df.groupBy(by).agg(*aliased_columns(n_scores=approx_distinct_expr("prob"))), by
    )


def _compute_binned_auc(
    df: DataFrame, by: str, metric_names: Sequence[str]
) -> DataFrame:
    score_bin = f"floor({logit('prob', _PROBABILITY_EPSILON)} * {_BINS_PER_LOG_ODDS})"
    bins = metrics.score_counts(df, [by], score_bin, mixed="min(prob) < max(prob)")
    window = f"OVER (PARTITION BY {by} ORDER BY score DESC)"
    curve = with_expressions(
        bins, cum_pos=f"sum(pos) {window}", cum_neg=f"sum(neg) {window}"
    )

    best_precision = safe_divide("cum_pos", "cum_pos + cum_neg - neg")
    worst_precision = safe_divide("cum_pos - pos + 1", "cum_pos - pos + 1 + cum_neg")
    roc_error_bound = safe_divide(
        "sum(if(mixed, double(pos) * neg / 2, 0))", "double(sum(pos)) * sum(neg)"
    )
    pr_error_bound = safe_divide(
        f"sum(if(mixed, pos * ({best_precision} - {worst_precision}), 0))", "sum(pos)"
    )
    metric_exprs = metrics.build_metric_exprs()
    return curve.groupBy(by).agg(
        *aliased_columns(
            **{name: metric_exprs[name] for name in ("n_rows", *metric_names)},
            certain=f"{roc_error_bound} <= {lit(ROC_AUC_TOLERANCE)} AND {pr_error_bound} <= {lit(PR_AUC_TOLERANCE)}",
        )
    )
