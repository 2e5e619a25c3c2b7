"""Ranking, calibration, classification and profit metrics for model scores, with arbitrary grouping.

Every exact metric is an aggregate over the score curve, a table with one row per distinct score. Tied rows
are therefore always treated equally, and no metric depends on row order.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stayline.functions.numbers import clamp, bucket_index, ceil_percent, safe_divide
from stayline.functions.risk import customer_value
from stayline.functions.sql import (
    balanced_sum,
    with_expressions,
    explode_rows,
    lit,
    aliased_columns,
)
from stayline.operators.ordering import with_running_aggregates
from stayline.settings import ECONOMICS, Economics

RANKING_METRICS = ("lift_at_10", "recall_at_20")
THRESHOLD_METRICS = ("precision_at_tau", "recall_at_tau", "f1_at_tau")
EVALUATION_METRICS = (
    "pr_auc",
    "roc_auc",
    "brier",
    *RANKING_METRICS,
    *THRESHOLD_METRICS,
    "expected_profit",
    "n_scores",
)
RELEASE_METRICS = (
    "roc_auc",
    "pr_auc",
    "brier",
    *RANKING_METRICS,
    *THRESHOLD_METRICS,
    "profit_per_1k",
)

# Inner edges of the ten score bins. They are double-precision products, so the third is slightly above 0.3.
SCORE_BINS = 10
BIN_EDGES = tuple(i * 0.1 for i in range(1, SCORE_BINS))


def is_probability(score: str) -> str:
    """Build a SQL predicate that checks a score is in [0, 1]. It is false or null for NaN and null scores."""
    return f"({score} >= 0 AND {score} <= 1)"


def filter_valid_scores(df: DataFrame, *score_cols: str) -> DataFrame:
    """Keep rows where ``y_true`` is 0 or 1 and all the given score columns are valid probabilities."""
    return df.filter(
        " AND ".join(["y_true IN (0, 1)", *map(is_probability, score_cols)])
    )


def stack_scores(
    df: DataFrame, score_cols: Mapping[str, str], name_col: str
) -> DataFrame:
    """Unpivot score columns into rows, with the score in ``prob`` and its ``score_cols`` key in ``name_col``."""
    other_cols = [column for column in df.columns if column not in ("prob", name_col)]
    return df.select(
        *other_cols,
        explode_rows(
            {name_col: lit(name), "prob": column} for name, column in score_cols.items()
        ),
    )


def score_counts(
    df: DataFrame, by: Sequence[str] = (), score: str = "prob", **extra: str
) -> DataFrame:
    """Count churners (``pos``) and non-churners (``neg``) per group and ``score``, plus any extra aggregates."""
    agg_cols = aliased_columns(
        pos="count_if(y_true = 1)", neg="count_if(y_true = 0)", **extra
    )
    return with_expressions(df, score=score).groupBy(*by, "score").agg(*agg_cols)


def score_curve(df: DataFrame, by: Sequence[str] = (), **extra: str) -> DataFrame:
    """Return ``score_counts`` of ``prob`` with cumulative (``cum_``) and total (``all_``) counts.

    Counts accumulate in descending score order, and ``cum_point`` is the rank of each distinct score.
    """
    counts = with_expressions(score_counts(df, by, **extra), point="1L")
    return with_running_aggregates(
        counts, by, ["score DESC"], sums=["pos", "neg", "point"]
    )


def evaluate(
    df: DataFrame,
    metrics: Sequence[str] = EVALUATION_METRICS,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Compute ``metrics`` for ``prob`` against ``y_true``, returning one row per non-empty group with ``n_rows``.

    Rows scoring at or above ``threshold`` count as contacted. Supported metrics are those in ``build_metric_exprs``,
    plus 'lift_at_<k>', 'recall_at_<k>' and 'percentile_<k>' for any integer percentage k from 1 to 100.
    Only 'profit_per_1k' requires ``monthly_charges``.
    """
    metric_exprs = build_metric_exprs(threshold, economics)
    agg_exprs = {
        name: metric_exprs.get(name) or _top_k_metric_expr(name)
        for name in ("n_rows", *metrics)
    }
    extra_aggs = (
        {"value": f"sum(if(y_true = 1, {customer_value(economics)}, 0))"}
        if "profit_per_1k" in metrics
        else {}
    )
    return (
        score_curve(df, by, **extra_aggs)
        .groupBy(*by)
        .agg(*aliased_columns(**agg_exprs))
        .filter("n_rows > 0")
    )


def build_metric_exprs(
    threshold: float = 0.5, economics: Economics = ECONOMICS
) -> dict[str, str]:
    """Build SQL aggregate expressions over a score curve, keyed by metric name.

    AUC metrics are null unless both classes are present. Other ratios are 0 when their denominator is zero.
    """

    def sum_contacted(expr: str) -> str:
        return f"sum(if(score >= {lit(threshold)}, {expr}, 0))"

    def divide_if_both_classes(numerator: str, denominator: str) -> str:
        return f"if(sum(pos) > 0 AND sum(neg) > 0, try_divide({numerator}, {denominator}), NULL)"

    def negative_log_expr(probability: str) -> str:
        return f"-ln(greatest({probability}, {lit(2.0**-52)}))"

    n_rows = "sum(pos + neg)"
    true_positives = sum_contacted("pos")
    n_contacted = sum_contacted("pos + neg")
    success_rate = lit(economics.success_rate)
    total_cost = f"{n_contacted} * {lit(float(economics.offer_cost))}"
    score_bin = bucket_index("score", BIN_EDGES)
    bin_errors = [
        f"abs(sum(if({score_bin} = {i}, (pos + neg) * score - pos, 0)))"
        for i in range(SCORE_BINS)
    ]
    return {
        "n_rows": n_rows,
        "n_churners": "sum(pos)",
        "n_scores": "count(*)",
        "base_rate": safe_divide("sum(pos)", n_rows),
        "pr_auc": divide_if_both_classes(
            f"sum(pos * {safe_divide('cum_pos', 'cum_pos + cum_neg')})", "sum(pos)"
        ),
        "roc_auc": divide_if_both_classes(
            "sum(neg * (cum_pos - pos / 2))", "double(sum(pos)) * sum(neg)"
        ),
        "brier": safe_divide(
            "sum(pos * pow(1 - score, 2) + neg * pow(score, 2))", n_rows
        ),
        "log_loss": safe_divide(
            f"sum(pos * {negative_log_expr('score')} + neg * {negative_log_expr('1 - score')})",
            n_rows,
        ),
        "ece": safe_divide(balanced_sum(bin_errors), n_rows),
        "selection_rate": safe_divide(n_contacted, n_rows),
        "false_positive_rate": safe_divide(sum_contacted("neg"), "sum(neg)"),
        "precision_at_tau": safe_divide(true_positives, n_contacted),
        "recall_at_tau": safe_divide(true_positives, "sum(pos)"),
        "f1_at_tau": safe_divide(f"2 * {true_positives}", f"{n_contacted} + sum(pos)"),
        "expected_profit": f"{true_positives} * {success_rate} * {lit(economics.flat_value)} - {total_cost}",
        "profit_per_1k": safe_divide(
            f"1000 * ({success_rate} * {sum_contacted('value')} - {total_cost})", n_rows
        ),
    }


def curve_points(df: DataFrame) -> DataFrame:
    """Return every point of the ROC and precision-recall curves of ``prob``, numbered by descending threshold."""
    return score_curve(df).select(
        *aliased_columns(
            point_no="cum_point",
            threshold="score",
            true_positives="cum_pos",
            false_positives="cum_neg",
            tpr=safe_divide("cum_pos", "all_pos"),
            fpr=safe_divide("cum_neg", "all_neg"),
            precision_at_tau=safe_divide("cum_pos", "cum_pos + cum_neg"),
        )
    )


def decile_gains(df: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift for the top 10%, 20%, ... 100% of rows by ``prob``."""
    deciles = range(1, 11)
    cutoffs = {
        f"cutoff_{decile}": f"max(if(cum_pos + cum_neg >= {_top_k_size_expr(10 * decile)}, score, NULL))"
        for decile in deciles
    }
    gains = {
        f"reached_{decile}": _top_k_churners_expr(10 * decile) for decile in deciles
    }
    totals = score_curve(df).agg(
        *aliased_columns(
            n_rows="sum(pos + neg)", n_churners="sum(pos)", **cutoffs, **gains
        )
    )
    decile_rows = explode_rows(
        {
            "decile": lit(decile),
            "n_top": ceil_percent("n_rows", 10 * decile),
            "cutoff": f"cutoff_{decile}",
            "expected_churners": f"reached_{decile}",
        }
        for decile in deciles
    )
    return with_expressions(
        totals.filter("n_rows > 0").select(decile_rows, "n_rows", "n_churners"),
        lift=safe_divide("expected_churners / n_top", "n_churners / n_rows"),
        recall_at_k=safe_divide("expected_churners", "n_churners"),
    ).drop("n_rows", "n_churners")


def _top_k_size_expr(percent: int) -> str:
    return ceil_percent("all_pos + all_neg", percent)


def _top_k_churners_expr(percent: int) -> str:
    """Build SQL for the expected churners in the top ``percent`` of rows, prorating ties at the cutoff."""
    remaining_slots = f"{_top_k_size_expr(percent)} - (cum_pos + cum_neg - pos - neg)"
    return f"sum(pos * {clamp(safe_divide(remaining_slots, 'pos + neg'), '0D', '1D')})"


def _percentile_expr(percent: int) -> str:
    """Build SQL for a linearly interpolated score percentile. The score curve accumulates in descending order."""
    n_rows = "(all_pos + all_neg)"
    low, high = (
        f"max(if(cum_pos + cum_neg >= {n_rows} - (({n_rows} - 1) * {percent} + {rounding_offset}) div 100, score, NULL))"
        for rounding_offset in (0, 99)
    )
    return (
        f"({low} + ({high} - {low}) * ((sum(pos + neg) - 1) * {percent} % 100 / 100))"
    )


def _top_k_metric_expr(name: str) -> str:
    match = re.fullmatch(r"(lift_at|recall_at|percentile)_([1-9][0-9]?|100)", name)
    if not match:
        raise ValueError(f"Unknown measure {name!r}")
    metric_type, percent = match[1], int(match[2])
    if metric_type == "percentile":
        return _percentile_expr(percent)
    recall = safe_divide(_top_k_churners_expr(percent), "sum(pos)")
    selection_rate = safe_divide(
        ceil_percent("sum(pos + neg)", percent), "sum(pos + neg)"
    )
    return recall if metric_type == "recall_at" else safe_divide(recall, selection_rate)
