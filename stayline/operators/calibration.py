"""Probability calibration diagnostics and calibration method selection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayline.functions.numbers import bucket_index, safe_divide
from stayline.functions.sql import with_expressions, explode_rows, lit, aliased_columns
from stayline.operators.metrics import (
    BIN_EDGES,
    SCORE_BINS,
    evaluate,
    is_probability,
    stack_scores,
    filter_valid_scores,
)

UNCALIBRATED = "uncalibrated"
METHOD_COLUMNS = {
    UNCALIBRATED: "prob_uncal",
    "sigmoid": "prob_sigmoid",
    "isotonic": "prob_isotonic",
}

# A calibration method may lose at most this much PR-AUC, and must keep enough distinct scores to rank a contact list.
MAX_PR_AUC_LOSS = 0.005
MIN_DISTINCT_SCORES = 200

# Brier scores closer than this count as equal.
MIN_BRIER_GAIN = 0.0001


def reliability_curve(scores: DataFrame) -> DataFrame:
    """Return the mean score and observed churn rate per method and non-empty bin. Bins include their upper edge."""
    binned_df = with_expressions(
        _stack_by_method(scores), bin_no=bucket_index("prob", BIN_EDGES, ">")
    )
    return binned_df.groupBy("method", "bin_no").agg(
        *aliased_columns(
            n_rows="count(*)", mean_prob="avg(prob)", churn_rate="avg(y_true)"
        )
    )


def score_histogram(scores: DataFrame) -> DataFrame:
    """Return the score count and density per method and bin, including unlabelled rows. Bins include their lower edge."""
    bin_exprs = {
        method: f"if({is_probability(column)}, {bucket_index(column, BIN_EDGES)}, NULL)"
        for method, column in METHOD_COLUMNS.items()
    }
    method_bins = [
        (method, bin_no) for method in bin_exprs for bin_no in range(SCORE_BINS)
    ]
    count_exprs = {
        f"{method}_{bin_no}": f"count_if({method} = {bin_no})"
        for method, bin_no in method_bins
    }
    totals = scores.select(*aliased_columns(**bin_exprs)).agg(
        *aliased_columns(
            **count_exprs, **{method: f"count({method})" for method in bin_exprs}
        )
    )
    return totals.select(
        explode_rows(
            {
                "method": lit(method),
                "bin_no": lit(bin_no),
                "n_rows": f"{method}_{bin_no}",
                "density": safe_divide(f"{SCORE_BINS} * {method}_{bin_no}", method),
            }
            for method, bin_no in method_bins
        )
    )


def choose_method(scores: DataFrame) -> DataFrame:
    """Evaluate the three methods and mark the eligible one with the lowest Brier score as ``selected``."""
    metrics_df = evaluate(
        _stack_by_method(scores),
        ("brier", "pr_auc", "n_scores", "log_loss", "ece"),
        ["method"],
    )
    raw_pr_auc = f"max(if(method = '{UNCALIBRATED}', pr_auc, NULL)) OVER ()"
    preserves_ranking = f"{raw_pr_auc} - pr_auc <= {lit(MAX_PR_AUC_LOSS)} AND n_scores >= {MIN_DISTINCT_SCORES}"
    eligibility_df = with_expressions(
        metrics_df,
        eligible=f"coalesce(method != '{UNCALIBRATED}' AND {preserves_ranking}, false)",
    )
    best_method_expr = "(min(if(eligible, struct(brier, method), NULL)) OVER ()).method"
    return with_expressions(
        eligibility_df,
        selected=f"method = coalesce({best_method_expr}, '{UNCALIBRATED}')",
    ).drop("n_rows")


def compare_brier_scores(scores: DataFrame) -> DataFrame:
    """Check whether ``prob`` has a better Brier score than ``prob_uncal`` on the rows that have both."""
    brier_df = filter_valid_scores(scores, "prob", "prob_uncal").agg(
        *aliased_columns(
            n_rows="count(*)",
            brier_calibrated="avg(pow(prob - y_true, 2))",
            brier_uncalibrated="avg(pow(prob_uncal - y_true, 2))",
        )
    )
    gain_df = with_expressions(
        brier_df.filter("n_rows > 0"), gain="brier_uncalibrated - brier_calibrated"
    )
    verdict_expr = f"if(abs(gain) < {lit(MIN_BRIER_GAIN)}, 'no_gain', if(gain > 0, 'passed', 'failed'))"
    return with_expressions(gain_df, verdict=verdict_expr)


def _stack_by_method(scores: DataFrame) -> DataFrame:
    return stack_scores(
        filter_valid_scores(scores, *METHOD_COLUMNS.values()), METHOD_COLUMNS, "method"
    )
