"""Check a model against the eight release objectives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from stayline.functions.sql import explode_rows, lit, aliased_columns, is_in
from stayline.operators import calibration, campaign, fairness
from stayline.operators.metrics import evaluate, filter_valid_scores
from stayline.runtime import run_concurrently, create_local_df
from stayline.settings import ECONOMICS, OPERATING_THRESHOLD, Economics

# Minimum required value of each holdout metric, compared at four decimal places.
METRIC_TARGETS = {
    "roc_auc": 0.84,
    "pr_auc": 0.62,
    "lift_at_10": 2.5,
    "recall_at_20": 0.50,
}

# In cross-validation the challenger must outperform the baseline by at least this much PR-AUC.
CHALLENGER, BASELINE = "boosted", "logistic_raw"
MIN_GAIN_OVER_BASELINE = 0.03

OBJECTIVES = (*METRIC_TARGETS, "beats_baseline", "calibration", "profit", "fairness")


def check_objectives(
    holdout: DataFrame,
    experiments: DataFrame,
    threshold: float = OPERATING_THRESHOLD,
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Return each objective's ``achieved`` value and ``status``. Objectives that cannot be computed count as failed."""
    tasks = [
        lambda: evaluate(filter_valid_scores(holdout, "prob"), list(METRIC_TARGETS)),
        lambda: check_non_ranking_objectives(
            holdout, experiments, threshold, economics
        ),
    ]
    return build_scorecard(*run_concurrently(holdout.sparkSession, tasks))


def check_non_ranking_objectives(
    holdout: DataFrame, experiments: DataFrame, threshold: float, economics: Economics
) -> DataFrame:
    """Return scorecard rows for the objectives that are not in ``METRIC_TARGETS``."""
    scores = filter_valid_scores(holdout, "prob")
    checks = [
        lambda: _check_gain_over_baseline(filter_valid_scores(experiments, "prob")),
        lambda: calibration.compare_brier_scores(holdout).select(
            *aliased_columns(**_row("calibration", "gain", "verdict"))
        ),
        lambda: _profit(scores, threshold, economics),
        lambda: _check_fairness(scores, threshold),
    ]
    return reduce(DataFrame.union, run_concurrently(holdout.sparkSession, checks))


def build_scorecard(holdout_metrics: DataFrame, other_checks: DataFrame) -> DataFrame:
    """Check holdout metrics against ``METRIC_TARGETS`` and add the results of ``check_non_ranking_objectives``."""
    rows = (
        _row(name, name, _status_expr(f"bround({name}, 4) >= {lit(target)}"))
        for name, target in METRIC_TARGETS.items()
    )
    checks = holdout_metrics.select(explode_rows(rows)).union(other_checks)
    all_objectives = create_local_df(
        holdout_metrics.sparkSession, zip(OBJECTIVES), "objective string"
    )
    return all_objectives.join(checks, "objective", "left").fillna({"status": "failed"})


def _check_gain_over_baseline(experiments: DataFrame) -> DataFrame:
    scores = experiments.filter(is_in("experiment", (CHALLENGER, BASELINE)))
    gain = " - ".join(
        f"avg(if(experiment = '{name}', pr_auc, NULL))"
        for name in (CHALLENGER, BASELINE)
    )
    row = _row(
        "beats_baseline", gain, _status_expr(f"{gain} >= {lit(MIN_GAIN_OVER_BASELINE)}")
    )
    return evaluate(scores, ["pr_auc"], ["experiment", "fold"]).agg(
        *aliased_columns(**row)
    )


def _profit(scores: DataFrame, threshold: float, economics: Economics) -> DataFrame:
    """Check that the model is more profitable than both naive baselines: contacting everyone and contacting no one."""
    cutoffs = {"model": threshold, "everyone": 0.0}
    totals = campaign.contact_totals(scores, list(cutoffs.values()), economics)
    model_profit, contact_all_profit = (
        f"max(if(strategy = '{name}', profit_per_1k, NULL))" for name in cutoffs
    )
    margin = f"{model_profit} - greatest({contact_all_profit}, 0)"
    row = _row("profit", margin, _status_expr(f"{margin} > 0"))
    return campaign.strategy_outcomes(totals, cutoffs, economics).agg(
        *aliased_columns(**row)
    )


def _check_fairness(scores: DataFrame, threshold: float) -> DataFrame:
    return fairness.check_recall_parity(scores, threshold).agg(
        *aliased_columns(**_row("fairness", "max(recall_gap)", "max(status)"))
    )


def _row(objective: str, achieved: str, status: str) -> dict[str, str]:
    return {"objective": lit(objective), "achieved": achieved, "status": status}


def _status_expr(condition: str) -> str:
    return f"if({condition}, 'passed', 'failed')"
