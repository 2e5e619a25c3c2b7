"""Jobs for model evaluation on the holdout set."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.risk import risk_tier, rounded_probability
from stayline.functions.sql import with_expressions, explode_rows, lit, aliased_columns
from stayline.operators import bootstrap, campaign, errors, metrics, scorecard, sketches
from stayline.operators.ordering import rank
from stayline.plans import inputs
from stayline.runtime import run_concurrently, create_local_df, materialize
from stayline.settings import ECONOMICS, OPERATING_THRESHOLD, SEED, Economics
from stayline.sources.sinks import Output, collect_report_rows
from stayline.sources.tables import read_table

_MODEL_SCORE_COLUMNS = {"champion": "prob", "runner_up": "prob_runner_up"}
_ERROR_DETAIL_COLUMNS = (
    "customer_id",
    "prob",
    "tenure",
    "contract",
    "internet_service",
    "payment_method",
    "monthly_charges",
)


def metric_bundle(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    threshold: float = 0.5,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Compute exact values for the ten standard ranking, calibration, classification and profit metrics."""
    scores = inputs.holdout_scores(spark, data_dir, input_path)
    return metrics.evaluate(
        scores, threshold=threshold, economics=Economics(offer_cost, success_rate)
    )


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of the ROC and precision-recall curves."""
    return metrics.curve_points(inputs.holdout_scores(spark, data_dir))


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and churners captured per score decile, treating tied scores equally."""
    return metrics.decile_gains(inputs.holdout_scores(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC, PR-AUC and distinct counts for the three holdout score columns without sorting them."""
    score_columns = {name: name for name in ("prob", "prob_uncal", "prob_runner_up")}
    stacked = metrics.stack_scores(
        read_table(spark, data_dir, "holdout_scores"), score_columns, "score_column"
    )
    return sketches.estimate_ranking_metrics(
        metrics.filter_valid_scores(stacked, "prob"), "score_column"
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix at the threshold, and profile the customers in each cell."""
    return errors.compute_confusion_matrix(
        inputs.holdout_scores(spark, data_dir), threshold
    )


def error_analysis_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = OPERATING_THRESHOLD,
    top_n: int = 10,
) -> DataFrame:
    """List the most confident false positives and false negatives.

    Every holdout customer is written to ``typed_predictions`` with their predicted label and error type.
    """
    predictions = errors.with_error_types(
        inputs.holdout_scores(spark, data_dir).distinct(), threshold
    )
    output_table = Output.for_job(spark, output_dir, "error_analysis_report").table(
        "typed_predictions", predictions
    )
    return errors.get_most_confident_errors(output_table, top_n).select(
        "error_type", "error_rank", *_ERROR_DETAIL_COLUMNS
    )


def champion_vs_runner_up(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = OPERATING_THRESHOLD,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Compare the champion and runner-up models on the same holdout rows and at the same threshold."""
    return _compare_models(
        read_table(spark, data_dir, "holdout_scores"),
        threshold,
        Economics(offer_cost, success_rate),
    )


def objective_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = OPERATING_THRESHOLD,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Check the model against its eight release objectives."""
    holdout, experiments = (
        read_table(spark, data_dir, name)
        for name in ("holdout_scores", "experiment_scores")
    )
    return scorecard.check_objectives(
        holdout, experiments, threshold, Economics(offer_cost, success_rate)
    )


def export_holdout_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Export the held-out customers with probability, decision and tier to ``scored_holdout.csv``, riskiest first."""
    writer = Output.for_job(spark, output_dir, "export_holdout_scores")
    return write_ranked_holdout(
        read_table(spark, data_dir, "holdout_scores"), writer, threshold
    )


def write_ranked_holdout(
    holdout: DataFrame, writer: Output, threshold: float
) -> DataFrame:
    """Write the ``export_holdout_scores`` output. Predicted labels use the exact score; tiers use the rounded score."""
    passthrough_columns = ("customer_id", "y_true", "monthly_charges")
    scores = (
        holdout.filter(metrics.is_probability("prob"))
        .select(*passthrough_columns, "prob")
        .distinct()
    )
    rounded_prob = rounded_probability("prob")
    prediction_columns = aliased_columns(
        churn_probability=rounded_prob,
        churn_predicted=f"int(prob >= {lit(threshold)})",
        risk_tier=risk_tier(rounded_prob, threshold),
    )
    ranked = rank(
        scores.select(*passthrough_columns, *prediction_columns),
        [],
        ["churn_probability DESC", "customer_id"],
        "risk_rank",
    )
    writer.csv("scored_holdout", ranked)
    return ranked


def bootstrap_resample(
    spark: SparkSession,
    data_dir: str,
    *,
    replicates: int = bootstrap.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Resample the holdout customers with replacement, and compute churn rate and Brier score per replicate."""
    customers = (
        inputs.holdout_scores(spark, data_dir)
        .select("customer_id", "y_true", "prob")
        .distinct()
    )
    resampled = bootstrap.resample(
        with_expressions(customers, error="pow(prob - y_true, 2)"),
        "customer_id",
        replicates,
        seed,
    )
    return resampled.groupBy("replicate").agg(
        *aliased_columns(
            n_drawn="sum(draws)",
            n_distinct="count_if(draws > 0)",
            churn_rate="sum(draws * y_true) / nullif(sum(draws), 0)",
            brier="sum(draws * error) / nullif(sum(draws), 0)",
        )
    )


def final_holdout_report(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
    replicates: int = bootstrap.REPLICATES,
    seed: int = SEED,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Run the final holdout evaluation, reporting nine metrics with 95% bootstrap confidence intervals.

    The threshold is tuned on the out-of-fold scores to avoid leakage from the holdout set. Writes
    ``scored_holdout.csv`` and ``final_report.json``, which also covers the strategies, runner-up and scorecard.
    """
    economics = Economics(offer_cost, success_rate)
    holdout = read_table(spark, data_dir, "holdout_scores", input_path)
    experiments = read_table(spark, data_dir, "experiment_scores")
    threshold = (
        campaign.find_threshold(
            inputs.read_threshold_scores(spark, data_dir), economics
        )
        or OPERATING_THRESHOLD
    )
    writer = Output.for_job(spark, output_dir, "final_holdout_report")
    return write_final_report(
        holdout, experiments, writer, threshold, economics, replicates, seed
    )


def write_final_report(
    holdout: DataFrame,
    experiments: DataFrame,
    writer: Output,
    threshold: float,
    economics: Economics,
    replicates: int = bootstrap.REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute and write the ``final_holdout_report`` outputs at a given threshold."""
    spark = writer.spark
    scores = metrics.filter_valid_scores(holdout, "prob")
    cutoff_metrics = {
        name: f"percentile_{percent}"
        for name, percent in campaign.BUDGET_PERCENTILES.items()
    }

    def evaluate_metrics_and_strategies() -> tuple:
        """Compute point estimates, budget cutoffs and ranking metrics from one sort, then compare strategies."""
        metric_names = (
            "n_churners",
            *metrics.RELEASE_METRICS,
            *cutoff_metrics.values(),
        )
        metrics_df = metrics.evaluate(
            scores, metric_names, threshold=threshold, economics=economics
        )
        metrics_row = metrics_df.first()
        estimates = create_local_df(
            spark, [metrics_row] if metrics_row else [], metrics_df.schema
        )
        budget_cutoffs = (
            {name: metrics_row[metric] for name, metric in cutoff_metrics.items()}
            if metrics_row
            else {}
        )
        strategies = campaign.compare_strategies(
            scores, threshold, economics, budget_cutoffs
        )
        return metrics_row, estimates, collect_report_rows(strategies, "threshold")

    (
        (metrics_row, estimates, strategies),
        intervals,
        model_comparison,
        non_ranking_checks,
        _,
    ) = run_concurrently(
        spark,
        [
            evaluate_metrics_and_strategies,
            lambda: materialize(
                bootstrap.confidence_intervals(
                    scores, threshold, economics, replicates, seed
                )
            ),
            lambda: collect_report_rows(
                _compare_models(holdout, threshold, economics), "model_name"
            ),
            lambda: materialize(
                scorecard.check_non_ranking_objectives(
                    holdout, experiments, threshold, economics
                )
            ),
            lambda: write_ranked_holdout(holdout, writer, threshold),
        ],
    )
    objectives = collect_report_rows(
        scorecard.build_scorecard(estimates, non_ranking_checks), "objective"
    )
    unpivot_expr = explode_rows(
        {"metric": lit(name), "threshold": lit(threshold), "estimate": name}
        for name in metrics.RELEASE_METRICS
    )
    report = estimates.select(unpivot_expr).join(intervals, "metric", "left")
    writer.json(
        "final_report",
        {
            "threshold": threshold,
            "costs": asdict(economics),
            "counts": {
                name: metrics_row[name] if metrics_row else 0
                for name in ("n_rows", "n_churners")
            },
            "bootstrap": {"replicates": replicates, "seed": seed},
            "metrics": {
                row.pop("metric"): row
                for row in collect_report_rows(report.drop("threshold"), "metric")
            },
            "targeting_strategies": strategies,
            "champion_vs_runner_up": model_comparison,
            "objective_scorecard": objectives,
        },
    )
    return report


def _compare_models(
    holdout: DataFrame, threshold: float, economics: Economics
) -> DataFrame:
    stacked = metrics.stack_scores(
        metrics.filter_valid_scores(holdout, *_MODEL_SCORE_COLUMNS.values()),
        _MODEL_SCORE_COLUMNS,
        "model_name",
    )
    return metrics.evaluate(
        stacked, metrics.RELEASE_METRICS, ["model_name"], threshold, economics
    )


JOBS = (
    metric_bundle,
    roc_pr_curve,
    lift_by_decile,
    approx_ranking_metrics,
    confusion_matrix,
    error_analysis_report,
    champion_vs_runner_up,
    objective_scorecard,
    export_holdout_scores,
    bootstrap_resample,
    final_holdout_report,
)
