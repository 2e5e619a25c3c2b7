"""Jobs for measuring model fairness across customer subgroups and the cost of bias mitigation."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.features import ALL_FEATURES, NON_PROTECTED_FEATURES
from stayline.functions.sql import with_expressions, lit, aliased_columns, is_in
from stayline.models.linear import LinearEnsemble
from stayline.models.logistic import LogisticLearner
from stayline.models.trees import TreeLearner, load_settings
from stayline.models.validation import (
    calibrated_out_of_fold,
    out_of_fold,
    training_rows,
)
from stayline.operators import fairness
from stayline.plans import inputs
from stayline.plans.training import record_experiments
from stayline.runtime import run_concurrently, materialize
from stayline.settings import OPERATING_THRESHOLD, SEED
from stayline.sources.sinks import Output, collect_report_rows

# Calibrated ensemble members per audited model; fewer than in a release, since three mitigation options are trained.
AUDIT_MEMBERS = 3


def subgroup_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compute holdout metrics overall and for every demographic and business segment."""
    return fairness.compute_segment_metrics(
        inputs.holdout_scores(spark, data_dir), threshold
    )


def recall_parity_gate(
    spark: SparkSession, data_dir: str, *, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Check recall parity across gender and senior status on the holdout set."""
    return fairness.check_recall_parity(
        inputs.holdout_scores(spark, data_dir), threshold
    )


def mitigation_tradeoff(
    spark: SparkSession, data_dir: str, *, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compare recall gaps and profit across the stored mitigation options, and select one."""
    option_scores = inputs.experiment_scores(spark, data_dir).filter(
        is_in("experiment", fairness.MITIGATION_OPTIONS)
    )
    return fairness.choose_mitigation(
        with_expressions(option_scores, option_name="experiment"), threshold
    ).drop("n_customers")


def monthly_fairness_monitor(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Track monthly churn rate, contact rate and recall for protected groups under the deployed model."""
    model = LinearEnsemble.deployed(spark, data_dir, model_dir)
    scored = model.score(
        inputs.read_records_to_score(spark, data_dir).filter("churn IN (0, 1)")
    )
    outcomes = with_expressions(scored, y_true="churn", prob="churn_probability")
    return fairness.compute_group_rates(
        outcomes, ["batch_month"], model.threshold
    ).drop("precision_at_tau")


def ablate_protected_attributes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings_path: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Compute out-of-fold boosted tree scores for every customer, with and without gender and senior status.

    Metrics for both runs are written to ``fold_measures`` and ``cv_summary``.
    """
    settings = load_settings(spark, settings_path)
    learners = {
        "full": TreeLearner(settings, ALL_FEATURES, seed=seed),
        "blind": TreeLearner(settings, NON_PROTECTED_FEATURES, seed=seed),
    }
    scores = out_of_fold(
        training_rows(inputs.customers(spark, data_dir), seed), learners
    )
    record_experiments(
        Output.for_job(spark, output_dir, "ablate_protected_attributes"),
        scores,
        learners,
    )
    pivot_exprs = {
        f"prob_{name}": f"max(if(experiment = '{name}', prob, NULL))"
        for name in learners
    }
    return scores.groupBy("customer_id", "fold", *aliased_columns(churn="y_true")).agg(
        *aliased_columns(**pivot_exprs)
    )


def audit_fairness_options(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = OPERATING_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Retrain the calibrated logistic model for each mitigation option, and select the fairest at an acceptable cost.

    ``fairness_audit.json`` adds each protected group's churn rate, contact rate, precision and recall per option.
    """
    training_df = training_rows(
        inputs.customers(spark, data_dir), seed, parts=AUDIT_MEMBERS
    )

    def score_option(option_name: str, excluded_features: tuple[str, ...]) -> DataFrame:
        learner = LogisticLearner(ALL_FEATURES.without(*excluded_features))
        calibrated = calibrated_out_of_fold(
            training_df, learner, ["sigmoid"], AUDIT_MEMBERS
        )
        return materialize(
            with_expressions(
                calibrated.withColumnRenamed("prob_sigmoid", "prob"),
                option_name=lit(option_name),
            )
        )

    option_scores = run_concurrently(
        spark,
        [
            partial(score_option, *option)
            for option in fairness.MITIGATION_OPTIONS.items()
        ],
    )
    scores = reduce(DataFrame.union, option_scores)
    comparison = materialize(fairness.choose_mitigation(scores, threshold))
    comparison_rows = collect_report_rows(comparison, "option_name")
    group_rates = fairness.compute_group_rates(scores, ["option_name"], threshold)
    Output.for_job(spark, output_dir, "audit_fairness_options").json(
        "fairness_audit",
        {
            "threshold": threshold,
            "selected": next(
                row["option_name"] for row in comparison_rows if row["selected"]
            ),
            "options": comparison_rows,
            "groups": collect_report_rows(
                group_rates, "option_name", "attribute_name", "subgroup"
            ),
        },
    )
    return comparison


JOBS = (
    subgroup_metrics,
    recall_parity_gate,
    mitigation_tradeoff,
    monthly_fairness_monitor,
    ablate_protected_attributes,
    audit_fairness_options,
)
