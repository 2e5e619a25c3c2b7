"""Monthly monitoring of the deployed model, with retraining on drift or performance degradation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stayline.functions.features import NON_PROTECTED_FEATURES, LEVELS
from stayline.functions.risk import rounded_probability
from stayline.functions.sql import with_expressions, aliased_columns, is_in
from stayline.models.linear import LinearEnsemble
from stayline.models.logistic import LogisticLearner, fit_and_validate
from stayline.models.publishing import publish_model
from stayline.models.validation import training_rows
from stayline.operators import campaign, drift, quality
from stayline.operators.cleaning import get_latest_records
from stayline.operators.metrics import evaluate
from stayline.operators.quantiles import numeric_value_counts, string_value_counts
from stayline.plans import inputs
from stayline.plans.monitoring import MONTH_KEYS, with_score_and_label, with_prediction
from stayline.runtime import (
    collect_small,
    run_concurrently,
    create_local_df,
    materialize,
    spread,
    stored,
)
from stayline.schema import CATEGORICAL_ATTRIBUTES, CUSTOMER_TYPES
from stayline.settings import ECONOMICS, FOLDS, SEED, Economics
from stayline.sources.sinks import Output

# Months evaluated per batch. Larger batches need fewer Spark jobs but waste more work if the model is replaced mid-batch.
_MONTHS_AT_ONCE = 6

_LOG_SCHEMA = (
    "batch_month date, model_version string, n_records bigint, n_labelled bigint, share_drifted double, "
    "reference_pr_auc double, current_pr_auc double, drift_trigger boolean, performance_trigger boolean, "
    "action string, n_training_rows bigint, n_invalid_rows bigint, n_late_records bigint, new_levels array<string>, "
    "incumbent_pr_auc double, candidate_pr_auc double, next_model_version string, next_threshold double"
)


class _RetrainResult(NamedTuple):
    """The retraining outcome for one month, as recorded in the retraining log."""

    action: str
    n_training_rows: int | None = None
    n_invalid_rows: int | None = None
    n_late_records: int | None = None
    new_levels: list[str] | None = None
    incumbent_pr_auc: float | None = None
    candidate_pr_auc: float | None = None


@dataclass(frozen=True)
class _Deployment:
    """A deployed model, its training data and its model directory."""

    model: LinearEnsemble
    baseline: DataFrame
    folder: str

    @cached_property
    def reference(self) -> tuple[DataFrame, drift.ValueCounts]:
        """Baseline scores and value counts, used as the reference for this model's monthly checks."""
        spark = self.baseline.sparkSession
        customers = spread(self.baseline, "customer_id")
        count_tasks = [
            partial(materialize, table)
            for table in drift.count_column_values(customers, customers.columns)
        ]
        scores, numeric_counts, categorical_counts = run_concurrently(
            spark, [partial(_scores, self.model, customers), *count_tasks]
        )
        return scores, drift.ValueCounts(
            numeric_counts.union(
                numeric_value_counts(scores, [drift.PREDICTION_COLUMN])
            ),
            categorical_counts,
        )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
    window_months: int = 3,
    new_level_share: float = 0.005,
    seed: int = SEED,
    offer_cost: float = ECONOMICS.offer_cost,
    success_rate: float = ECONOMICS.success_rate,
) -> DataFrame:
    """Process months in chronological order, retraining the model on drift or a drop in PR-AUC.

    Each month is evaluated with the model deployed at the time, against that model's training data. On a trigger, a
    candidate is fitted on each customer's latest labelled record from the last ``window_months`` months, using only
    records received by the end of the month. An undeclared categorical value becomes a new level if at least
    ``new_level_share`` of those customers have it; other invalid records are excluded and counted.

    The candidate gets its own threshold and is deployed from the next month, unless its out-of-fold PR-AUC on the
    month's customers is lower than the incumbent's. No model is trained on a month that it is later monitored on.

    Returns the retraining log, one row per month, with ``action`` set to 'kept', 'retrained', 'rejected', or
    'too_few_labels' if a fold would be missing a class. New models are published under ``models``, and
    ``deployed.json`` identifies the active one.
    """
    if window_months < 1 or not 0 < new_level_share <= 1:
        raise ValueError(
            "The window needs at least one month, and the share of a new level must lie in (0, 1]"
        )
    economics = Economics(offer_cost, success_rate)
    records = inputs.records(spark, data_dir)
    output = Output.for_job(spark, output_dir, "retrain_on_drift")
    initial_model = LinearEnsemble.deployed(spark, data_dir, model_dir)
    active_deployment = _Deployment(
        initial_model,
        stored(inputs.customers(spark, data_dir), "baseline"),
        model_dir or data_dir,
    )
    _write_deployment_metadata(active_deployment, output)
    months = sorted(
        row.batch_month
        for row in collect_small(records.select(*MONTH_KEYS).distinct(), "the months")
    )

    # Only predictions depend on the model, so compute the other value counts once for all months.
    counts = drift.count_column_values(records, CUSTOMER_TYPES, MONTH_KEYS)
    counts = drift.ValueCounts(
        *run_concurrently(spark, [partial(materialize, table) for table in counts])
    )

    log_rows = []
    while len(log_rows) < len(months):
        incumbent = active_deployment
        for check in _evaluate_monthly_triggers(
            incumbent, records, counts, months[len(log_rows) :][:_MONTHS_AT_ONCE]
        ):
            result, (month, *check_values) = _RetrainResult("kept"), check
            if check.drift_trigger or check.performance_trigger:
                window_df = _filter_months(
                    records, months[: len(log_rows) + 1][-window_months:]
                )
                result, model, customers = _retrain(
                    window_df, month, incumbent.model, new_level_share, economics, seed
                )
                if model:
                    version = f"{initial_model.version}-{month:%Y%m}"
                    active_deployment = _deploy(
                        replace(model, version=version),
                        customers,
                        output,
                        economics,
                        seed,
                    )
            next_model = active_deployment.model
            log_rows.append(
                (
                    month,
                    incumbent.model.version,
                    *check_values,
                    *result,
                    next_model.version,
                    next_model.threshold,
                )
            )
            if active_deployment is not incumbent:
                break
    return output.table(
        "retraining_log", create_local_df(spark, log_rows, _LOG_SCHEMA).coalesce(1)
    )


def _filter_months(records: DataFrame, months: Sequence[date]) -> DataFrame:
    return records.filter(F.col("batch_month").between(months[0], months[-1]))


def _scores(
    model: LinearEnsemble, rows: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Score the rows once for both triggers: drift uses the unrounded probability and PR-AUC the rounded one."""
    scores = stored(
        with_prediction(model, rows).selectExpr(
            *by, "churn AS y_true", drift.PREDICTION_COLUMN
        ),
        "scores",
    )
    return with_expressions(scores, prob=rounded_probability(drift.PREDICTION_COLUMN))


def _evaluate_monthly_triggers(
    deployment: _Deployment,
    records: DataFrame,
    counts: drift.ValueCounts,
    months: Sequence[date],
) -> list[Row]:
    """Evaluate the drift and performance triggers, returning one row per month in chronological order."""
    spark = records.sparkSession
    monthly_records = spread(_filter_months(records, months), "record_id")
    scoring_tasks = [
        lambda: _scores(deployment.model, monthly_records, MONTH_KEYS),
        lambda: deployment.reference,
    ]
    current, (baseline, baseline_counts) = run_concurrently(spark, scoring_tasks)
    numeric_counts, categorical_counts = (
        _filter_months(table, months) for table in counts
    )
    current_counts = drift.ValueCounts(
        numeric_counts.union(
            numeric_value_counts(current, [drift.PREDICTION_COLUMN], MONTH_KEYS)
        ),
        categorical_counts,
    )
    column_drift, performance = run_concurrently(
        spark,
        [
            lambda: drift.column_drift_from_counts(
                current_counts, baseline_counts, MONTH_KEYS
            ),
            lambda: materialize(drift.performance_drop(current, baseline, MONTH_KEYS)),
        ],
    )
    drift_summary = drift.drift_summary(column_drift, MONTH_KEYS).selectExpr(
        *MONTH_KEYS, "share_drifted", "retrain AS drift_trigger"
    )
    checks = performance.join(drift_summary, list(MONTH_KEYS)).selectExpr(
        *(
            *MONTH_KEYS,
            "n_records",
            "n_labelled",
            "share_drifted",
            "reference_pr_auc",
            "current_pr_auc",
        ),
        *("drift_trigger", "retrain AS performance_trigger"),
    )
    return sorted(checks.collect())


def _retrain(
    window_df: DataFrame,
    month: date,
    incumbent: LinearEnsemble,
    new_level_share: float,
    economics: Economics,
    seed: int,
) -> tuple[_RetrainResult, LinearEnsemble | None, DataFrame]:
    """Attempt retraining as of the end of ``month``; return the outcome, the model if accepted, and the training data."""
    spark = window_df.sparkSession
    labelled = window_df.filter("churn IN (0, 1)")
    is_on_time = F.col("received_at").cast("date") <= F.last_day(F.lit(month))
    latest_records = materialize(
        get_latest_records(labelled.filter(is_on_time)).select(
            "batch_month", *CUSTOMER_TYPES
        )
    )
    new_levels, n_late = run_concurrently(
        spark,
        [
            lambda: _find_new_levels(latest_records, new_level_share),
            labelled.filter(~is_on_time).count,
        ],
    )
    is_valid = quality.passes_rules(
        [
            _relax_rule(rule, new_levels.get(rule.column))
            for rule in quality.SCORING_RULES
        ]
    )
    counts = dict(
        latest_records.groupBy(*aliased_columns(label=f"if({is_valid}, churn, NULL)"))
        .count()
        .collect()
    )
    class_counts = [counts.get(label, 0) for label in (0, 1)]
    customers = latest_records.filter(is_valid)
    new_level_names = sorted(
        f"{name}={value}" for name, values in new_levels.items() for value in values
    )
    training_stats = (sum(class_counts), counts.get(None, 0), n_late, new_level_names)
    if min(class_counts) < FOLDS:
        return _RetrainResult("too_few_labels", *training_stats), None, customers

    learner = LogisticLearner(NON_PROTECTED_FEATURES, new_levels)
    candidate, oof_scores = fit_and_validate(
        training_rows(customers, seed), learner, incumbent.version
    )
    current_month_df = _filter_months(customers, [month])
    scores_by_model = {
        "incumbent": with_score_and_label(incumbent, current_month_df),
        "candidate": oof_scores.join(
            current_month_df.select("customer_id").hint("merge"), "customer_id"
        ),
    }
    evaluation_tasks = [
        lambda: _compute_pr_aucs(scores_by_model),
        lambda: campaign.find_threshold(oof_scores, economics),
    ]
    pr_aucs, threshold = run_concurrently(spark, evaluation_tasks)
    if None not in pr_aucs and pr_aucs[1] < pr_aucs[0]:
        return _RetrainResult("rejected", *training_stats, *pr_aucs), None, customers
    return (
        _RetrainResult("retrained", *training_stats, *pr_aucs),
        replace(candidate, threshold=round(threshold, 4)),
        customers,
    )


def _find_new_levels(customers: DataFrame, share: float) -> dict[str, list[str]]:
    """Find undeclared categorical values that occur in at least ``share`` of the rows and at least ``FOLDS`` rows.

    The minimum share limits the number of new levels.
    """
    min_count = max(share * customers.count(), FOLDS)
    new_levels = defaultdict(list)
    for row in collect_small(
        string_value_counts(customers, CATEGORICAL_ATTRIBUTES).filter(
            F.col("n") >= min_count
        ),
        "the common levels",
    ):
        if row.value not in LEVELS[row.column_name]:
            new_levels[row.column_name].append(row.value)
    return dict(new_levels)


def _relax_rule(rule: quality.Rule, values: Sequence[str] | None) -> quality.Rule:
    return (
        replace(
            rule,
            broken=f"{rule.broken} AND NOT {is_in(f'string({rule.column})', values)}",
        )
        if values
        else rule
    )


def _compute_pr_aucs(scores_by_model: Mapping[str, DataFrame]) -> list[float | None]:
    """Return each model's PR-AUC, or ``None`` if a class is missing from its scored rows."""
    first, second = (
        with_expressions(scores.select("y_true", "prob"), model=f"'{name}'")
        for name, scores in scores_by_model.items()
    )
    pr_auc_by_model = dict(
        evaluate(first.union(second), ["pr_auc"], ["model"])
        .select("model", "pr_auc")
        .collect()
    )
    return [pr_auc_by_model.get(name) for name in scores_by_model]


def _deploy(
    model: LinearEnsemble,
    customers: DataFrame,
    output: Output,
    economics: Economics,
    seed: int,
) -> _Deployment:
    model_output = output.subfolder(f"models/{model.version}")
    publish_model(model, model_output, seed, economics)
    deployment = _Deployment(
        model, customers.select(*CUSTOMER_TYPES), model_output.folder
    )
    _write_deployment_metadata(deployment, output)
    return deployment


def _write_deployment_metadata(deployment: _Deployment, output: Output) -> None:
    output.json(
        "deployed",
        {"model_version": deployment.model.version, "model_dir": deployment.folder},
    )


JOBS = (retrain_on_drift,)
