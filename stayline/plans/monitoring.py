"""Jobs that monitor production data for feature, prediction and target drift from the training snapshot."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import with_expressions, aliased_columns
from stayline.models.linear import LinearEnsemble
from stayline.operators import drift
from stayline.operators.scenario import MarketShift, apply_market_shift
from stayline.plans import inputs
from stayline.runtime import run_concurrently, materialize, spread
from stayline.schema import CATEGORICAL_ATTRIBUTES, CUSTOMER_TYPES, NUMERIC_ATTRIBUTES
from stayline.settings import SEED
from stayline.sources.sinks import Output, collect_report_rows

MONTH_KEYS = ("batch_month",)


def numeric_drift(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute monthly drift from the training data for each numeric column and the model's predictions."""
    current, baseline = _score_current_and_baseline(spark, data_dir, model_dir)
    return drift.numeric_distances(
        current, baseline, (*NUMERIC_ATTRIBUTES, drift.PREDICTION_COLUMN), MONTH_KEYS
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly drift from the training data for each categorical column and the churn label."""
    current = with_expressions(
        inputs.records(spark, data_dir), churn=drift.VALID_LABEL_EXPR
    )
    return drift.categorical_distances(
        current,
        inputs.customers(spark, data_dir),
        (*CATEGORICAL_ATTRIBUTES, "churn"),
        MONTH_KEYS,
    )


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each numeric column, binned by training deciles."""
    return drift.stability_index(
        inputs.records(spark, data_dir),
        inputs.customers(spark, data_dir),
        NUMERIC_ATTRIBUTES,
        MONTH_KEYS,
    )


def prediction_drift_by_batch(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Flag uploaded batches with prediction or target drift from the training data."""
    records, customers = _score_current_and_baseline(spark, data_dir, model_dir)
    current, baseline = run_concurrently(
        spark,
        [
            lambda: materialize(
                records.select(
                    "batch_id",
                    drift.PREDICTION_COLUMN,
                    *aliased_columns(churn=drift.VALID_LABEL_EXPR),
                )
            ),
            lambda: materialize(customers.select(drift.PREDICTION_COLUMN, "churn")),
        ],
    )
    prediction_drift, target_drift = run_concurrently(
        spark,
        [
            lambda: drift.numeric_distances(
                current, baseline, [drift.PREDICTION_COLUMN], ["batch_id"]
            ),
            lambda: drift.categorical_distances(
                current, baseline, ["churn"], ["batch_id"]
            ),
        ],
    )
    batch_stats = current.groupBy("batch_id").agg(
        *aliased_columns(
            n_records="count(*)", mean_probability=f"avg({drift.PREDICTION_COLUMN})"
        )
    )
    prediction_columns = aliased_columns(
        prediction_distance="wasserstein", prediction_drifted="drifted"
    )
    target_columns = aliased_columns(
        n_labelled="n_current", target_distance="js_distance", target_drifted="drifted"
    )
    return batch_stats.join(
        prediction_drift.select("batch_id", *prediction_columns), "batch_id"
    ).join(target_drift.select("batch_id", *target_columns), "batch_id")


def performance_drop_trigger(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Recommend retraining for months in which the deployed model's PR-AUC is well below its training baseline."""
    model = LinearEnsemble.deployed(spark, data_dir, model_dir)
    current = inputs.read_records_to_score(spark, data_dir)
    baseline = inputs.customers(spark, data_dir)
    return drift.performance_drop(
        with_score_and_label(model, current),
        with_score_and_label(model, baseline),
        MONTH_KEYS,
    )


def drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    reference_path: str | None = None,
    current_path: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare each month's records with the training data, and recommend retraining if there is enough drift.

    Either input may be Parquet or CSV. Records without a ``batch_month`` are treated as one group. Writes the
    per-column results to ``column_drift`` and the returned summary to ``drift_summary.json``.
    """
    model, records = LinearEnsemble.deployed(
        spark, data_dir, model_dir
    ), inputs.records(spark, data_dir, current_path)
    if "batch_month" not in records.columns:
        records = with_expressions(records, batch_month="date(NULL)")
    customers = materialize(inputs.customers(spark, data_dir, reference_path))
    current, baseline = (
        with_prediction(model, spread(df)) for df in (records, customers)
    )
    output = Output.for_job(spark, output_dir, "drift_report")
    column_drift = output.table(
        "column_drift", drift.column_drift(current, baseline, MONTH_KEYS)
    )

    summary = drift.drift_summary(column_drift, MONTH_KEYS)
    report = summary.selectExpr(
        *MONTH_KEYS, f"{customers.count()}L AS reference_rows", *summary.columns[1:]
    )
    output.json("drift_summary", collect_report_rows(report.orderBy(*MONTH_KEYS)))
    return report


def market_shift_scenario(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    price_factor: float = MarketShift.price_factor,
    seed: int = SEED,
) -> DataFrame:
    """Simulate higher prices and lower customer commitment, and summarise the risk tier transitions.

    Writes the simulated data to ``shifted_customers`` as Parquet and CSV. Pass it to ``drift_report`` as
    ``current_path`` to check whether monitoring detects the shift.
    """
    model = LinearEnsemble.deployed(spark, data_dir, model_dir)
    baseline = model.score(inputs.customers(spark, data_dir, input_path)).select(
        *CUSTOMER_TYPES,
        *aliased_columns(
            probability_before="churn_probability", tier_before="risk_tier"
        ),
    )
    shifted = materialize(apply_market_shift(baseline, MarketShift(price_factor), seed))
    output = Output.for_job(spark, output_dir, "market_shift_scenario")
    customers = shifted.select(*CUSTOMER_TYPES)
    run_concurrently(
        spark,
        [
            partial(write, "shifted_customers", customers)
            for write in (output.table, output.csv)
        ],
    )
    transitions = model.score(shifted).groupBy(
        "tier_before", *aliased_columns(tier_after="risk_tier")
    )
    return transitions.agg(
        *aliased_columns(
            n_customers="count(*)",
            mean_probability_before="avg(probability_before)",
            mean_probability_after="avg(churn_probability)",
        )
    )


def with_prediction(model: LinearEnsemble, df: DataFrame) -> DataFrame:
    """Add the model's unrounded probability as ``drift.PREDICTION_COLUMN`` for the drift checks."""
    return (
        model.predict(df)
        .withColumnRenamed("probability", drift.PREDICTION_COLUMN)
        .drop("uncalibrated")
    )


def with_score_and_label(model: LinearEnsemble, df: DataFrame) -> DataFrame:
    """Add the model's reported probability as ``prob`` and the label as ``y_true`` for computing metrics."""
    return with_expressions(model.score(df), y_true="churn", prob="churn_probability")


def _score_current_and_baseline(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    model = LinearEnsemble.deployed(spark, data_dir, model_dir)
    records = inputs.read_records_to_score(spark, data_dir)
    customers = inputs.customers(spark, data_dir)
    return with_prediction(model, records), with_prediction(model, customers)


JOBS = (
    numeric_drift,
    categorical_drift,
    population_stability,
    prediction_drift_by_batch,
    performance_drop_trigger,
    drift_report,
    market_shift_scenario,
)
