"""Maintain the latest risk score for each customer as uploads, corrections and late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.risk import HAS_CUSTOMER_ID
from stayline.functions.sql import aliased_columns
from stayline.models.linear import LinearEnsemble
from stayline.sources.sinks import Output
from stayline.streaming import runner
from stayline.streaming.tables import MergedTable

CURRENT_RISK_SCHEMA = (
    "customer_id string, record_id bigint, batch_month date, received_at timestamp_ntz, "
    "churn_probability double, risk_tier string, model_version string, n_records bigint"
)

# The first three columns determine recency, so a late record for an older month never overwrites a newer month's.
_LATEST_RECORD_COLUMNS = (
    "batch_month",
    "received_at",
    "record_id",
    "churn_probability",
    "risk_tier",
    "model_version",
)
_UPSERT_AGGREGATES = {
    **{
        name: f"max(struct({', '.join(_LATEST_RECORD_COLUMNS)})).{name}"
        for name in _LATEST_RECORD_COLUMNS
    },
    "n_records": "sum(n_records)",
}


def upsert_current_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    files_per_increment: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert scored records into ``current_risk`` and return the table. Each micro-batch writes only its own rows."""
    model = LinearEnsemble.deployed(spark, data_dir, model_dir)
    records_df = runner.read_stream(
        spark, data_dir, "batch_records", input_path, files_per_increment
    )
    output = Output.for_job(spark, output_dir, "upsert_current_risk")
    return track_current_risk(records_df, model, output, poll_seconds)


def track_current_risk(
    records_df: DataFrame,
    model: LinearEnsemble,
    output: Output,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score any stream of records, deduplicate by ``record_id`` and upsert the results into ``current_risk``."""
    table = MergedTable(
        output, "current_risk", CURRENT_RISK_SCHEMA, ["customer_id"], _UPSERT_AGGREGATES
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.groupBy("customer_id").agg(*aliased_columns(**_UPSERT_AGGREGATES)),
            batch_id,
        )

    # Score first so that only a few narrow columns are shuffled.
    scored_df = model.score(records_df.filter(HAS_CUSTOMER_ID)).selectExpr(
        "customer_id", *_LATEST_RECORD_COLUMNS, "1L AS n_records"
    )
    runner.run(
        scored_df,
        output,
        runner.deduplicate_by_id(upsert_batch, output, "record_id"),
        poll_seconds,
    )
    return table.read().drop("received_at")


JOBS = (upsert_current_risk,)
