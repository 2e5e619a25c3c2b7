"""Streaming jobs that score requests, aggregate daily counts and monitor drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import with_expressions
from stayline.models.linear import LinearEnsemble
from stayline.models.reasons import Explainer
from stayline.operators import serving
from stayline.operators.cleaning import clean_customers
from stayline.operators.drift import categorical_distances_from_counts
from stayline.operators.quantiles import string_value_counts
from stayline.runtime import cached, materialize
from stayline.schema import CATEGORICAL_ATTRIBUTES
from stayline.sources.requests import (
    BATCH,
    SINGLE,
    filter_by_endpoint,
    parse_request_records,
)
from stayline.sources.sinks import Output
from stayline.sources.tables import read_table
from stayline.streaming import runner
from stayline.streaming.tables import LATEST_AGG, AppendOnlyTable, MergedTable

RESPONSES_SCHEMA = (
    "request_id bigint, status int, customer_id string, churn_probability double, risk_tier string, "
    "top_reasons array<string>, model_version string"
)
REJECTED_REQUESTS_SCHEMA = "request_id bigint, violations array<string>, payload string"
DAILY_COUNTS_SCHEMA = (
    "request_day date, caller string, n_requests bigint, n_refused bigint, "
    "high_count bigint, medium_count bigint, low_count bigint, basis_points bigint"
)
DAILY_LEVELS_SCHEMA = "request_day date, column_name string, value string, n bigint"
DAILY_DRIFT_SCHEMA = "request_day date, column_name string, n_records bigint, js_distance double, drifted boolean"


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    files_per_increment: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score or reject each single-customer request exactly once.

    Appends to the ``answers`` and ``quarantine`` tables and returns all responses written so far.
    """
    explainer = Explainer.deployed(spark, data_dir, model_dir)
    requests_df = runner.read_stream(
        spark, data_dir, "score_requests", input_path, files_per_increment
    )
    output = Output.for_job(spark, output_dir, "stream_score_requests")
    responses_table = AppendOnlyTable(output, "answers", RESPONSES_SCHEMA)
    quarantine_table = AppendOnlyTable(output, "quarantine", REJECTED_REQUESTS_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = parse_request_records(
            batch_df.selectExpr("request_id", "endpoint", "payload", "payload AS sent")
        )
        responses_df = serving.build_single_responses(
            explainer.score(records_df), evidence={"payload": "sent"}
        )
        with cached(responses_df):
            responses_table.append(responses_df, batch_id)
            quarantine_table.append(
                responses_df.filter(f"status = {serving.REFUSED}"), batch_id
            )

    _run_deduplicated(
        filter_by_endpoint(requests_df, SINGLE), output, score_batch, poll_seconds
    )
    return responses_table.read()


def stream_daily_tier_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    files_per_increment: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily counts of requests, rejections and risk tiers for each caller.

    Late requests count towards the day they were sent. The counts are stored in the ``daily_tallies`` table.
    """
    model = LinearEnsemble.deployed(spark, data_dir, model_dir)
    requests_df = runner.read_stream(
        spark, data_dir, "score_requests", input_path, files_per_increment
    )
    output = Output.for_job(spark, output_dir, "stream_daily_tier_counts")
    keys = ["request_day", "caller"]
    counts_table = MergedTable(output, "daily_tallies", DAILY_COUNTS_SCHEMA, keys)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        records_df = parse_request_records(
            with_expressions(batch_df, caller="coalesce(caller, 'unknown')")
        )
        counts_table.merge(
            serving.aggregate_request_counts(model.score(records_df), keys), batch_id
        )

    _run_deduplicated(
        _select_dated_requests(requests_df), output, update_counts, poll_seconds
    )
    mean_expr = "try_divide(basis_points, high_count + medium_count + low_count) / 1e4D"
    return with_expressions(counts_table.read(), mean_probability=mean_expr).drop(
        "basis_points"
    )


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
    files_per_increment: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Compare the daily distribution of each categorical attribute in accepted records with the training snapshot.

    Only value counts are kept as state, in ``daily_levels``. They are used to recompute ``daily_drift`` for the
    days affected by each micro-batch.
    """
    baseline_df = materialize(
        string_value_counts(
            clean_customers(read_table(spark, data_dir, "subscribers")),
            CATEGORICAL_ATTRIBUTES,
        )
    )
    requests_df = runner.read_stream(
        spark, data_dir, "score_requests", input_path, files_per_increment
    )
    output = Output.for_job(spark, output_dir, "stream_daily_drift")
    counts_table = MergedTable(
        output,
        "daily_levels",
        DAILY_LEVELS_SCHEMA,
        ["request_day", "column_name", "value"],
    )
    drift_table = MergedTable(
        output,
        "daily_drift",
        DAILY_DRIFT_SCHEMA,
        ["request_day", "column_name"],
        LATEST_AGG,
    )

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        records_df = serving.filter_accepted_records(parse_request_records(batch_df))
        counts_table.merge(
            string_value_counts(
                records_df, CATEGORICAL_ATTRIBUTES, ["request_day"]
            ).drop("n_missing"),
            batch_id,
        )
        affected_counts_df = counts_table.read().join(
            batch_df.select("request_day").distinct(), "request_day", "left_semi"
        )
        distances_df = categorical_distances_from_counts(
            affected_counts_df, baseline_df, ["request_day"]
        )
        updates_df = distances_df.selectExpr(
            "request_day",
            "column_name",
            "n_current AS n_records",
            "js_distance",
            "drifted",
        )
        drift_table.merge(updates_df, batch_id)

    _run_deduplicated(
        _select_dated_requests(requests_df), output, update_drift, poll_seconds
    )
    return drift_table.read()


def _select_dated_requests(requests_df: DataFrame) -> DataFrame:
    return with_expressions(
        filter_by_endpoint(requests_df, SINGLE, BATCH).filter("sent_at IS NOT NULL"),
        request_day="date(sent_at)",
    )


def _run_deduplicated(
    requests_df: DataFrame,
    output: Output,
    handler: runner.BatchHandler,
    poll_seconds: int | None,
) -> None:
    runner.run(
        requests_df,
        output,
        runner.deduplicate_by_id(handler, output, "request_id"),
        poll_seconds,
    )


JOBS = (stream_score_requests, stream_daily_tier_counts, stream_daily_drift)
