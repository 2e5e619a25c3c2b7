"""Jobs that score uploaded files and batch requests with the deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.sql import with_expressions, select_output_columns
from stayline.models.linear import PREDICTION_COLUMNS, LinearEnsemble
from stayline.models.reasons import Explainer, reason_columns
from stayline.operators import campaign, serving
from stayline.operators.cleaning import parse_total_and_label
from stayline.operators.ordering import rank, top_n_per_group
from stayline.plans import inputs
from stayline.runtime import (
    run_concurrently,
    is_underpartitioned,
    broadcast_if_small,
    materialize,
    get_parallelism,
    spread,
)
from stayline.sources.requests import BATCH, filter_by_endpoint, parse_request_records
from stayline.sources.sinks import Output, collect_report_rows
from stayline.sources.tables import read_table

RISK_DESC_ORDER = ("churn_probability DESC", "record_id")

# Defaults for missing ID columns. Generated record IDs follow file order.
_UPLOAD_DEFAULTS = {
    "record_id": "monotonically_increasing_id() + 1",
    "customer_id": "string(NULL)",
}
_SUMMARY_COLUMNS = (
    "record_id",
    "customer_id",
    "churn_probability",
    "risk_tier",
    "contract",
    "monthly_charges",
)


def predict_churn_probability(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the deployed model's calibrated and uncalibrated churn probabilities for each uploaded record."""
    predictions = LinearEnsemble.deployed(spark, data_dir, model_dir).predict(
        inputs.read_records_to_score(spark, data_dir)
    )
    return predictions.select("record_id", "probability", "uncalibrated")


def score_batch_files(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
    top_n: int = 5,
) -> DataFrame:
    """Score uploaded customer files, add risk tiers and reasons, and rank the records within each batch.

    Each file without a ``batch_id`` is treated as one batch, numbered in path order. Writes ``scored.csv``, which
    includes the input columns and is sorted by batch and rank, and ``summary.json``, which contains the tier counts
    and the ``top_n`` highest-risk records.
    """
    explainer = Explainer.deployed(spark, data_dir, model_dir)
    uploads = spread(
        _with_ids(inputs.read_uploads(spark, data_dir, input_path)), "record_id"
    )
    # The model needs total_charges and churn as numbers, but the export must keep their raw values.
    raw_aliases = {
        name: f"_sent_{name}"
        for name in ("total_charges", "churn")
        if name in uploads.columns
    }
    scored = explainer.rate(
        parse_total_and_label(
            uploads.selectExpr(
                "*", *(f"{name} AS {alias}" for name, alias in raw_aliases.items())
            )
        )
    )
    # Shuffle only the numeric model outputs; add tier labels and reason text after ranking.
    pruned = with_expressions(scored, **raw_aliases).drop(
        *raw_aliases.values(), "risk_tier", "model_version", "_group_nos"
    )
    ranked = rank(materialize(pruned), ["batch_id"], RISK_DESC_ORDER, "risk_rank")
    reasons = reason_columns("sentences")
    explained = with_expressions(
        explainer.model.with_verdict(ranked), sentences=explainer.sentences()
    )
    ranked = select_output_columns(
        with_expressions(explained, **reasons),
        uploads,
        *PREDICTION_COLUMNS,
        *reasons,
        "risk_rank",
    )

    output = Output.for_job(spark, output_dir, "score_batch_files")
    sorted_by_risk = ranked.select("batch_id", *_SUMMARY_COLUMNS, *reasons).orderBy(
        F.desc("churn_probability"), "record_id"
    )
    tier_counts, top_records, _ = run_concurrently(
        spark,
        [
            lambda: collect_report_rows(campaign.tier_summary(ranked)),
            lambda: collect_report_rows(sorted_by_risk.limit(top_n)),
            lambda: output.csv("scored", ranked),
        ],
    )
    output.json(
        "summary",
        {
            "model_version": explainer.model.version,
            "tiers": tier_counts,
            "top_records": top_records,
        },
    )
    return ranked.select(
        "record_id",
        "batch_id",
        "customer_id",
        "churn_probability",
        "risk_tier",
        *reasons,
        "model_version",
        "risk_rank",
    )


def risk_tier_summary(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Count High, Medium and Low risk records in each uploaded batch."""
    return campaign.tier_summary(
        inputs.load_scored_records(spark, data_dir, model_dir), ["batch_id"]
    )


def top_risk_per_batch(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` highest-risk records in each uploaded batch."""
    scored = inputs.load_scored_records(spark, data_dir, model_dir)
    top_records = top_n_per_group(
        scored, ["batch_id"], RISK_DESC_ORDER, top_n, "risk_rank"
    )
    return top_records.select("batch_id", "risk_rank", *_SUMMARY_COLUMNS)


def answer_batch_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Respond to each batch request with ranked predictions and tier counts, or reject the entire request.

    Writes one JSON line per request to ``responses.jsonl``, and the errors of rejected requests to ``quarantine``.
    """
    request_log = filter_by_endpoint(
        read_table(spark, data_dir, "score_requests"), BATCH
    )
    requests = request_log.select("request_id", "endpoint", "payload").dropDuplicates(
        ["request_id"]
    )
    if is_underpartitioned(request_log):
        requests = requests.repartition(get_parallelism(spark), "request_id")
    explained = Explainer.deployed(spark, data_dir, model_dir).score(
        parse_request_records(requests)
    )
    responses = materialize(serving.build_batch_responses(explained))

    output = Output.for_job(spark, output_dir, "answer_batch_requests")
    rejected = responses.filter(f"status = {serving.REFUSED}").select(
        "request_id", "faults"
    )
    run_concurrently(
        spark,
        [
            lambda: output.json_lines("responses", responses),
            lambda: output.table("quarantine", rejected),
        ],
    )
    flattened = with_expressions(
        responses,
        customer_ids="predictions.customer_id",
        probabilities="predictions.churn_probability",
    )
    return flattened.drop("predictions", "faults")


def _with_ids(uploads: DataFrame) -> DataFrame:
    records = with_expressions(
        uploads,
        **{
            name: expr
            for name, expr in _UPLOAD_DEFAULTS.items()
            if name not in uploads.columns
        },
    )
    if "batch_id" in uploads.columns:
        return records
    file_column = F.col("_metadata.file_path").alias("_file")
    batch_ids = rank(uploads.select(file_column).distinct(), [], ["_file"], "batch_id")
    return (
        records.select("*", file_column)
        .join(broadcast_if_small(batch_ids), "_file")
        .drop("_file")
    )


JOBS = (
    predict_churn_probability,
    score_batch_files,
    risk_tier_summary,
    top_risk_per_batch,
    answer_batch_requests,
)
