"""Jobs for data ingestion, cleaning and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import with_expressions, lit
from stayline.operators import cleaning, quality
from stayline.plans import inputs
from stayline.runtime import cached, materialize, spread
from stayline.schema import ATTRIBUTES, SNAPSHOT_TYPES, UNKNOWN_ID
from stayline.sources.exports import (
    LOADED,
    MALFORMED,
    parse_export_lines,
    read_export_lines,
)
from stayline.sources.requests import list_violations, parse_request_records
from stayline.sources.sinks import Output
from stayline.sources.tables import read_table


def load_customer_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load raw CSV exports into a typed table and quarantine malformed lines.

    ``input_path`` may be CSV files or a Parquet table of their lines. Writes ``malformed_lines`` and
    ``subscribers``, so the output directory can be used as ``data_dir`` for downstream jobs.
    """
    lines = (
        read_export_lines(spark, input_path)
        if input_path
        else read_table(spark, data_dir, "export_lines")
    )
    parsed_lines = parse_export_lines(spread(lines, "file_name", "line_no"))
    # Cache so that each line is parsed once for both tables. Raw text is cached only for malformed lines.
    with cached(
        with_expressions(
            parsed_lines, line_text=f"if(outcome = '{MALFORMED}', line_text, NULL)"
        )
    ) as cached_lines:
        output_tables = Output.for_job(
            spark, output_dir, "load_customer_exports"
        ).tables(
            subscribers=cached_lines.filter(f"outcome = '{LOADED}'").select(
                "file_name", *SNAPSHOT_TYPES
            ),
            malformed_lines=cached_lines.filter(f"outcome = '{MALFORMED}'").select(
                "file_name", "line_no", "line_text"
            ),
        )
    return output_tables["subscribers"]


def validate_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the raw snapshot against its schema and data quality rules, returning one row per rule.

    Missing columns and type mismatches always fail the job. With ``strict``, so does any violation of severity 'error'.
    """
    snapshot = quality.validate_column_types(
        read_table(spark, data_dir, "subscribers", input_path), SNAPSHOT_TYPES
    )
    report = quality.build_rule_report(
        snapshot,
        [*quality.SNAPSHOT_RULES, quality.MIN_TOTAL_CHARGES_RULE],
        key="customer_id",
    )
    if strict:
        report = materialize(report)
        quality.enforce_rules(report)
    return report


def clean_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean and deduplicate the raw snapshot into one typed, complete row per customer.

    Rejected rows are written to ``quarantine`` with their rejection reasons. With ``strict``, an invalid label or a
    missing value fails the job instead.
    """
    snapshot = inputs.read_snapshot(spark, data_dir, input_path)
    if strict:
        cleaning.validate_snapshot_for_cleaning(snapshot)
    customers, rejected = cleaning.clean_and_quarantine(snapshot)
    Output.for_job(spark, output_dir, "clean_subscribers").table("quarantine", rejected)
    return customers


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customer IDs in the snapshot and flag those with conflicting rows."""
    return quality.find_duplicate_ids(inputs.read_snapshot(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per uploaded batch and column, and flag columns that are entirely missing in a batch."""
    return quality.count_missing_values(
        inputs.records(spark, data_dir), ("customer_id", *ATTRIBUTES), ["batch_id"]
    )


def quarantine_batch_records(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate uploaded records against the scoring rules and return the result for each record.

    Writes valid records to ``accepted``. Invalid records go to ``quarantine`` as is, with a ``violations`` column.
    """
    records = inputs.records(spark, data_dir, input_path)
    is_valid = quality.passes_rules(quality.SCORING_RULES)
    output_tables = Output.for_job(
        spark, output_dir, "quarantine_batch_records"
    ).tables(
        accepted=records.filter(is_valid).fillna({"customer_id": UNKNOWN_ID}),
        quarantine=quality.with_violations(
            records.filter(f"NOT {is_valid}"), quality.SCORING_RULES
        ),
    )
    id_columns = (
        "record_id",
        f"coalesce(customer_id, {lit(UNKNOWN_ID)}) AS customer_id",
    )
    rejected = output_tables["quarantine"].selectExpr(
        *id_columns, "false AS accepted", "violations"
    )
    return rejected.union(
        output_tables["accepted"].selectExpr(*id_columns, "true", "array()")
    )


def request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all validation rule violations in the logged scoring requests."""
    request_log = read_table(spark, data_dir, "score_requests").select(
        "request_id", "endpoint", "payload"
    )
    # The log may contain duplicates. Deduplicate the much smaller set of violations to avoid shuffling the payloads.
    return list_violations(parse_request_records(spread(request_log))).distinct()


def split_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdout customers who also appear in the training data. An empty result means no leakage was found."""
    tables = {
        name: read_table(spark, data_dir, f"{name}_scores")
        for name in ("holdout", "oof", "experiment")
    }
    return quality.count_keys_by_table(tables).filter(
        "holdout_rows > 0 AND oof_rows + experiment_rows > 0"
    )


JOBS = (
    load_customer_exports,
    validate_subscribers,
    clean_subscribers,
    duplicate_customer_ids,
    null_audit,
    quarantine_batch_records,
    request_violations,
    split_leakage_check,
)
