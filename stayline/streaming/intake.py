"""Streaming ingestion of customer exports, with data quality metrics per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import with_expressions, lit, aliased_columns
from stayline.operators.quality import SNAPSHOT_RULES, with_violations
from stayline.runtime import cached, spread
from stayline.schema import SNAPSHOT_TYPES, to_ddl
from stayline.settings import MIN_SNAPSHOT_ROWS
from stayline.sources.exports import LOADED, MALFORMED, SKIPPED, parse_export_lines
from stayline.sources.sinks import Output
from stayline.streaming import runner
from stayline.streaming.tables import AppendOnlyTable, MergedTable

CUSTOMERS_SCHEMA = f"file_name string, line_no bigint, {to_ddl(SNAPSHOT_TYPES)}"
REJECTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, line_text string, violations array<string>"
)
LEDGER_SCHEMA = "file_name string, n_skipped bigint, n_loaded bigint, n_malformed bigint, n_invalid bigint"

MALFORMED_LINE = "line:malformed"


def stream_export_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
    files_per_increment: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest export lines and return per-file quality metrics, flagging files with too few rows to be complete.

    Valid rows are appended to ``customers``; malformed lines and rows that fail validation go to ``quarantine``.
    A file's lines may arrive out of order and across any number of micro-batches.
    """
    lines_df = runner.read_stream(
        spark, data_dir, "export_lines", input_path, files_per_increment
    )
    output = Output.for_job(spark, output_dir, "stream_export_intake")
    customers_table = AppendOnlyTable(output, "customers", CUSTOMERS_SCHEMA)
    quarantine_table = AppendOnlyTable(output, "quarantine", REJECTED_LINES_SCHEMA)
    ledger_table = MergedTable(output, "ledger", LEDGER_SCHEMA, ["file_name"])

    violations_expr = f"CASE outcome WHEN '{LOADED}' THEN violations WHEN '{MALFORMED}' THEN {lit([MALFORMED_LINE])} END"
    count_exprs = {
        f"n_{outcome}": f"count_if(outcome = '{outcome}')"
        for outcome in (SKIPPED, LOADED, MALFORMED)
    }
    count_exprs["n_invalid"] = (
        f"count_if(outcome = '{LOADED}' AND array_size(violations) > 0)"
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_export_lines(spread(batch_df, "line_id"))
        with cached(
            with_expressions(
                with_violations(parsed_df, SNAPSHOT_RULES), violations=violations_expr
            )
        ) as validated_df:
            customers_table.append(
                validated_df.filter("array_size(violations) = 0"), batch_id
            )
            quarantine_table.append(
                validated_df.filter("array_size(violations) > 0"), batch_id
            )
            ledger_table.merge(
                validated_df.groupBy("file_name").agg(*aliased_columns(**count_exprs)),
                batch_id,
            )

    runner.run(lines_df, output, ingest_batch, poll_seconds)
    return with_expressions(
        ledger_table.read(), enough_rows=f"n_loaded >= {MIN_SNAPSHOT_ROWS}"
    )


JOBS = (stream_export_intake,)
