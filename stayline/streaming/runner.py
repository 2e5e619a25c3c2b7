"""Read file streams and process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.sql import aliased_columns
from stayline.runtime import cached, get_parallelism, configure_codegen_limit
from stayline.schema import TABLE_SCHEMAS, to_ddl
from stayline.sources import files
from stayline.sources.sinks import Output
from stayline.sources.tables import is_parquet, table_path
from stayline.streaming.tables import MergedTable

BatchHandler = Callable[[DataFrame, int], None]

# Maximum number of ranges used to cover a micro-batch's IDs when looking up previously seen IDs.
ID_RANGES = 32


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    path: str | None = None,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Read table ``name``, or the Parquet files arriving at ``path``, as a stream with the table's declared schema."""
    configure_codegen_limit(spark)
    source_path = files.require_path(
        spark, path or table_path(data_dir, name), f"The stream of '{name}'"
    ).rstrip("/")
    if is_parquet(source_path):
        # The file source accepts a directory or a glob, but not a single file. This glob matches a file or a directory.
        source_path = f"{source_path[:-1]}[{source_path[-1]}]"
    options = {"maxFilesPerTrigger": files_per_increment} if files_per_increment else {}
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
        .options(**options)
        .parquet(source_path)
    )


def deduplicate_by_id(handle: BatchHandler, output: Output, key: str) -> BatchHandler:
    """Wrap a handler to process each integer ``key`` exactly once, however late a row or its duplicate arrives.

    IDs are stored in the ``seen_ids`` table rather than the state store. Each micro-batch reads only the ranges
    covering its own IDs and records its IDs last, so a retry after an interruption selects the same rows.
    """
    seen_ids_table = MergedTable(output, "seen_ids", "seen_id bigint", ["seen_id"])

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        if seen_ids_table.covers(batch_id):
            return
        deduplicated_df = batch_df.dropDuplicates([key])
        if not seen_ids_table.is_empty:
            seen_ids_df = seen_ids_table.read().filter(
                _id_range_predicate(batch_df, key, "seen_id")
            )
            deduplicated_df = deduplicated_df.join(
                seen_ids_df, F.col(key).eqNullSafe(F.col("seen_id")), "left_anti"
            )
        with cached(deduplicated_df):
            handle(deduplicated_df, batch_id)
            seen_ids_table.merge(
                deduplicated_df.select(F.col(key).alias("seen_id")), batch_id
            )

    return process_new_rows


def run(
    stream: DataFrame,
    output: Output,
    handle: BatchHandler,
    poll_seconds: int | None = None,
) -> None:
    """Call ``handle(batch_df, batch_id)`` for each micro-batch. An uncommitted batch is replayed on restart."""
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", output.path("progress")
    ).trigger(**trigger)
    # A cached micro-batch's shuffle partitions are not coalesced, and Spark's default of 200 ignores cluster size.
    spark = stream.sparkSession
    with _temporary_conf_defaults(
        spark, {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    ):
        query = writer.foreachBatch(handle).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _id_range_predicate(rows: DataFrame, key: str, column: str) -> str:
    """Build a predicate on ``column`` covering all IDs in ``rows`` with a few tight ranges, for Parquet pushdown."""
    min_id, max_id = rows.agg(F.min(key), F.max(key)).first()
    bucket_width = ((max_id or 0) - (min_id or 0)) // (ID_RANGES - 1) + 1
    ranges_df = (
        rows.filter(f"{key} IS NOT NULL")
        .groupBy(*aliased_columns(stretch=f"{key} div {bucket_width}"))
        .agg(F.min(key), F.max(key))
    )
    predicates = (
        f"{column} BETWEEN {lower}L AND {upper}L"
        for _, lower, upper in ranges_df.collect()
    )
    return " OR ".join([f"{column} IS NULL", *predicates])


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Queries copy the config at startup, so reverting is safe."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
