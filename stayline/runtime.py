"""Spark session utilities: shared storage, checkpointing, size-checked broadcasts and concurrent jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_BROADCAST_ROWS = 1_000_000
MAX_COLLECTED_ROWS = 100_000
MAX_CONCURRENT_JOBS = 12

_checkpoint_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Multi-stage jobs generate more classes than the default cache holds, causing repeated recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("stayline").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_codegen_limit(spark: SparkSession) -> None:
    """Cap generated methods at the JVM's 8,000-byte JIT limit, unless a limit is already configured.

    By default, whole-stage codegen fuses a wide projection, such as a model or a rule set, into a single method
    that exceeds this limit. The JVM then interprets it, which is about six times slower.
    """
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, "8000")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if shared_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="stayline-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/jobs/{job}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared directory, so it survives executor loss, and read it back."""
    path = resolve_output_dir(df.sparkSession, None, name)
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame of unknown size and add a join hint based on its row count.

    Small DataFrames are broadcast. Larger ones use a sort-merge join, where materializing first allows
    adaptive query execution to split skewed partitions on the other side.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def collect_small(df: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame, such as model weights or a report. Raise if it exceeds ``MAX_COLLECTED_ROWS``."""
    rows = df.limit(MAX_COLLECTED_ROWS + 1).collect()
    if len(rows) > MAX_COLLECTED_ROWS:
        raise ValueError(
            f"Expected at most {MAX_COLLECTED_ROWS:,} rows in {description}"
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so reading it requires no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def compute_task_count(spark: SparkSession, units: int, least: int, most: int) -> int:
    """Return a task count for ``units`` of work, aiming to use all cores with ``least`` to ``most`` units per task."""
    return max(1, math.ceil(units / most), min(get_parallelism(spark), units // least))


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether ``df`` has so few partitions that at least half the cores would be idle."""
    return df.rdd.getNumPartitions() * 2 <= get_parallelism(df.sparkSession)


def spread(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition an underpartitioned scan across all cores before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged. Passing a unique key avoids the
    local sort that Spark uses to make round-robin partitioning deterministic.
    """
    return (
        df.repartition(get_parallelism(df.sparkSession), *unique_key)
        if is_underpartitioned(df)
        else df
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
