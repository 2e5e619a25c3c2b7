"""Shared helpers for corpus operators: row keys, text UDFs and intermediate DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.arrays import byte_lengths, chunk_slices

# Ids may be null or duplicated, so rows are joined on a non-null composite key: the id, with nulls sorted last,
# and a hash of the id and text. Only rows with the same id and text share a key.
KEY_COLUMNS = ["_id", "_variant"]
KEY_SCHEMA = "_id long, _variant long"
MAX_ID = 2**63 - 1

# Maximum bytes of text a task processes at a time. A larger document gets its own chunk.
CHUNK_BYTES = 4 << 20

T = TypeVar("T")
TextFunction = Callable[[pa.Array], dict]


def row_key(id_column: str = "doc_id") -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions from the id and text columns."""
    row_id = F.col(id_column).cast("long")
    row_hash = F.xxhash64(row_id, row_id.isNull(), text_or_empty())
    return [F.coalesce(row_id, F.lit(MAX_ID)).alias("_id"), row_hash.alias("_variant")]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_keyed_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select only the key, id and text columns."""
    return docs.select(
        *row_key(id_column),
        F.col(id_column).cast("long").alias(id_column),
        text_or_empty().alias("text"),
    )


def nest_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return docs.select(F.struct("*").alias("row"), *extra_columns)


def map_text(transform_factory: Callable[[], TextFunction], schema: str) -> Column:
    """Compute the columns of ``schema`` from ``text`` with an Arrow UDF, in bounded chunks and without a shuffle.

    Each task calls ``transform_factory`` once. The returned function maps an array of texts to one array per column.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for texts in batches:
            for chunk in chunk_slices(byte_lengths(texts), CHUNK_BYTES):
                yield pa.record_batch(transform(texts[chunk])).to_struct_array()

    # Spark does not push filters through a generator, so the UDF runs once regardless of how its columns are used.
    return F.inline(
        F.array(
            F.arrow_udf(process_batches, schema)(F.make_valid_utf8(text_or_empty()))
        )
    )


def broadcast_by_value(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a vocabulary or model whose size is independent of the corpus, and return a loader for tasks to call.

    Its classes are pickled by value, so executors do not need this package installed.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(keys).agg(...)`` for use as one side of a join on the same keys.

    Spark's skew join optimisation applies only if both sides come directly from a shuffle. Grouping on a struct of
    the keys forces a shuffle between this aggregation and the join.
    """
    aggregated_df = df.groupBy(F.struct(*keys).alias("_group")).agg(*aggregates)
    return aggregated_df.select("_group.*", *aggregated_df.columns[1:])


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
