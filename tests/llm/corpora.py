"""Small synthetic test corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.runtime import create_local_df

Doc = tuple[int | None, str | None]

# Names of the operators' intermediate and output columns, used to test for name collisions.
COLLIDING_COLUMNS = (
    "_id _variant _group row twin spans shared words value item start length ids piece rank score fingerprint "
    "component_id lang_pred secrets redacted digest licenses n_tokens n_bytes shard block"
).split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(num_words)
    )


def edge_case_rows() -> list[Doc]:
    """Return rows covering nulls, blanks, duplicates, duplicate and extreme IDs, unusual characters and long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, random_text(901, 90)),
        (None, random_text(902, 90)),
        (9004, random_text(902, 90)),
        *[(9005, random_text(903, 120))] * 4,
        (9006, random_text(904, 80)),
        (9006, random_text(905, 80)),
        (-(2**63), "one"),
        (2**63 - 2, "TWO Words"),
        (
            9007,
            "İstanbul ΣΟΦΟΣ é     　\n漢字😀\x00 <|endoftext|>  <|startoftext|>x  it's\n\nA,b. ",
        ),
        (9008, random_text(906, 40_000)),
        (9009, "z" * 30_000),
        (9010, "12345 !!! ..."),
    ]


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame with three partitions and extra columns to expose name collisions."""
    return with_colliding_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS),
        F.lit(1).alias("dotted.name"),
    )


def read_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
