"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns. Nulls and edge cases are handled by the operators in ``stayline.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.llm.decontamination import drop_contaminated
from stayline.llm.language import filter_by_language, train_language_model
from stayline.llm.packing import pack_documents
from stayline.llm.queries import (
    LANGUAGE_VOCABULARY,
    PACKING_TOKENIZER,
    read_benchmark,
    read_documents,
)
from stayline.llm.secret_scan import redact_secrets
from stayline.llm.simhash import drop_near_duplicates
from stayline.llm.vocabulary import resolve_tokenizer_path
from stayline.runtime import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts with no letters or no confident match."""
    return filter_by_language(
        docs, train_language_model(docs, resolve_tokenizer_path(LANGUAGE_VOCABULARY))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id from each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(
        docs, read_benchmark(spark, sf_dir), shingle_words=5, min_containment=0.8
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for modified texts. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their ids, into 1,024-token sequences."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=1024
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage and reading it back."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
