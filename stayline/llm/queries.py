"""Reports that run each operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.decontamination import find_contamination
from stayline.llm.hash_forest import nearest_neighbours
from stayline.llm.language import identify_languages, train_language_model
from stayline.llm.license_scan import scan_licenses
from stayline.llm.packing import pack_documents
from stayline.llm.secret_scan import KINDS, PATTERNS, scan_secrets
from stayline.llm.simhash import near_duplicate_groups
from stayline.llm.substring_dedup import remove_repeated_passages
from stayline.llm.suffix_dedup import remove_repeated_bytes
from stayline.llm.token_counts import count_tokens
from stayline.llm.vocabulary import resolve_tokenizer_path
from stayline.runtime import spread
from stayline.sources.tables import table_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few splits to use all cores."""
    return spread(spark.read.parquet(table_path(sf_dir, "documents")))


def read_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_bytes_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the bytes removed per document as duplicate 400-byte substrings, and a digest of the remainder."""
    return remove_repeated_bytes(read_documents(spark, sf_dir), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secrets_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the counts and digest of each document's fixed-pattern matches, and the spans of all its secrets.

    A span covers the full match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        span = F.concat_ws(":", kind, start, end).alias("span")
        return F.struct(start, F.array_position(F.lit(list(KINDS)), kind), end, span)

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_counts_report(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds 2,048 tokens."""
    counts = count_tokens(
        read_documents(spark, sf_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_whole"
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    )


def packing_layout(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return pack_documents(
        read_documents(spark, sf_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    ).drop("ids")


def near_duplicates_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_documents(spark, sf_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the words removed per document as 50-word windows seen in earlier documents, and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(
        read_documents(spark, sf_dir), window_words=50
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def languages_report(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language using a model trained with 20% of the documents held out.

    A row with a null id belongs to neither split: it is excluded from training, and its ``held_out`` is null.
    """
    docs = read_documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(
        docs.filter(~held_out),
        resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir),
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def licenses_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses detected in each document as comma-separated SPDX identifiers."""
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "is_license",
    )


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


JOBS = (
    embedding_neighbours,
    repeated_bytes_report,
    secrets_report,
    token_counts_report,
    contamination_report,
    packing_layout,
    near_duplicates_report,
    repeated_passages_report,
    languages_report,
    licenses_report,
)
