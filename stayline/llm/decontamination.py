"""Find benchmark items in documents by size-partitioned MinHash containment search. No Python runs on executors.

The containment of an item in a document is the fraction of the item's distinct shingles that occur in the document.
Unlike Jaccard similarity, it does not decrease as the document grows.

1. Items and documents are partitioned into power-of-two size classes.
2. An item's MinHash signature is its smallest shingle hashes. Its size class sets the signature length: more than any
   item in the class may be missing, so a document that contains an item is guaranteed to match part of the signature.
3. A document's sketch is also its smallest shingle hashes, up to a ceiling set by its size class: the largest
   signature value among the item classes that documents of this size can contain.
4. Sketches are joined with signatures, and pairs that share enough values are verified against the actual shingles.

The search therefore has no false negatives, and verification removes all false positives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.corpus import (
    KEY_COLUMNS,
    nest_rows,
    select_keyed_text,
    row_key,
    aggregate_for_join,
    text_or_empty,
)
from stayline.runtime import fits_broadcast, broadcast_if_small, materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
NUM_SIZE_CLASSES = 32
# Signature values beyond the minimum; each one raises the required number of matches by one.
EXTRA_SIGNATURE_VALUES = 2
# A shingle shared by more items than this is template text, and is used in a signature only as a last resort.
TEMPLATE_ITEM_THRESHOLD = 16
# Approximate upper bound on the number of candidate items verified against a document at a time.
ITEM_BATCH_SIZE = 256
BITMAP_WORDS = 1 << 21


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Find every pair of a document and a benchmark item (``item_id``, ``text``) that it contains.

    Words are lower-cased runs of letters and digits. A text with fewer than ``shingle_words`` words is a single
    shingle, so such an item only matches documents with the same words. Null texts and texts without words match
    nothing. Null ids are reported as null. Rows are deduplicated by id and text; different texts with the same id
    are treated separately.

    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``.
    """
    pairs = _find_contained_items(
        select_keyed_text(docs), benchmark, shingle_words, min_containment
    )
    return pairs.select(
        "doc_id", "item_id", "item_shingles", "shared_shingles", "containment"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds an item, preserving all columns."""
    contaminated = (
        _find_contained_items(
            select_keyed_text(docs), benchmark, shingle_words, min_containment
        )
        .select(*KEY_COLUMNS)
        .distinct()
    )
    return (
        nest_rows(docs, *row_key())
        .join(broadcast_if_small(contaminated), KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word or more, and the containment must lie in (0, 1]"
        )
    # Deduplicate items by a digest of their words, so that each is searched for only once.
    tokenized = benchmark.select(
        F.col("item_id").cast("long"), _extract_words().alias("words")
    )
    tokenized = tokenized.withColumn(
        "item", F.unhex(F.md5(F.array_join("words", " ")))
    ).distinct()
    shingled = (
        tokenized.select("item", "words")
        .distinct()
        .select("item", _shingles(width).alias("shingles"))
    )
    items = materialize(shingled.withColumn("shingles", F.array_distinct("shingles")))

    candidates = materialize(
        _candidates(
            docs, materialize(_build_signatures(items, threshold)), width, threshold
        )
    )
    verified = _compute_containment(docs, candidates, items, width).filter(
        F.col("containment") >= threshold
    )
    return verified.join(tokenized.select("item", "item_id"), "item")


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _shingle_starts(width: int) -> Column:
    """Return the start index of each shingle in ``words``, or null if there are no words."""
    return F.when(
        F.size("words") > 0,
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0))),
    )


def _shingle(start: Column, width: int) -> Column:
    return F.concat_ws(
        " ", *(F.get("words", start + offset) for offset in range(width))
    )


def _shingles(width: int) -> Column:
    return F.transform(_shingle_starts(width), lambda start: _shingle(start, width))


def _size_class(size: Column) -> Column:
    """Return the size class, where class ``c`` covers sizes from ``2**c`` to ``2**(c + 1) - 1``."""
    return F.length(F.bin(size)) - 1


def _build_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per signature value, with the number of the item's values that a document must match."""

    def max_missing(size: Column) -> Column:
        return F.floor(size * (1 - threshold) + 1e-6)

    size = F.col("size")
    values = items.select(
        "item", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    values = values.select(
        "item",
        "size",
        _size_class(size).alias("size_class"),
        F.xxhash64("shingle").alias("value"),
    )
    template_flags = aggregate_for_join(
        values, ["value"], (F.count("*") > TEMPLATE_ITEM_THRESHOLD).alias("is_template")
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy("is_template", "value")
    )
    length = F.least(
        size,
        max_missing(F.pow(2, F.col("size_class") + 1) - 1) + 1 + EXTRA_SIGNATURE_VALUES,
    )
    signatures = (
        values.join(template_flags, "value")
        .withColumn("place", rank)
        .filter(F.col("place") <= length)
    )
    return signatures.select(
        "value",
        "item",
        "size_class",
        "place",
        (length - max_missing(size)).alias("needed"),
    )


def _candidates(
    docs: DataFrame, signatures: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the (row key, item) pairs whose sketch and signature share enough values."""
    max_hashes = signatures.groupBy("size_class").agg(F.max("value")).collect()
    ceilings = [
        max(
            (
                h
                for item_class, h in max_hashes
                if threshold * 2**item_class <= 2 ** (doc_class + 1)
            ),
            default=None,
        )
        for doc_class in range(NUM_SIZE_CLASSES)
    ]
    doc_class = _size_class(F.greatest(F.size("words") - width + 1, F.lit(1)))
    ceiling = F.get(F.array(*(F.lit(h).cast("long") for h in ceilings)), doc_class)
    sketches = (
        docs.select(*KEY_COLUMNS, _extract_words().alias("words"))
        .withColumn("ceiling", ceiling)
        .select("*", F.explode(_shingle_starts(width)).alias("start"))
        # Wrap the hash in explode() so that it is computed once and not re-evaluated for the filter.
        .select(
            *KEY_COLUMNS,
            "ceiling",
            F.explode(F.array(F.xxhash64(_shingle(F.col("start"), width)))).alias(
                "value"
            ),
        )
        .filter("value <= ceiling")
    )
    matches = _join_signatures(sketches, signatures).groupBy(
        *KEY_COLUMNS, "item", "needed"
    )
    return (
        matches.agg(F.count_distinct("place").alias("shared"))
        .filter("shared >= needed")
        .select(*KEY_COLUMNS, "item")
    )


def _join_signatures(sketches: DataFrame, signatures: DataFrame) -> DataFrame:
    """Join on ``value``. If the signatures are too large to broadcast, a bitmap prefilter reduces the shuffle."""
    if fits_broadcast(signatures):
        return sketches.join(F.broadcast(signatures), "value")
    word = F.expr(f"pmod(shiftright(value, 6), {BITMAP_WORDS}) AS word")
    bit = F.expr("shiftleft(1L, int(value & 63))")
    bitmap = signatures.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    filtered = (
        sketches.select("*", word)
        .join(F.broadcast(bitmap), "word")
        .filter(F.col("bits").bitwiseAND(bit) != 0)
    )
    return filtered.join(signatures.hint("merge"), "value")


def _compute_containment(
    docs: DataFrame, candidates: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Compute the exact containment of each candidate pair."""
    num_batches = max(1, math.ceil(items.count() / ITEM_BATCH_SIZE))
    item_batches = (
        candidates.join(items, "item")
        .groupBy(*KEY_COLUMNS, F.pmod(F.xxhash64("item"), num_batches).alias("lot"))
        .agg(F.collect_list(F.struct("item", "shingles")).alias("wanted"))
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_semi"
    ).dropDuplicates(KEY_COLUMNS)
    matched_shingles = F.array_intersect(_shingles(width), F.flatten("wanted.shingles"))
    return (
        candidate_docs.join(item_batches, KEY_COLUMNS)
        .select(*KEY_COLUMNS, "doc_id", "wanted", _extract_words().alias("words"))
        .select(*KEY_COLUMNS, "doc_id", "wanted", matched_shingles.alias("present"))
        .select(*KEY_COLUMNS, "doc_id", "present", F.inline("wanted"))
        .withColumn("item_shingles", F.size("shingles").cast("long"))
        .withColumn(
            "shared_shingles",
            F.size(F.array_intersect("present", "shingles")).cast("long"),
        )
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
        .drop("present", "shingles")
    )
