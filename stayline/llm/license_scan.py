"""License detection by hashing normalized text. No Python code runs on the executors.

Normalization ignores case, whitespace, punctuation, list markers and copyright lines, and standardizes spelling
variants. The full document, its header comment, and each paragraph and line are hashed and joined against the
digests of known licenses. Matching is exact: a text that differs in any word does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_text,
    aggregate_for_join,
    text_or_empty,
)
from stayline.llm.known_licenses import known_digests, known_texts
from stayline.runtime import create_local_df, broadcast_if_small

# Maps words that are equivalent in license text to their canonical spelling.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "licencing": "licensing",
    "licencor": "licensor",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|[©\[<{]|\d{4})|©|\(c\)[ \t]*+\d{4})[^\n]*+"
_RIGHTS_RESERVED = rf"(?:\n{_LINE_PREFIX}all rights reserved[^\p{{L}}\p{{N}}\n]*+$)?"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]++\S)"
IGNORED_TEXT_PATTERN = (
    rf"(?md)^{_LINE_PREFIX}(?:{_COPYRIGHT}{_RIGHTS_RESERVED}|{_LIST_MARKER})"
)
HEADER_COMMENT_PATTERN = (
    r"\A(?:#![^\n]*+)?\s*+(/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:(?:#|//|--)[^\n]*+\n?+)++)"
)


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Detect the licenses declared in each document.

    ``known_licenses`` has the columns ``license`` and ``text`` and replaces the built-in list; its rows with a null
    name or no words are ignored. Null and empty documents match no license. Each row is matched on its own text,
    regardless of its id. Only digests are joined and only matches are shuffled.

    Returns one row per input row with ``doc_id``, ``licenses`` (sorted and deduplicated), and ``is_license``
    (whether the entire document is a known license text).
    """
    digests = (
        _built_in_digests(docs.sparkSession)
        if known_licenses is None
        else license_digests(known_licenses)
    )
    keyed_docs = select_keyed_text(docs)
    texts = F.array("text", F.regexp_extract("text", HEADER_COMMENT_PATTERN, 1))
    scopes = _with_canonical_lines(
        keyed_docs.select(*KEY_COLUMNS, F.posexplode(texts).alias("scope", "text"))
    )
    units = F.array_distinct(
        F.concat(F.array("lines"), F.split("lines", "\n\n"), F.split("lines", "\n"))
    )
    hashed = scopes.select(
        *KEY_COLUMNS, "scope", F.posexplode(units).alias("place", "unit")
    ).select(
        *KEY_COLUMNS,
        F.expr("scope = 0 AND place = 0").alias("is_whole"),
        _digest(F.col("unit")).alias("digest"),
    )
    matches = aggregate_for_join(
        hashed.join(broadcast_if_small(digests.distinct()), "digest"),
        KEY_COLUMNS,
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.max("is_whole").alias("is_license"),
    )
    return keyed_docs.join(matches, KEY_COLUMNS, "left").select(
        "doc_id",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.coalesce("is_license", F.lit(False)).alias("is_license"),
    )


def license_digests(licenses: DataFrame) -> DataFrame:
    """Return each non-null ``license`` with the SHA-256 ``digest`` of its normalized ``text``, if it has any words."""
    normalized = _with_canonical_lines(
        licenses.filter("license IS NOT NULL").select(
            "license", text_or_empty().alias("text")
        )
    )
    return normalized.filter(F.col("lines").rlike(r"[^\n]")).select(
        "license", _digest(F.col("lines")).alias("digest")
    )


def _built_in_digests(spark: SparkSession) -> DataFrame:
    text_digests = license_digests(
        create_local_df(spark, known_texts(), "license string, text string")
    )
    return text_digests.union(
        create_local_df(spark, known_digests(), "license string, digest binary")
    )


def _with_canonical_lines(df: DataFrame) -> DataFrame:
    """Add a ``lines`` column holding the normalized ``text``, reduced to letters, digits and newlines."""
    cleaned = F.replace(
        F.regexp_replace(F.lower("text"), IGNORED_TEXT_PATTERN, ""),
        F.lit("&"),
        F.lit(" and "),
    )
    spellings = F.create_map(
        *(F.lit(word) for pair in SPELLINGS.items() for word in pair)
    )
    normalized = F.transform(
        "words", lambda word: F.coalesce(F.try_element_at(spellings, word), word)
    )
    words = F.when(
        F.arrays_overlap("words", F.map_keys(spellings)), normalized
    ).otherwise(F.col("words"))
    tokenized = df.withColumn(
        "words", F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{N}]++|\n"), 0)
    )
    return tokenized.withColumn("lines", F.array_join(words, ""))


def _digest(lines: Column) -> Column:
    return F.unhex(F.sha2(F.replace(lines, F.lit("\n")), 256))
