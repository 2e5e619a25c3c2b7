"""Tests for prefix-free suffix sorting and byte-level deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm.arrays import StringBuffer
from stayline.llm.prefix_free import PrefixFreeParser
from stayline.llm.queries import repeated_bytes_report
from stayline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    to_multiset,
)


def brute_force_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                is_duplicate[start : start + width] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(text), tuple(
            zip(boundaries[::2], boundaries[1::2])
        ), np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()


def assert_matches_brute_force(spark, rows, width, **options):
    result = remove_repeated_bytes(
        documents(spark, rows), min_bytes=width, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, width))


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=60), min_size=1, max_size=5),
    st.integers(1, 4),
    st.integers(1, 6),
)
def test_prefix_free_parser_sorts_suffixes_lexicographically(
    texts, trigger_bytes, spacing
):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    order = PrefixFreeParser(trigger_bytes, spacing).sort_suffixes(
        StringBuffer.of(pa.array(texts)), np.arange(len(suffixes))
    )
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_edge_case_rows_and_min_length_boundary(spark):
    ascii_text = random_text(1, 400, "abcdefgh")
    exact_length = ascii_text[:400]
    too_short = ascii_text[500:899]
    cross_document = ascii_text[1000:1500]
    rows = [
        *edge_case_rows(),
        (1, f"<{exact_length}>{too_short}1"),
        (2, f"[{exact_length}]{too_short}2"),
        (3, cross_document[:250]),
        (4, cross_document[250:]),
        (5, cross_document),
        (6, f"{random_text(2, 100)} between {random_text(2, 100)}"),
        (7, "ab" * 201),
        (8, "q" * 400),
        (9, random_text(3, 90) + "é"),
        (10, random_text(3, 90) + "è"),
    ]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize(
    ("width", "trigger_bytes", "spacing"), [(12, 2, 3), (9, 16, 1000)]
)
def test_dense_repeats(spark, width, trigger_bytes, spacing):
    rng = random.Random(width)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(40)
    ]
    assert_matches_brute_force(
        spark, rows, width, trigger_bytes=trigger_bytes, spacing=spacing
    )


def test_skewed_passage_split_across_shards_matches_brute_force(sliced):
    hot_passage = random_text(4, 20)
    rows = [
        (
            n,
            f"{random_text(n, 8)} {random_text(n // 2, 1)} {hot_passage} {random_text(n + 500, 8)}",
        )
        for n in range(100, 220)
    ]
    assert_matches_brute_force(
        sliced, rows, 60, trigger_bytes=4, spacing=12, shard_bytes=300
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def test_report_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_dedup(
            read_rows(small_dir), 400
        )
    ]
    assert to_multiset(repeated_bytes_report(spark, small_dir)) == to_multiset(expected)
