"""Tests for word-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow as pa

from stayline.llm import substring_dedup
from stayline.llm.arrays import StringBuffer
from stayline.llm.queries import repeated_passages_report
from stayline.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    to_multiset,
)


def brute_force_dedup(rows, width):
    tokenized = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_rank = {}
    for _, rank, words in sorted(tokenized, key=lambda doc: doc[1]):
        for start in range(len(words) - width + 1):
            first_rank.setdefault(tuple(words[start : start + width]), rank)
    for doc_id, rank, words in tokenized:
        removed = set()
        for start in range(len(words) - width + 1):
            if first_rank[tuple(words[start : start + width])] < rank:
                removed.update(range(start, start + width))
        yield doc_id, len(words), len(removed), b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, width, **options):
    actual = [
        (
            row.doc_id,
            row.n_words,
            sum(end - start for start, end in row.spans),
            b" ".join(row.text.encode().split()),
        )
        for row in remove_repeated_passages(
            documents(spark, rows), window_words=width, **options
        ).collect()
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, width))


def test_edge_case_rows_and_window_size_boundary(spark):
    rows = [
        *edge_case_rows(),
        (2, f"B {random_text(1, 50)} B {random_text(2, 49)} B"),
        (
            1,
            f"A {random_text(1, 50).replace(' ', chr(10) + chr(9))} A {random_text(2, 49)} A",
        ),
        (3, random_text(1, 50).upper()),
        (4, f"{random_text(3, 60)} {random_text(3, 60)}"),
        (5, "la " * 20_000),
        (6, "la " * 51),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_dense_repeats(spark):
    rng = random.Random(0)
    rows = [
        (i % 30, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for i in range(40)
    ]
    assert_matches_brute_force(spark, rows, 8, minimiser_words=2)


def test_skewed_passage_split_across_buckets_matches_brute_force(sliced):
    hot_passage = random_text(4, 16)
    rows = [
        (
            n % 100,
            f"{random_text(n, 8)} {random_text(n // 2, 1)} {hot_passage} {random_text(n + 500, 8)} {hot_passage}",
        )
        for n in range(100, 220)
    ]
    assert_matches_brute_force(
        sliced, rows + rows[:3] + [(None, hot_passage)], 10, bucket_bytes=600
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "\tb  c d\n"), (2, " a\nb c\td  e\n\nf ")]
    result = (
        remove_repeated_passages(documents(spark, rows), window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, list(map(tuple, row.spans))) for row in result] == [
        (rows[0][1], []),
        (" a\ne\n\nf ", [(1, 4)]),
    ]


def test_hash_collisions_do_not_merge_windows(monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "scramble", lambda values: np.zeros(len(values), np.uint64)
    )
    windows = substring_dedup.SuperKmers(2, 1, 100).sort(
        StringBuffer.of(pa.array(["a b a b ", "b a c "]))
    )
    assert sorted(np.bincount(np.cumsum(windows.is_new))[1:]) == [1, 2, 2]


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 50)


def test_report_matches_brute_force(spark, small_dir):
    expected = [
        (*row[:3], hashlib.sha256(row[3]).hexdigest())
        for row in brute_force_dedup(read_rows(small_dir), 50)
    ]
    assert to_multiset(repeated_passages_report(spark, small_dir)) == to_multiset(
        expected
    )
