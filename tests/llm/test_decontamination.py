"""Test contamination detection against a brute-force comparison of every document with every benchmark item."""

from __future__ import annotations

import random

import pytest
import regex

from stayline import runtime
from stayline.llm.decontamination import drop_contaminated, find_contamination
from stayline.llm.queries import contamination_report
from stayline.runtime import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    to_multiset,
    with_colliding_columns,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_contamination(rows, items, threshold=0.8):
    shingled_items = [(item_id, shingles(text)) for item_id, text in set(items)]
    for doc_id, text in set(rows):
        doc_shingles = shingles(text)
        for item_id, item_shingles in shingled_items:
            if (
                item_shingles
                and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
            ):
                yield doc_id, item_id, len(item_shingles), len(
                    item_shingles & doc_shingles
                ), len(item_shingles & doc_shingles) / len(item_shingles)


def benchmark(spark, items):
    return with_colliding_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


@pytest.mark.parametrize(
    ("threshold", "broadcast_rows"), [(0.8, 10_000), (0.3, 10_000), (0.8, 0)]
)
def test_partial_overlaps_match_brute_force_across_text_lengths(
    spark, monkeypatch, threshold, broadcast_rows
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    template = "which of the following statements is true"
    items = [
        (n, f"{template * (n % 2)} {random_text(n, rng.choice([5, 9, 14, 30, 200]))}")
        for n in range(50)
    ]
    rows = []
    for doc_id in range(200):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.5, 1.1))])
        rows.append(
            (
                doc_id,
                f"{random_text(1000 + doc_id, rng.choice([0, 10, 1500]))} {excerpt} {template}",
            )
        )
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), min_containment=threshold
    )
    assert (
        to_multiset(result)
        == to_multiset(brute_force_contamination(rows, items, threshold))
        != to_multiset([])
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    long_doc_suffix = " ".join(random_text(906, 40_000).split()[-14:])
    items = [
        (1, long_doc_suffix),
        (2, long_doc_suffix),
        (2, long_doc_suffix),
        (None, random_text(902, 20)),
        (3, random_text(903, 9)),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, "two, words"),
        (7, random_text(904, 3)),
        (8, random_text(905, 10)),
    ]
    result = find_contamination(
        documents(spark, edge_case_rows()), benchmark(spark, items)
    )
    assert to_multiset(result) == to_multiset(
        brute_force_contamination(edge_case_rows(), items)
    )


def test_drops_only_rows_at_or_above_threshold(spark):
    words = random_text(1, 14, "abcdef").split()
    clean_rows = [
        (2, " ".join(words[:11])),
        (1, "another text"),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    docs_df = documents(
        spark,
        [(1, ", ".join(words[:12]).upper()), (None, " ".join(words)), *clean_rows],
    )
    filtered_df = drop_contaminated(docs_df, benchmark(spark, [(1, " ".join(words))]))
    assert filtered_df.dtypes == docs_df.dtypes and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1


def test_contamination_report_matches_brute_force(spark, small_dir):
    expected = brute_force_contamination(
        read_rows(small_dir), read_rows(small_dir, "benchmark", ["item_id", "text"])
    )
    assert (
        to_multiset(contamination_report(spark, small_dir))
        == to_multiset(expected)
        != to_multiset([])
    )
