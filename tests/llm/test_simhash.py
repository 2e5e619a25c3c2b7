"""Test SimHash fingerprints, BK-trees, connected components and near-duplicate groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from stayline.llm.bk_tree import BKTree, build_tree
from stayline.llm.components import connected_components
from stayline.llm.queries import near_duplicates_report
from stayline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from stayline.runtime import create_local_df
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    to_multiset,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(rows, radius):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = {fp: {fp} for fp in fingerprints}
    for left in groups:
        for right in groups:
            if (left ^ right).bit_count() <= radius and groups[left] is not groups[
                right
            ]:
                groups.update(
                    dict.fromkeys(merged := groups[left] | groups[right], merged)
                )
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in groups[fp] and other_id is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def make_near_duplicates(count):
    words = random_text(1, 400).split()
    return [
        (n, " ".join([*words[:n], "changed", *words[n + 1 :]])) for n in range(count)
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.unique(
        rng.integers(0, 2**64, 300, np.uint64) & np.uint64(0xF0000000F00000FF)
    )
    fingerprints = np.append(fingerprints, [~fingerprints[0]])
    queries = np.append(fingerprints[::3], fingerprints[:50] ^ np.uint64(0x300))
    tree = BKTree.load(build_tree(fingerprints))
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert sorted(zip(*tree.within(queries, radius))) == list(map(tuple, expected))
    parents, distances = np.nonzero(tree.children)
    assert (
        np.bitwise_count(
            fingerprints[parents] ^ fingerprints[tree.children[parents, distances]]
        )
        == distances
    ).all()


def test_connected_components_handles_chain_star_and_self_loop(sliced):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7000, 7000),
        (100, 500),
    ]
    expected = [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in (*range(101, 200), 500)
    ]
    assert to_multiset(
        connected_components(create_local_df(sliced, edges, "a long, b long"))
    ) == to_multiset(expected)


@pytest.mark.parametrize("options", [{}, {"tree_size": 2, "broadcast_bytes": 0}])
def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark, options):
    rows = [*edge_case_rows(), *make_near_duplicates(150)]
    result = near_duplicate_groups(documents(spark, rows), **options).collect()
    assert to_multiset(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in result
    ) == to_multiset(brute_force_clusters(rows, 2))


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    a, b, c, d = (random_text(seed, 50) for seed in range(4))
    rows = [
        (3, a),
        (2, a),
        (2, a),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
        (5, d),
        (7, None),
        (6, " "),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(2, a), (None, b), (5, c), (5, d), (6, " ")]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_report_matches_brute_force(spark, small_dir):
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in brute_force_clusters(read_rows(small_dir), 2)
    ]
    assert to_multiset(near_duplicates_report(spark, small_dir)) == to_multiset(
        expected
    )
