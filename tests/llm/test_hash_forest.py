"""Test the hash-prefix forest's approximate nearest-neighbour search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stayline.llm.hash_forest import ForestSettings, HashForest, nearest_neighbours
from stayline.llm.queries import embedding_neighbours
from stayline.runtime import create_local_df
from tests.llm.corpora import read_rows, with_colliding_columns


def table(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(result, rows, k):
    """Validate the ranks and scores of the returned neighbours, then return the mean recall@k."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    result_pdf = result.orderBy("rank").toPandas()
    recalls = []
    for query_id, query in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0]):
        scores = {
            vec_id: score
            for vec_id, score in zip(ids, (vectors * query).sum(axis=1))
            if vec_id != query_id
        }
        neighbours = result_pdf[result_pdf["query_id"] == query_id]
        assert (
            neighbours["rank"].tolist() == list(range(1, k + 1))
            and neighbours["score"].is_monotonic_decreasing
        )
        assert neighbours["score"].tolist() == pytest.approx(
            [scores[vec_id] for vec_id in neighbours["vec_id"]], rel=1e-12
        )
        recalls.append(
            len(
                set(sorted(scores, key=lambda i: (-scores[i], i))[:k])
                & set(neighbours["vec_id"])
            )
            / k
        )
    return np.mean(recalls)


def test_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (rng.standard_normal((6000, 32)) * rng.uniform(0.5, 2, (6000, 1))).tolist()
        )
    )
    vectors_df = table(spark, rows)
    settings = ForestSettings(shard_rows=3000, block_rows=200)
    assert (
        validate_and_compute_recall(
            nearest_neighbours(
                vectors_df.where("vec_id % 20 = 0"), vectors_df, 10, settings
            ),
            rows,
            10,
        )
        >= 0.9
    )


def test_clustered_vectors_need_fewer_candidates_than_unclustered():
    rng = np.random.default_rng(1)
    ids = np.arange(4000)
    unclustered = rng.standard_normal((4000, 64))
    clustered = np.repeat(unclustered[:200], 20, axis=0) + 0.3 * unclustered
    budgets = [
        HashForest(ids, x, 32, 0).tune(ids[::100], x[::100], 10, 0.95)
        for x in (clustered, unclustered)
    ]
    assert 4 * budgets[0] < budgets[1]


def test_identical_vectors_break_ties_by_smallest_id(spark):
    vectors_df = table(spark, [(n, [0.1, 0.7, -0.3, 0.9, 0.2]) for n in range(300)])
    result = nearest_neighbours(
        vectors_df.where("vec_id IN (1, 200)"),
        vectors_df,
        3,
        ForestSettings(shard_rows=70),
    )
    assert [row.vec_id for row in result.orderBy("query_id", "rank").collect()] == [
        0,
        2,
        3,
        0,
        1,
        2,
    ]


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3.0, 1.0]),
        (2, [4.0, 1.0]),
        (3, [-2.0, 0.0]),
        (4, [1.0] * 3),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    assert sorted(map(tuple, nearest_neighbours(vectors_df, vectors_df).collect())) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, -2.0)],
        *[(2, 1, 1, 3.0), (2, 2, 3, -6.0)],
        *[(3, 1, 1, -2.0), (3, 2, 2, -6.0)],
    ]


def test_handles_empty_input(spark):
    assert nearest_neighbours(table(spark, []), table(spark, [])).collect() == []


def test_embedding_neighbours_schema_and_recall(spark, small_dir):
    result = embedding_neighbours(spark, small_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            result, read_rows(small_dir, "embeddings", ["vec_id", "embedding"]), 20
        )
        >= 0.9
    )
