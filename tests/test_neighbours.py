"""Tests for nearest-neighbour search and oversampling against a brute-force reference."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from stayline.functions.features import NON_PROTECTED_FEATURES, with_features
from stayline.operators.preprocessing import Encoding
from stayline.plans import inputs, preparation
from tests.support import assert_same_rows


def featurize_and_fit_encoder(customers_df):
    features_df = with_features(customers_df)
    return features_df, Encoding.fit(features_df, NON_PROTECTED_FEATURES)


def collect_feature_vectors(customers_df, encoding) -> dict[str, np.ndarray]:
    return {
        row.customer_id: np.array(row.features)
        for row in encoding.encode(customers_df).collect()
    }


def brute_force_knn(vectors: dict[str, np.ndarray], k: int = 5) -> list[tuple]:
    matrix = np.array(list(vectors.values()))
    result = []
    for query_id, vector in vectors.items():
        distances = np.linalg.norm(matrix - vector, axis=1).round(11).tolist()
        candidates = sorted(
            pair for pair in zip(distances, vectors) if pair[1] != query_id
        )
        result += [
            (query_id, rank, other_id, dist)
            for rank, (dist, other_id) in enumerate(candidates[:k], start=1)
        ]
    return result


def test_neighbours_match_brute_force_and_oversampling_interpolates(spark, odd_dir):
    customers_df, encoding = featurize_and_fit_encoder(inputs.customers(spark, odd_dir))
    vectors = collect_feature_vectors(customers_df.filter("churn = 1"), encoding)
    nearest = brute_force_knn(vectors)
    assert_same_rows(preparation.churner_neighbours(spark, odd_dir).collect(), nearest)

    synthetic = preparation.oversample_churners(spark, odd_dir).collect()
    assert sorted(row.sample_no for row in synthetic) == list(
        range(1, customers_df.count() - 2 * len(vectors) + 1)
    )
    assert {(row.base_id, row.neighbour_id) for row in synthetic} <= {
        (src, dst) for src, _, dst, _ in nearest
    }
    assert np.mean([row.step for row in synthetic]) == pytest.approx(0.5, abs=0.07)
    for row in synthetic:
        base = vectors[row.base_id]
        neighbour = vectors[row.neighbour_id]
        assert row.churn == 1 and np.allclose(
            row.features, base + row.step * (neighbour - base)
        )
