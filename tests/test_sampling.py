"""Tests for dataset splits, fold assignment and sampling."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from stayline.operators import sampling
from stayline.plans import preparation
from stayline.schema import CUSTOMER_TYPES
from stayline.settings import SPLIT_SHARES
from tests import samples
from tests.support import run_sql_definition, read_csv_parts

SHARES = dict(zip(sampling.SPLITS, SPLIT_SHARES))


@pytest.fixture(scope="module")
def customers(spark):
    return samples.customers(spark, samples.random_customers(2_003)).select(
        "customer_id", "churn", "tenure"
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.stratified_split(df, seed=seed),
        lambda df, seed: sampling.hash_split(df, seed=seed),
        lambda df, seed: sampling.stratified_folds(df, seed=seed),
        lambda df, seed: sampling.uniform_sample(df, 100, seed),
    ],
    ids=["split", "stable split", "folds", "sample"],
)
def test_sampling_depends_on_seed_not_partitioning(sliced, customers, draw):
    baseline = set(draw(customers, 1).collect())
    assert baseline == set(draw(customers.repartition(7, "tenure"), 1).collect())
    assert baseline != set(draw(customers, 2).collect())


@pytest.mark.parametrize("count", [1, 7, 2_003])
def test_split_matches_shares_in_every_stratum(sliced, customers, count):
    split = sampling.stratified_split(customers.limit(count)).toPandas()
    for _, names in split.groupby("churn")["split_name"]:
        assert all(
            abs((names == name).sum() - share * len(names)) <= 1
            for name, share in SHARES.items()
        )


def test_split_works_without_strata(customers):
    split_df = sampling.stratified_split(
        customers.limit(100).drop("churn"), (0.5, 0.5, 0.0), strata=()
    )
    assert split_df.toPandas()["split_name"].value_counts().to_dict() == {
        "train": 50,
        "val": 50,
    }


@pytest.mark.parametrize(
    "shares", [(0.7, 0.2, 0.2), (0.7, 0.15, 0.15001), (1.2, -0.1, -0.1), (0.5, 0.5)]
)
def test_invalid_shares_are_rejected_before_writing(spark, small_dir, tmp_path, shares):
    with pytest.raises(ValueError, match="add up to 1"):
        preparation.prepare_training_splits(
            spark, small_dir, output_dir=str(tmp_path), shares=shares
        )
    assert not list(tmp_path.iterdir())


def test_folds_and_parts_are_balanced_and_uncorrelated_with_id_order(sliced, customers):
    folds = sampling.stratified_folds(customers, parts=3).toPandas()
    for _, stratum in folds.groupby("churn"):
        for sizes, count in (
            (stratum.groupby("fold").size(), 5),
            (stratum.groupby(["fold", "part"]).size(), 15),
        ):
            assert len(sizes) == count and sizes.max() - sizes.min() <= 1
    assert abs(folds["fold"].corr(folds["customer_id"].rank())) < 0.08


def test_each_clean_customer_is_assigned_to_one_fold(spark, odd_dir):
    folds = preparation.assign_stratified_folds(spark, odd_dir).toPandas()
    assert sorted(folds["customer_id"]) == sorted(
        run_sql_definition("clean_subscribers", odd_dir)["customer_id"]
    )


def test_hash_split_is_stable_when_customers_are_added(customers):
    assert set(sampling.hash_split(customers.limit(300)).collect()) < set(
        sampling.hash_split(customers).collect()
    )


def test_stable_split_counts_records_and_matches_shares(spark, odd_dir):
    split = (
        preparation.stable_customer_split(spark, odd_dir)
        .toPandas()
        .set_index("customer_id")
    )
    ids = pd.read_parquet(f"{odd_dir}/batch_records.parquet")["customer_id"]
    assert (
        split["n_records"].to_dict() == ids[ids != "UNKNOWN"].value_counts().to_dict()
    )
    for name, share in SHARES.items():
        assert abs((split["split_name"] == name).mean() - share) < 5 * math.sqrt(
            share * (1 - share) / len(split)
        )


@pytest.mark.parametrize("size", [500, 5_000])
def test_sample_contains_distinct_clean_customers(spark, odd_dir, size):
    clean = run_sql_definition("clean_subscribers", odd_dir)
    sample_df = preparation.sample_customers(spark, odd_dir, size=size)
    deduplicated = sample_df.toPandas().drop_duplicates()
    assert len(deduplicated.merge(clean)) == min(size, len(clean))
    assert abs(deduplicated["churn"].mean() - clean["churn"].mean()) < 0.05


def test_saved_splits_contain_each_clean_customer_once_after_rerun(
    spark, odd_dir, tmp_path
):
    for seed in (1, 2):
        splits = preparation.prepare_training_splits(
            spark, odd_dir, output_dir=str(tmp_path), seed=seed
        ).toPandas()
    clean = run_sql_definition("clean_subscribers", odd_dir)
    assert sorted(splits["customer_id"]) == sorted(clean["customer_id"])
    for name, ids in splits.groupby("split_name")["customer_id"]:
        saved, exported = pd.read_parquet(tmp_path / f"{name}.parquet"), read_csv_parts(
            tmp_path / f"{name}.csv"
        )
        assert list(saved.columns) == list(exported[0]) == list(CUSTOMER_TYPES)
        assert sorted(saved.merge(clean)["customer_id"]) == sorted(ids)
        assert sorted(row["customer_id"] for row in exported) == sorted(ids)
    assert len(pd.read_parquet(tmp_path / "quarantine.parquet")) > 0
