"""Tests for distributed ranks, running totals and quantiles against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from stayline import runtime
from stayline.operators.ordering import with_running_aggregates, rank, top_n_per_group
from stayline.operators.quantiles import percentiles
from stayline.runtime import create_local_df
from tests.support import configured, physical_plan


@pytest.fixture(scope="module")
def expected() -> pd.DataFrame:
    """Return rows sorted by group and rank, with one skewed key, one null key and a third of the values tied."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "grp": rng.choice(["hot", "a", "z", None], 3_000, p=[0.7, 0.01, 0.09, 0.2]),
            "value": np.where(rng.random(3_000) < 1 / 3, 0.5, rng.random(3_000)),
            "id": np.arange(3_000),
            "amount": rng.integers(0, 1_000, 3_000),
        }
    )
    ordered = pdf.sort_values(
        ["grp", "value", "id"], ascending=[True, False, True], na_position="first"
    )
    return ordered.reset_index(drop=True)


@pytest.fixture
def rows(sliced, expected):
    shuffled = expected.sort_values("id").itertuples(index=False)
    return create_local_df(
        sliced, shuffled, "grp string, value double, id bigint, amount bigint"
    )


@pytest.mark.parametrize("broadcast_rows", [1_000, 0])
def test_ranks_are_consecutive_and_sorted(rows, expected, monkeypatch, broadcast_rows):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", broadcast_rows)
    result = rank(rows, ["grp"], ["value DESC", "id"], "place", size="size").toPandas()
    groups = expected.groupby("grp", dropna=False)["id"]
    assert result["id"].tolist() == expected["id"].tolist()
    assert result["place"].tolist() == (groups.cumcount() + 1).tolist()
    assert result["size"].tolist() == groups.transform("size").tolist()


def test_skewed_group_is_split_across_partitions(rows):
    partition_sizes = (
        rank(rows, ["grp"], ["value DESC", "id"], "place").rdd.glom().map(len).collect()
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_running_aggregates_carry_across_partitions(rows, expected):
    running_df = with_running_aggregates(
        rows.withColumn("peak", rows.id),
        ["grp"],
        ["value DESC", "id"],
        ["amount"],
        ["peak"],
    )
    result = running_df.toPandas().set_index("id").loc[expected["id"]]
    groups = expected.groupby("grp", dropna=False)
    assert result["cum_amount"].tolist() == groups["amount"].cumsum().tolist()
    assert result["all_amount"].tolist() == groups["amount"].transform("sum").tolist()
    np.testing.assert_array_equal(
        result["prior_peak"], groups["id"].transform(lambda ids: ids.cummax().shift())
    )


def test_top_n_matches_with_and_without_window_group_limit(sliced, rows, expected):
    expected_ids = set(expected.groupby("grp", dropna=False).head(40)["id"])
    group_limit_df = top_n_per_group(rows, ["grp"], ["value DESC", "id"], 40, "place")
    assert "WindowGroupLimit" in physical_plan(group_limit_df)
    with configured(sliced, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        fallback_df = top_n_per_group(rows, ["grp"], ["value DESC", "id"], 40, "place")
    assert (
        {row.id for row in group_limit_df.collect()}
        == {row.id for row in fallback_df.collect()}
        == expected_ids
    )


@pytest.mark.parametrize("count", [1, 2, 11, 3_000])
def test_percentiles_interpolate_like_numpy(rows, expected, count):
    percents = {f"p{percent}": percent for percent in (0, 25, 50, 70, 80, 100)}
    result = percentiles(rows.where(f"id < {count}"), "value", percents)
    expected_values = np.percentile(
        expected["value"][expected["id"] < count], list(percents.values())
    )
    assert list(result.values()) == pytest.approx(expected_values, abs=1e-12)


def test_empty_input_returns_no_percentiles(rows):
    assert percentiles(rows.where("false"), "value", {"median": 50}) == {}
