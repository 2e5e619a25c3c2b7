"""Tests for shared directories, broadcast and collect limits, and concurrent jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from stayline import runtime
from tests.support import physical_plan


def test_default_output_dir_is_unique_and_under_checkpoint_dir(spark):
    assert runtime.resolve_output_dir(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert runtime.resolve_output_dir(spark, None, "job") != runtime.resolve_output_dir(
        spark, None, "job"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10)
    small_df, large_df = (
        spark.range(100).join(runtime.broadcast_if_small(spark.range(n)), "id")
        for n in (10, 11)
    )
    assert "BroadcastHashJoin" in physical_plan(small_df)
    assert "BroadcastHashJoin" not in physical_plan(large_df)
    assert large_df.count() == 11


def test_collect_small_raises_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_COLLECTED_ROWS", 10)
    with pytest.raises(ValueError, match="the weights"):
        runtime.collect_small(spark.range(11), "the weights")


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
