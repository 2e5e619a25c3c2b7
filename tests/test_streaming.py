"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from stayline.runtime import create_local_df
from stayline.sources import files
from stayline.sources.sinks import Output
from stayline.streaming import current_risk, intake, requests, runner
from stayline.streaming.tables import MergedTable
from tests.support import assert_matches_sql_definition, physical_plan

STREAMS = {
    requests.stream_score_requests: "score_requests",
    requests.stream_daily_tier_counts: "score_requests",
    requests.stream_daily_drift: "score_requests",
    intake.stream_export_intake: "export_lines",
    current_risk.upsert_current_risk: "batch_records",
}


def write_landing_file(
    data_dir: str, table_name: str, landing_dir: Path, piece_index: int, pieces: int = 3
) -> None:
    """Randomly split a table into ``pieces`` parts and write one as a new file in the landing directory."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    landing_dir.mkdir(exist_ok=True)
    row_indices = np.random.default_rng(0).permutation(len(table))[piece_index::pieces]
    pq.write_table(
        table.take(row_indices),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_result_is_unaffected_by_out_of_order_input_and_crash(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    options = {
        "input_path": str(tmp_path / "in"),
        "output_dir": str(tmp_path / "out"),
        "files_per_increment": 1,
    }
    original_run = runner.run

    def run_and_crash(stream, output, batch_handler, poll_seconds):
        def write_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the increment was acknowledged")

        original_run(stream, output, write_then_fail, poll_seconds)

    for piece_index in (0, 1):
        write_landing_file(odd_dir, STREAMS[job], tmp_path / "in", piece_index)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="acknowledged"
    ):
        patch.setattr(runner, "run", run_and_crash)
        job(spark, odd_dir, **options)
    write_landing_file(odd_dir, STREAMS[job], tmp_path / "in", 2)
    assert_matches_sql_definition(job(spark, odd_dir, **options), job.__name__, odd_dir)


def test_upsert_is_idempotent_on_file_redelivery(spark, small_dir, tmp_path):
    options = {"input_path": str(tmp_path / "in"), "output_dir": str(tmp_path / "out")}
    for _ in range(2):
        write_landing_file(small_dir, "batch_records", tmp_path / "in", 0, pieces=1)
        risk_df = current_risk.upsert_current_risk(spark, small_dir, **options)
        assert_matches_sql_definition(risk_df, "upsert_current_risk", small_dir)


def test_late_arriving_requests_are_processed_exactly_once(spark, small_dir, tmp_path):
    request_log = pq.read_table(f"{small_dir}/score_requests.parquet").sort_by(
        "logged_at"
    )
    options = {"input_path": str(tmp_path / "in"), "output_dir": str(tmp_path / "out")}
    (tmp_path / "in").mkdir()
    for name, rows in (
        ("last_week", request_log[len(request_log) * 3 // 4 :]),
        ("all_four_weeks", request_log),
    ):
        pq.write_table(rows, tmp_path / "in" / f"{name}.parquet")
        responses_df = requests.stream_score_requests(spark, small_dir, **options)
    assert_matches_sql_definition(responses_df, "stream_score_requests", small_dir)


def test_polling_stream_picks_up_new_files_while_running(spark, small_dir, tmp_path):
    write_landing_file(small_dir, "export_lines", tmp_path / "in", 0, pieces=2)
    counts = []

    def count_and_add_file(batch_df, batch_id):
        counts.append(batch_df.count())
        if batch_id == 1:
            raise InterruptedError("both pieces seen")
        write_landing_file(small_dir, "export_lines", tmp_path / "staged", 1, pieces=2)
        (tmp_path / "in" / "1.parquet").hardlink_to(tmp_path / "staged" / "0.parquet")

    stream_df = runner.read_stream(
        spark, small_dir, "export_lines", str(tmp_path / "in")
    )
    with pytest.raises(StreamingQueryException, match="both pieces seen"):
        runner.run(
            stream_df,
            Output(spark, str(tmp_path / "out")),
            count_and_add_file,
            poll_seconds=1,
        )
    assert sum(counts) == len(pq.read_table(f"{small_dir}/export_lines.parquet"))


def test_deduplicates_before_shuffle_and_tracks_boundary_ids_across_batches(
    spark, tmp_path
):
    ids_per_batch = []

    def capture_ids(batch_df, batch_id):
        assert "partial_first" in physical_plan(
            batch_df
        ) and "Arrow" not in physical_plan(batch_df)
        ids_per_batch.append({row.id for row in batch_df.collect()})
        assert batch_df.count() == len(ids_per_batch[-1])

    batch_handler = runner.deduplicate_by_id(
        capture_ids, Output(spark, str(tmp_path)), "id"
    )
    boundary_ids = [None, -(2**63), 2**63 - 1]
    for batch_id, ids in [
        (0, [7] * 1000 + boundary_ids),
        (0, [8]),
        (1, [*boundary_ids, *range(10)]),
    ]:
        batch_handler(
            create_local_df(
                spark, ((row_id, "x") for row_id in ids), "id bigint, payload string"
            ),
            batch_id,
        )
    assert ids_per_batch == [{7, *boundary_ids}, set(range(10)) - {7}]


def test_intake_counts_reconcile_with_output_rows(spark, odd_dir, tmp_path):
    totals = (
        intake.stream_export_intake(spark, odd_dir, output_dir=str(tmp_path))
        .toPandas()
        .sum(numeric_only=True)
    )
    assert (
        len(pd.read_parquet(tmp_path / "customers"))
        == totals["n_loaded"] - totals["n_invalid"]
    )
    quarantine_pdf = pd.read_parquet(tmp_path / "quarantine").merge(
        pd.read_parquet(f"{odd_dir}/export_lines.parquet")
    )
    assert len(quarantine_pdf) == totals["n_malformed"] + totals["n_invalid"]


def test_rejected_requests_are_quarantined_with_violations(spark, odd_dir, tmp_path):
    responses_df = requests.stream_score_requests(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    quarantine_pdf = pd.read_parquet(tmp_path / "quarantine")
    assert sorted(quarantine_pdf["request_id"]) == sorted(
        row.request_id for row in responses_df.where("status = 422").collect()
    )
    assert quarantine_pdf["violations"].map(len).min() > 0


def test_merge_is_atomic_and_writes_only_incoming_rows(spark, tmp_path, monkeypatch):
    def open_table() -> MergedTable:
        return MergedTable(
            Output(spark, str(tmp_path)), "counts", "key bigint, n bigint", ["key"]
        )

    def make_updates(step: int):
        return spark.range(0, 2000, step).selectExpr("id AS key", "1L AS n")

    def count_written_rows(pattern: str) -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "counts").glob(f"{pattern}/*.parquet")
        )

    def fail_manifest_write(*_):
        raise OSError("stopped before the manifest was written")

    open_table().merge(make_updates(1), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="manifest"):
        patch.setattr(files, "write_json", fail_manifest_write)
        open_table().merge(make_updates(100), 1)
    assert sorted(open_table().read().collect()) == make_updates(1).collect()

    for _ in range(2):
        open_table().merge(make_updates(100), 1)
    assert dict(open_table().read().collect()) == {
        key: 1 + (key % 100 == 0) for key in range(2000)
    }
    assert count_written_rows("*-1") == 20

    open_table().merge(make_updates(1), 2)
    assert dict(open_table().read().collect()) == {
        key: 2 + (key % 100 == 0) for key in range(2000)
    }
    assert all("folded-2" in file for file in open_table().read().inputFiles())


def test_mllib_models_still_score_after_merge(spark, tmp_path):
    session = spark.newSession()
    df = session.range(20).selectExpr("id AS key", "id % 2 AS n")
    MergedTable(
        Output(session, str(tmp_path)), "counts", "key bigint, n bigint", ["key"]
    ).merge(df, 0)
    train_df = VectorAssembler(inputCols=["n"], outputCol="features").transform(
        df.coalesce(1)
    )
    scored_rows = (
        LogisticRegression(labelCol="n", maxIter=2)
        .fit(train_df)
        .transform(train_df)
        .collect()
    )
    assert [row.prediction for row in scored_rows] == [0, 1] * 10
