"""Tests for the end-to-end release pipeline and its resumable stages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from stayline.plans import release
from stayline.sources.sinks import Output
from tests import samples
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    read_csv_parts,
    read_json,
    roc_auc,
)


def test_stages_rerun_only_when_incomplete_or_settings_change(spark, tmp_path):
    def run_stages(seed: int, stop_at: str | None = None) -> list[str]:
        runner = release.StageRunner(Output(spark, str(tmp_path)), {"seed": seed})
        executed = []

        def run_stage(writer: Output) -> None:
            if writer.folder[-1] == stop_at:
                raise InterruptedError
            executed.append(writer.folder[-1])

        for name in "abc":
            runner.run(name, run_stage)
        return executed

    with pytest.raises(InterruptedError):
        run_stages(1, stop_at="b")
    assert run_stages(1) == ["b", "c"]
    assert run_stages(1) == []
    with pytest.raises(InterruptedError):
        run_stages(2, stop_at="a")
    assert run_stages(1) == ["a", "b", "c"]


def test_interrupted_release_resumes_and_produces_valid_model(
    spark, medium_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(release, "fit_champion", interrupt)
        release.release_model_end_to_end(spark, medium_dir, output_dir=str(output_dir))
    monkeypatch.setattr(release, "write_splits", interrupt)
    monkeypatch.setattr(release, "calibrated_out_of_fold", interrupt)
    result = release.release_model_end_to_end(
        spark, medium_dir, output_dir=str(output_dir)
    ).toPandas()

    assert sorted(result["customer_id"]) == sorted(
        run_sql_definition("clean_subscribers", medium_dir)["customer_id"]
    )
    assert roc_auc(result["churn"], result["prob"]) > 0.82
    assert result["prob"].mean() == pytest.approx(result["churn"].mean(), abs=0.02)

    oof_scores = result.query("split_name != 'test'").rename(
        columns={"churn": "y_true", "prob": "prob_isotonic"}
    )
    oof_dir = samples.copy_tables(
        medium_dir, tmp_path / "stored", oof_scores=oof_scores.to_dict("records")
    )
    (threshold,) = run_sql_definition("optimize_threshold", oof_dir).query(
        "strategy == 'profit_optimal'"
    )["threshold"]
    tiers = np.select(
        [result["prob"] >= threshold, result["prob"] >= threshold / 2],
        ["High", "Medium"],
        "Low",
    )
    assert (
        set(result["threshold"]) == {threshold} and (result["risk_tier"] == tiers).all()
    )

    test_split = result.query("split_name == 'test'")
    test_metrics = read_json(output_dir / "test" / "test_measures.json")
    assert test_metrics["roc_auc"] == pytest.approx(
        roc_auc(test_split["churn"], test_split["prob"])
    )
    assert len(read_csv_parts(output_dir / "test" / "scored_holdout.csv")) == len(
        test_split
    )
    assert len(read_json(output_dir / "validation" / "validation_report.json")) == 43
    assert read_json(output_dir / "model" / "model_metadata.json")[
        "threshold"
    ] == round(threshold, 4)


def test_holdout_does_not_leak_into_model_or_threshold(spark, odd_dir, tmp_path):
    def run_release(data_dir: str, name: str):
        result_df = release.release_model_end_to_end(
            spark, data_dir, output_dir=str(tmp_path / name)
        )
        return (
            result_df,
            spark.read.parquet(
                str(tmp_path / name / "model" / "model_terms.parquet")
            ).collect(),
        )

    first_df, first_terms = run_release(odd_dir, "first")
    test_ids = {
        row.customer_id for row in first_df.where("split_name = 'test'").collect()
    }
    rows = samples.read_table_rows(odd_dir, "subscribers")
    altered = [
        {**row, "monthly_charges": 999.0} if row["customer_id"] in test_ids else row
        for row in rows
    ]
    second_df, second_terms = run_release(
        samples.copy_tables(odd_dir, tmp_path / "in", subscribers=altered), "second"
    )
    assert_same_rows(second_terms, first_terms)
    assert_same_rows(
        *(df.where("split_name != 'test'").collect() for df in (first_df, second_df))
    )


def test_training_rows_are_written_once(spark, small_dir, tmp_path, monkeypatch):
    def interrupt(*_, **__):
        raise InterruptedError

    def parquet_spy(writer, path, **options):
        written_paths.append(path)
        original_parquet(writer, path, **options)

    written_paths = []
    original_parquet = DataFrameWriter.parquet
    rows = [
        samples.make_snapshot_row(f"C-{i}", churn=("Yes", "No")[i % 2])
        for i in range(60)
    ]
    data_dir = samples.copy_tables(small_dir, tmp_path / "in", subscribers=rows)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr(release, "calibrated_out_of_fold", interrupt)
    with pytest.raises(InterruptedError):
        release.release_model_end_to_end(spark, data_dir)
    assert sum("training_rows" in path for path in written_paths) == 1
