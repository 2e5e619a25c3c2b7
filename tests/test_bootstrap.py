"""Tests for the Poisson bootstrap against the classical bootstrap and sampling theory."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from stayline.operators import bootstrap
from stayline.plans import evaluation
from tests import samples
from tests.support import (
    assert_same_rows,
    average_precision,
    run_sql_definition,
    read_csv_parts,
    read_json,
    roc_auc,
)

THRESHOLD = 0.3


def reference_metrics(labels: np.ndarray, scores: np.ndarray) -> dict[str, float]:
    def count_top_k_churners(k: int) -> float:
        cutoff = np.sort(scores)[-k]
        return labels[scores > cutoff].sum() + labels[scores == cutoff].mean() * (
            k - (scores > cutoff).sum()
        )

    is_targeted = scores >= THRESHOLD
    decile_size = math.ceil(len(labels) / 10)
    true_positives = labels[is_targeted].sum()
    return {
        "roc_auc": roc_auc(labels, scores),
        "pr_auc": average_precision(labels, scores),
        "brier": np.mean((scores - labels) ** 2),
        "lift_at_10": count_top_k_churners(decile_size) / decile_size / labels.mean(),
        "recall_at_20": count_top_k_churners(math.ceil(len(labels) / 5)) / labels.sum(),
        "precision_at_tau": true_positives / is_targeted.sum(),
        "recall_at_tau": true_positives / labels.sum(),
        "f1_at_tau": 2 * true_positives / (is_targeted.sum() + labels.sum()),
        "profit_per_1k": 1000
        * (true_positives * 0.3 * 780 - 50 * is_targeted.sum())
        / len(labels),
    }


def test_intervals_match_classical_bootstrap_regardless_of_partitioning(
    sliced, monkeypatch
):
    monkeypatch.setattr(bootstrap, "MIN_BLOCK_POINTS", 200)
    rng = np.random.default_rng(2)
    scores = np.where(rng.random(1_500) < 1 / 3, 0.45, rng.beta(1.2, 3, 1_500))
    labels = (rng.random(1_500) < scores).astype(int)
    resamples = rng.integers(0, 1_500, (3_000, 1_500))
    expected = pd.DataFrame(
        reference_metrics(labels[indices], scores[indices]) for indices in resamples
    ).quantile([0.025, 0.975])

    scores_df = samples.scores(sliced, labels, scores)
    actual = bootstrap.confidence_intervals(scores_df, THRESHOLD).collect()
    assert {row.metric for row in actual} == set(expected.columns)
    for metric, *bounds in actual:
        assert bounds == pytest.approx(
            expected[metric].tolist(), abs=0.1 * np.ptp(expected[metric])
        ), metric
    assert_same_rows(
        bootstrap.confidence_intervals(scores_df.repartition(5), THRESHOLD).collect(),
        actual,
    )


def test_single_class_returns_no_intervals(spark):
    assert bootstrap.confidence_intervals(
        samples.scores(spark, [0, 0], [0.2, 0.7]), THRESHOLD, replicates=20
    ).isEmpty()


def test_resample_statistics_match_sampling_theory(spark, odd_dir):
    holdout = pd.read_parquet(f"{odd_dir}/holdout_scores.parquet").drop_duplicates(
        "customer_id"
    )
    valid = holdout[holdout["y_true"].isin([0, 1]) & holdout["prob"].between(0, 1)]
    actual = evaluation.bootstrap_resample(spark, odd_dir).toPandas()
    assert sorted(actual["replicate"]) == list(range(1, 1_001))
    assert (actual["n_drawn"] - len(valid)).abs().max() < 6 * math.sqrt(len(valid))
    assert actual["n_distinct"].mean() / len(valid) == pytest.approx(
        1 - 1 / math.e, abs=0.005
    )
    for metric, values in (
        ("churn_rate", valid["y_true"]),
        ("brier", (valid["prob"] - valid["y_true"]) ** 2),
    ):
        assert actual[metric].mean() == pytest.approx(
            values.mean(), abs=0.2 * values.sem()
        )
        assert actual[metric].std() == pytest.approx(values.sem(), rel=0.1)


def test_empty_resample_has_null_means(spark, small_dir, tmp_path):
    duplicate_rows = [{"customer_id": "A", "y_true": 1, "prob": 0.5}] * 2
    data_dir = samples.copy_tables(small_dir, tmp_path, holdout_scores=duplicate_rows)
    actual = evaluation.bootstrap_resample(spark, data_dir).collect()
    assert len(actual) == 1_000 and {row[2:] for row in actual} == {
        (0, None, None),
        (1, 1.0, 0.25),
    }


def test_final_report_uses_out_of_fold_threshold_for_all_metrics(
    spark, odd_dir, tmp_path
):
    actual = (
        evaluation.final_holdout_report(spark, odd_dir, output_dir=str(tmp_path))
        .toPandas()
        .set_index("metric")
    )
    optimal_strategy = (
        run_sql_definition("targeting_strategies", odd_dir)
        .set_index("strategy")
        .loc["profit_optimal"]
    )
    metrics = run_sql_definition("metric_bundle", odd_dir).iloc[0]
    expected = {
        **metrics[["roc_auc", "pr_auc", "brier", "lift_at_10"]],
        **optimal_strategy[["precision_at_tau", "profit_per_1k"]],
    }
    assert actual["estimate"][list(expected)].to_dict() == pytest.approx(expected)
    assert set(actual["threshold"]) == {optimal_strategy["threshold"]}
    assert actual["estimate"].between(actual["ci_lower"], actual["ci_upper"]).sum() == 9

    report = read_json(tmp_path / "final_report.json")
    assert report["counts"]["n_rows"] == metrics["n_rows"]
    assert report["metrics"] == actual.drop(columns="threshold").to_dict("index")
    sections = ("targeting_strategies", "champion_vs_runner_up", "objective_scorecard")
    assert [len(report[section]) for section in sections] == [3, 2, 8]
    assert len(read_csv_parts(tmp_path / "scored_holdout.csv")) == len(
        run_sql_definition("export_holdout_scores", odd_dir)
    )


@pytest.mark.parametrize(
    "job", [evaluation.final_holdout_report, evaluation.bootstrap_resample]
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
