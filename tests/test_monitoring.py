"""Tests for drift distances, the market shift scenario, and retraining."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from stayline.models.linear import LinearEnsemble
from stayline.operators import drift
from stayline.operators.scenario import MarketShift, apply_market_shift
from stayline.plans import monitoring, preparation, retraining
from stayline.runtime import create_local_df
from tests import samples
from tests.support import run_sql_definition, read_json, roc_auc


def test_distances_are_exact_for_identical_overlapping_and_disjoint_distributions(
    sliced,
):
    rng = np.random.default_rng(8)
    baseline = np.repeat(np.arange(12.0), 10)
    groups = [rng.integers(-2, 30, rng.integers(1, 25)) / 2 for _ in range(150)]
    groups += [baseline, np.arange(12.0), baseline + 100, baseline - 100]
    current_df = create_local_df(
        sliced,
        ((i, x) for i, values in enumerate(groups) for x in values),
        "grp int, x double",
    )
    result_df = drift.numeric_distances(
        current_df, create_local_df(sliced, zip(baseline), "x double"), ["x"], ["grp"]
    )
    for row, values in zip(sorted(result_df.collect()), groups, strict=True):
        points = np.union1d(baseline, values)
        gaps = np.abs(
            (baseline <= points[:, None]).mean(axis=1)
            - (values <= points[:, None]).mean(axis=1)
        )
        assert (row.ks, row.wasserstein) == pytest.approx(
            (gaps.max(), gaps[:-1] @ np.diff(points) / baseline.std())
        )
    assert result_df.where("ks = 0 AND wasserstein = 0").count() == 2


def test_market_shift_with_probability_one_updates_all_eligible_customers(spark):
    before = pd.DataFrame(samples.random_customers(2_000))
    customers_df = samples.customers(spark, before.to_dict("records"))
    after = apply_market_shift(
        customers_df, MarketShift(1.5, 1.0, 1.0, 1.0, 1.0)
    ).toPandas()
    assert set(zip(after["contract"], after["payment_method"])) == {
        ("Month-to-month", "Electronic check")
    }
    assert after["internet_service"].equals(
        before["internet_service"].replace("DSL", "Fiber optic")
    )
    assert set(after["tenure"][before["tenure"] > 6]) == {1, 2, 3, 4, 5, 6}
    price_noise = after["monthly_charges"] / before["monthly_charges"] / 1.5
    total_noise = (after["total_charges"] - after["monthly_charges"] * after["tenure"])[
        after["tenure"] > 0
    ]
    assert (price_noise.mean(), price_noise.std(), total_noise.std()) == pytest.approx(
        (1, 0.05, 5), rel=0.06
    )
    assert after["total_charges"].min() == 0


def test_market_shift_is_deterministic_and_accepts_partial_schema(spark):
    contracts_df = spark.range(5_000).selectExpr(
        "id AS customer_id", "'Two year' AS contract"
    )
    shifted_df = apply_market_shift(contracts_df, MarketShift())
    assert shifted_df.where("contract = 'Month-to-month'").count() == pytest.approx(
        0.35 * 5_000, rel=0.08
    )
    assert set(shifted_df.collect()) == set(
        apply_market_shift(contracts_df.repartition(3), MarketShift()).collect()
    )


def test_drift_is_detected_only_in_shifted_data(spark, odd_dir, tmp_path):
    preparation.prepare_training_splits(
        spark, odd_dir, output_dir=str(tmp_path), shares=(1, 0, 0)
    )
    transitions = monitoring.market_shift_scenario(
        spark, odd_dir, output_dir=str(tmp_path)
    ).toPandas()
    n_high = [
        transitions[transitions[tier] == "High"]["n_customers"].sum()
        for tier in ("tier_before", "tier_after")
    ]
    assert (
        transitions["n_customers"].sum()
        == len(run_sql_definition("clean_subscribers", odd_dir))
        and n_high[0] < n_high[1]
    )

    def run_report(baseline: str, current: str):
        paths = {
            "reference_path": str(tmp_path / baseline),
            "current_path": str(tmp_path / current),
        }
        return monitoring.drift_report(
            spark, odd_dir, output_dir=str(tmp_path), **paths
        ).first()

    # Empty CSV fields are read as null, so the one customer with an empty ID is dropped from the baseline.
    from_csv = run_report("train.csv", "train.parquet")
    assert (from_csv.reference_rows, from_csv.n_drifted) == (
        from_csv.current_rows - 1,
        0,
    )
    unchanged = run_report("train.parquet", "train.csv")
    shifted = run_report("train.parquet", "shifted_customers.csv")
    assert (
        unchanged.n_columns,
        unchanged.n_drifted,
        unchanged.prediction_distance,
    ) == (21, 0, 0)
    assert {"monthly_charges", "tenure", "prediction"} <= set(shifted.drifted_columns)
    assert (
        read_json(tmp_path / "drift_summary.json")[0]["drifted_columns"]
        == shifted.drifted_columns
    )
    assert len(pd.read_parquet(tmp_path / "column_drift.parquet")) == 21


def test_retraining_trigger_replaces_model_only_when_labels_are_available(
    spark, small_dir, tmp_path
):
    # In this synthetic data, customers churn if and only if they have a partner. January is unlabelled.
    records = [
        {
            **row,
            "record_id": month * 10_000 + i,
            "batch_id": month,
            "batch_month": date(2025, month, 1),
            "received_at": datetime(2025, month, 2),
            "churn": int(row["partner"] == "Yes") if month > 1 else None,
        }
        for month in (1, 2, 3)
        for i, row in enumerate(samples.random_customers(1_000, seed=month))
    ]
    data_dir = samples.copy_tables(small_dir, tmp_path / "in", batch_records=records)
    log = sorted(
        retraining.retrain_on_drift(
            spark, data_dir, output_dir=str(tmp_path / "out")
        ).collect()
    )
    assert [entry.action for entry in log] == ["too_few_labels", "retrained", "kept"]
    assert (
        log[0].model_version
        == log[1].model_version
        != log[2].model_version
        == log[1].next_model_version
    )
    assert log[1].current_pr_auc < 0.6 < 0.99 < log[2].current_pr_auc

    deployed = LinearEnsemble.published(
        spark, read_json(tmp_path / "out" / "deployed.json")["model_dir"]
    )
    march = deployed.predict(samples.customers(spark, records[2_000:])).toPandas()
    assert (
        deployed.version == log[2].model_version
        and roc_auc(march["churn"], march["probability"]) > 0.99
    )


def test_retraining_learns_new_payment_method_and_excludes_late_records(
    spark, small_dir, tmp_path
):
    # In this synthetic data, customers churn if and only if they use a new payment method.
    # Only 30 on-time records use it, and 7 records have an invalid contract.
    def make_record(record_id: int, row: dict, received_at: datetime) -> dict:
        changes = (
            {"payment_method": "Wallet", "churn": 1}
            if record_id % 20 == 0
            else {"churn": 0}
        )
        invalid_fields = {"contract": f"typo {record_id}"} if 0 < record_id < 8 else {}
        metadata = {
            "record_id": record_id,
            "batch_id": 1,
            "batch_month": date(2025, 1, 1),
            "received_at": received_at,
        }
        return {**row, **changes, **invalid_fields, **metadata}

    arrival_times = [datetime(2025, 1, 31, 23)] * 600 + [datetime(2025, 2, 1)] * 50
    records = list(
        map(make_record, range(650), samples.random_customers(650), arrival_times)
    )
    data_dir = samples.copy_tables(small_dir, tmp_path / "in", batch_records=records)
    (entry,) = retraining.retrain_on_drift(
        spark, data_dir, output_dir=str(tmp_path / "out")
    ).collect()
    assert (entry.action, entry.new_levels) == ("retrained", ["payment_method=Wallet"])
    assert (entry.n_training_rows, entry.n_invalid_rows, entry.n_late_records) == (
        593,
        7,
        50,
    )
    assert entry.incumbent_pr_auc < 0.3 < 0.99 < entry.candidate_pr_auc

    deployed = LinearEnsemble.published(
        spark, read_json(tmp_path / "out" / "deployed.json")["model_dir"]
    )
    assert (
        max(deployed.members[0].terms, key=lambda term: term.weight).term_name
        == "payment_method=Wallet"
    )
    assert deployed.threshold == entry.next_threshold != 0.1882


def test_model_scores_each_month_and_baseline_once(
    spark, small_dir, tmp_path, monkeypatch
):
    calls = []
    original_score = LinearEnsemble._with_probabilities
    monkeypatch.setattr(
        LinearEnsemble,
        "_with_probabilities",
        lambda *args: calls.append(1) or original_score(*args),
    )
    monkeypatch.setattr(retraining, "_MONTHS_AT_ONCE", 1)
    common_fields = {"batch_id": 1, "received_at": datetime(2025, 1, 15), "churn": None}
    records = [
        {
            **row,
            **common_fields,
            "record_id": i,
            "batch_month": date(2025, 1 + i % 2, 1),
        }
        for i, row in enumerate(samples.random_customers(40))
    ]
    log_df = retraining.retrain_on_drift(
        spark, samples.copy_tables(small_dir, tmp_path / "in", batch_records=records)
    )
    assert [entry.n_records for entry in log_df.collect()] == [20, 20] and len(
        calls
    ) == 3
