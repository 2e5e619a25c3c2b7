"""Tests for data validation, cleaning and quarantine."""

from __future__ import annotations

import pandas as pd
import pytest

from stayline import runtime
from stayline.operators import cleaning, quality
from stayline.operators.quality import DataQualityError
from stayline.plans import data_quality
from stayline.schema import SNAPSHOT_TYPES
from tests import samples
from tests.samples import make_snapshot_row
from tests.support import assert_same_rows


def test_schema_validation_requires_exact_types_and_allows_extra_columns(spark):
    snapshot_df = samples.make_snapshot(spark, [make_snapshot_row("A")])
    quality.validate_column_types(
        snapshot_df.selectExpr("*", "1 AS note"), SNAPSHOT_TYPES
    )
    with pytest.raises(
        DataQualityError, match="tenure is string, expected int; churn is missing"
    ):
        quality.validate_column_types(
            snapshot_df.withColumn("tenure", snapshot_df.tenure.cast("string")).drop(
                "churn"
            ),
            SNAPSHOT_TYPES,
        )


def test_strict_validation_reports_failed_rules(spark, small_dir):
    with pytest.raises(DataQualityError, match=r"customer_id:unique.*\*:min_rows"):
        data_quality.validate_subscribers(spark, small_dir, strict=True)


def test_warning_does_not_fail_strict_validation(spark, small_dir, tmp_path):
    rows = [make_snapshot_row(str(i), total_charges="1") for i in range(5_000)]
    data_dir = samples.copy_tables(small_dir, tmp_path, subscribers=rows)
    report = data_quality.validate_subscribers(spark, data_dir, strict=True).collect()
    failed_rules = [
        (row.rule_name, row.n_bad, row.table_ok) for row in report if not row.passed
    ]
    assert failed_rules == [("covers_month", 5_000, True)]


def test_quarantined_rows_list_violations(spark):
    rows = [
        *[make_snapshot_row("KEPT")] * 2,
        make_snapshot_row("CLASH"),
        make_snapshot_row("CLASH", tenure=99),
        make_snapshot_row(None, churn="Maybe"),
    ]
    clean_df, quarantine_df = cleaning.clean_and_quarantine(
        samples.make_snapshot(spark, rows)
    )
    expected = [
        ("CLASH", 12, ["customer_id:conflict"]),
        ("CLASH", 99, ["tenure:range"]),
        (None, 12, ["churn:allowed", "customer_id:not_null"]),
    ]
    assert_same_rows(
        quarantine_df.select("customer_id", "tenure", "violations").collect(), expected
    )
    assert [row.customer_id for row in clean_df.collect()] == ["KEPT"]


def test_every_row_is_either_kept_or_quarantined(spark, odd_dir, tmp_path):
    clean_df = data_quality.clean_subscribers(spark, odd_dir, output_dir=str(tmp_path))
    clean_ids = {row.customer_id for row in clean_df.collect()}
    quarantine_df = pd.read_parquet(tmp_path / "quarantine.parquet")
    assert len(quarantine_df) == sum(
        row["customer_id"] not in clean_ids
        for row in samples.read_table_rows(odd_dir, "subscribers")
    )
    assert (
        clean_ids.isdisjoint(quarantine_df["customer_id"])
        and quarantine_df["violations"].map(len).min() > 0
    )


def test_cleaning_is_idempotent(spark, odd_dir):
    clean_df = cleaning.clean_customers(
        spark.read.parquet(f"{odd_dir}/subscribers.parquet")
    )
    assert sorted(cleaning.clean_customers(clean_df).collect()) == sorted(
        clean_df.collect()
    )


@pytest.mark.parametrize(
    ("changes", "message"),
    [({"churn": "Maybe"}, "label"), ({"partner": None}, r"partner \(1\)")],
)
def test_strict_cleaning_raises_instead_of_dropping_rows(
    spark, small_dir, tmp_path, changes, message
):
    rows = [
        make_snapshot_row("A", total_charges=" "),
        make_snapshot_row("B", **changes),
    ]
    cleaning.validate_snapshot_for_cleaning(samples.make_snapshot(spark, rows[:1]))
    with pytest.raises(DataQualityError, match=message):
        data_quality.clean_subscribers(
            spark,
            samples.copy_tables(small_dir, tmp_path, subscribers=rows),
            strict=True,
        )


def test_records_are_split_into_accepted_and_quarantined(spark, odd_dir, tmp_path):
    validation_df = data_quality.quarantine_batch_records(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    rejected_ids = {
        row.record_id for row in validation_df.where("NOT accepted").collect()
    }
    records = spark.read.parquet(f"{odd_dir}/batch_records.parquet").collect()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine.parquet")).drop(
        "violations"
    )
    assert_same_rows(
        quarantine_df.collect(),
        [row for row in records if row.record_id in rejected_ids],
    )
    assert len(pd.read_parquet(tmp_path / "accepted.parquet")) == len(records) - len(
        rejected_ids
    )


def test_overlapping_keys_fail_disjointness_check(spark):
    train_df, test_df = (
        spark.range(start, start + 3).toDF("customer_id") for start in (0, 3)
    )
    quality.require_disjoint({"train": train_df.union(train_df), "test": test_df})
    with pytest.raises(DataQualityError, match="3 values"):
        quality.require_disjoint({"train": train_df.union(test_df), "test": test_df})


def test_quarantine_is_unchanged_when_conflicts_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch
):
    snapshot_df = spark.read.parquet(f"{odd_dir}/subscribers.parquet")
    expected = cleaning.clean_and_quarantine(snapshot_df)[1].collect()
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(cleaning, "HOT_IDS", 2)
    assert_same_rows(cleaning.clean_and_quarantine(snapshot_df)[1].collect(), expected)
