"""Small boundary cases for each rule, with expected values computed by hand or in plain Python rather than SQL."""

from __future__ import annotations

import math
from statistics import fmean, pstdev, stdev

import numpy as np
import pytest
from pyspark.sql import DataFrame

from stayline.functions.features import FeatureSet
from stayline.models.linear import LinearEnsemble
from stayline.operators import (
    calibration,
    campaign,
    drift,
    errors,
    exploration,
    fairness,
    quality,
)
from stayline.operators.metrics import evaluate
from stayline.operators.offers import apply_offers
from stayline.operators.preprocessing import feature_statistics
from stayline.operators.scorecard import check_objectives
from stayline.plans import evaluation, explanation, inputs, monitoring
from stayline.runtime import create_local_df
from stayline.schema import TABLE_SCHEMAS
from stayline.settings import Economics
from tests import samples
from tests.support import assert_same_rows

CALIBRATION_SCORES_SCHEMA = (
    "y_true int, prob_uncal double, prob_sigmoid double, prob_isotonic double"
)


def assert_result_rows(result_df: DataFrame, *expected_rows: tuple) -> None:
    assert_same_rows(result_df.collect(), expected_rows)


def held_out(spark, rows) -> DataFrame:
    return samples.table(spark, rows, TABLE_SCHEMAS["holdout_scores"])


def test_score_binning_at_floating_point_bin_edges(spark):
    # In floating point, 3 * 0.1 is slightly above 0.3, so 0.3 shares a bin with 0.25; 0.5 is exactly on an edge.
    labels = [1, 0, 0, 1]
    scores = [0.25, 0.3, 0.5, 1.0]
    scores_df = create_local_df(
        spark, zip(labels, scores, scores, scores), CALIBRATION_SCORES_SCHEMA
    )
    result_dfs = calibration.reliability_curve(scores_df), calibration.score_histogram(
        scores_df
    )
    curve_df, histogram_df = (
        df.where("method = 'sigmoid'").drop("method") for df in result_dfs
    )
    assert_result_rows(curve_df, (2, 2, 0.275, 0.5), (4, 1, 0.5, 0.0), (9, 1, 1.0, 1.0))
    assert_result_rows(
        histogram_df.where("n_rows > 0"), (2, 2, 5.0), (5, 1, 2.5), (9, 1, 2.5)
    )
    metrics_df = evaluate(
        samples.scores(spark, labels, scores), ["ece", "log_loss", "percentile_70"]
    )
    assert_result_rows(
        metrics_df, (4, (0.45 + 0.5) / 4, -math.log(0.25 * 0.7 * 0.5) / 4, 0.55)
    )


@pytest.mark.parametrize(
    ("distinct", "selected"), [(200, "isotonic"), (199, "uncalibrated")]
)
def test_calibration_method_requires_200_distinct_scores_and_preserved_ranking(
    spark, distinct, selected
):
    # Sigmoid calibration has the lowest Brier score but ranks one non-churner first; isotonic preserves the ranking.
    cases = [(i % 2, i * 1e-6) for i in range(distinct)]
    rows = [
        (y, 0.4 + 0.2 * y, 0.99 * y + offset if offset else 1.0, 0.1 + 0.8 * y + offset)
        for y, offset in cases
    ]
    methods_df = calibration.choose_method(
        create_local_df(spark, rows, CALIBRATION_SCORES_SCHEMA)
    )
    assert_result_rows(methods_df.where("selected").select("method"), (selected,))


@pytest.mark.parametrize(
    ("prob", "verdict"), [(0.5002, "passed"), (0.50005, "no_gain"), (0.4998, "failed")]
)
def test_brier_improvement_below_tolerance_is_no_gain(spark, prob, verdict):
    holdout_df = held_out(
        spark,
        [{"y_true": 1, "prob": prob, "prob_uncal": 0.5}, {"y_true": 0, "prob": 1.0}],
    )
    assert_result_rows(
        calibration.compare_brier_scores(holdout_df),
        (1, (1 - prob) ** 2, 0.25, 0.25 - (1 - prob) ** 2, verdict),
    )


def test_confusion_matrix_uses_inclusive_threshold_and_keeps_empty_cells(spark):
    cases = [
        (1, 0.5, 2, 10.0),
        (1, 0.7, 4, math.nan),
        (0, 0.2, None, 30.0),
        (1, 0.4, 8, 40.0),
    ]
    scores_df = create_local_df(
        spark, cases, "y_true int, prob double, tenure int, monthly_charges double"
    )
    assert_result_rows(
        errors.compute_confusion_matrix(scores_df, 0.5),
        (0, 0, "Correct", 1, 0.25, 0.2, None, 30.0),
        (0, 1, "False Positive", 0, 0.0, None, None, None),
        (1, 0, "False Negative", 1, 0.25, 0.4, 8.0, 40.0),
        (1, 1, "Correct", 2, 0.5, 0.6, 3.0, 10.0),
    )


@pytest.mark.parametrize(("women", "status"), [(20, "gender_only"), (19, "failed")])
def test_recall_gap_of_exactly_five_points_passes(spark, women, status):
    true_positive = {"gender": "Female", "senior_citizen": 1, "y_true": 1, "prob": 0.5}
    false_negative = {**true_positive, "senior_citizen": 0, "prob": 0.49}
    holdout_df = held_out(
        spark,
        [
            true_positive,
            *[false_negative] * (women - 1),
            {**false_negative, "gender": "Male"},
        ],
    )
    assert_result_rows(
        fairness.check_recall_parity(holdout_df, 0.5),
        ("gender", women, 1, 1 / women, 0.0, 1 / women, women == 20, status),
        ("senior_citizen", women, 1, 0.0, 1.0, 1.0, False, status),
    )


def test_segment_metrics_and_group_rates(spark):
    cases = [
        ("Female", 1, 0.9),
        ("Female", 0, 0.6),
        ("Female", 1, 0.3),
        ("Female", 0, 0.1),
        ("Male", 0, 0.7),
    ]
    holdout_df = held_out(
        spark, [dict(zip(("gender", "y_true", "prob"), case)) for case in cases]
    )
    assert_result_rows(
        fairness.compute_segment_metrics(holdout_df, 0.5, ["gender", "contract"]),
        (
            "Overall",
            "All Customers",
            5,
            2,
            0.4,
            0.6,
            0.5,
            2 / 3,
            1 / 3,
            0.4,
            4 / 6,
            0.75,
        ),
        ("gender", "Female", 4, 2, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.75, 5 / 6),
        ("gender", "Male", 1, 0, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0, None, None),
    )
    rates_df = (
        fairness.compute_group_rates(holdout_df, (), 0.5)
        .where("attribute_name = 'gender'")
        .drop("attribute_name")
    )
    assert_result_rows(
        rates_df,
        ("Female", 4, 0.5, 0.5, 0.5, 0.5, 0.5, False),
        ("Male", 1, 0.0, 1.0, 0.0, 0.0, 0.5, False),
    )


def test_objective_fails_when_metric_cannot_be_computed(spark):
    holdout_df = held_out(
        spark, [{"y_true": 1, "prob": 0.9, "prob_uncal": 0.5, "monthly_charges": 100.0}]
    )
    assert_result_rows(
        check_objectives(
            holdout_df,
            samples.table(spark, [], TABLE_SCHEMAS["experiment_scores"]),
            0.5,
        ),
        *((name, None, "failed") for name in ("roc_auc", "pr_auc", "beats_baseline")),
        ("lift_at_10", 1.0, "failed"),
        ("recall_at_20", 1.0, "passed"),
        ("calibration", 0.24, "passed"),
        ("profit", 0.0, "failed"),
        ("fairness", 0.0, "passed"),
    )


def test_champion_and_runner_up_are_compared_on_rows_scored_by_both(
    spark, small_dir, tmp_path
):
    cases = [(1, 0.9, 0.2), (0, 0.1, 0.6), (1, 0.05, None)]
    rows = [
        dict(zip(("y_true", "prob", "prob_runner_up"), case), monthly_charges=100.0)
        for case in cases
    ]
    data_dir = samples.copy_tables(
        small_dir,
        tmp_path,
        holdout_scores=[{**row, "customer_id": "A"} for row in rows],
    )
    comparison_df = evaluation.champion_vs_runner_up(
        spark, data_dir, threshold=0.5, offer_cost=60
    )
    metrics_df = comparison_df.select(
        "model_name", "n_rows", "roc_auc", "profit_per_1k"
    )
    assert_result_rows(
        metrics_df, ("champion", 2, 1.0, 150_000.0), ("runner_up", 2, 0.0, -30_000.0)
    )


def test_sensitivity_and_backtest_break_ties_by_lowest_threshold(spark):
    # Contacting a churner is worth 240 in expectation. Reaching the second one costs two more offers.
    scores_df = samples.scores(spark, [1, 0, 1], [0.9, 0.5, 0.2], charge=100)
    grid = campaign.THRESHOLD_GRID
    above_half = min(threshold for threshold in grid if threshold > 0.5)
    scenarios_df = campaign.sensitivity_analysis(
        campaign.contact_totals(scores_df, grid), [20], [120, 121]
    )
    assert_result_rows(
        scenarios_df,
        (20, 120, 0.01, 1.0, 1.0, 120.0, 40_000.0),
        (20, 121, above_half, 1 / 3, 0.5, 119.0, 119_000 / 3),
    )
    assumptions = [{"success_percent": 20, "offer_cost": 121, "threshold": grid[30]}]
    backtest_df = campaign.backtest(
        scores_df.selectExpr("*", "7 AS month"), "month", assumptions
    )
    assert_result_rows(
        backtest_df,
        (
            7,
            20,
            121,
            grid[30],
            3,
            2,
            1,
            1.4 * 240 - 242,
            -2.0,
            117.0,
            above_half,
            119.0,
        ),
    )


def test_projected_profit_assumes_all_contacts_churn_unlike_expected_profit(spark):
    cases = [(0.5, 100.0), (0.8, None), (0.4, 9.0)]
    scores_df = create_local_df(
        spark, cases, "churn_probability double, monthly_charges double"
    )
    projection_df = campaign.project_campaigns(
        scores_df, [], {"half": 0.5}, Economics(offer_cost=10, success_rate=0.5)
    )
    assert_result_rows(
        projection_df,
        ("half", 0.5, 3, 2, 20.0, 2 * (390.0 - 10), 0.5 * 0.5 * 1200 - 20),
    )


def test_each_offer_changes_only_its_own_attributes(spark):
    eligible = samples.make_attributes(
        online_security="No", online_backup=None, internet_service="Fiber optic"
    )
    offer_rows = apply_offers(samples.customers(spark, [eligible, {}])).collect()
    assert {
        row.offer: {name: row[name] for name in eligible if row[name] != eligible[name]}
        for row in offer_rows
    } == {
        "one_year": {"contract": "One year"},
        "auto_pay": {
            "payment_method": "Credit card (automatic)",
            "monthly_charges": 45.0,
        },
        "protection": {"online_security": "Yes"},
    }


def test_categorical_drift_with_new_and_missing_levels(spark):
    baseline_df, current_df = (
        create_local_df(spark, zip(values), "level string")
        for values in ("aaab", ["a", "c", None])
    )
    p = np.array([0.75, 0.25, 0])
    q = np.array([0.5, 0, 0.5])
    js_divergence = (
        sum(x * math.log(2 * x / (x + y)) for x, y in [*zip(p, q), *zip(q, p)] if x) / 2
    )
    observed = np.array([4 * p, 2 * q])
    expected_counts = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 6
    chi_square = float(((observed - expected_counts) ** 2 / expected_counts).sum())
    distances_df = drift.categorical_distances(current_df, baseline_df, ["level"], [])
    assert_result_rows(
        distances_df, ("level", 2, 1, math.sqrt(js_divergence), chi_square, True)
    )


def test_psi_uses_right_closed_bins_and_floors_empty_bins(spark):
    baseline_df, current_df = (
        create_local_df(spark, zip(values), "x double")
        for values in (range(1, 11), [1, 1, 1.5, math.nan])
    )
    psi = sum(
        (share - 0.1) * math.log(share / 0.1) for share in [2 / 3, 1 / 3, *[0.0001] * 8]
    )
    assert_result_rows(
        drift.stability_index(current_df, baseline_df, ["x"], []), ("x", 3, 10, psi)
    )


@pytest.mark.parametrize(
    "counts", [[[12, 3], [4, 9]], [[12, 3], [4, 9], [0, 7]]], ids=["corrected", "plain"]
)
def test_cramers_v_applies_yates_correction_only_to_2x2_tables(spark, counts):
    observed = np.array(counts)
    n, (r, k) = observed.sum(), observed.shape
    expected_counts = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / n
    chi_square = (
        (abs(observed - expected_counts) - (0.5 if r == k == 2 else 0)) ** 2
        / expected_counts
    ).sum()
    v = math.sqrt(
        (chi_square / n - (r - 1) * (k - 1) / (n - 1))
        / (k - (k - 1) ** 2 / (n - 1) - 1)
    )
    df = create_local_df(
        spark,
        (cell for cell, count in np.ndenumerate(observed) for _ in range(count)),
        "x int, y int",
    )
    matrix_df = exploration.cramers_v(df, {"x": (0, 1, 2), "y": (0, 1)})
    assert_result_rows(
        matrix_df, ("x", "x", 1.0), ("y", "y", 1.0), ("x", "y", v), ("y", "x", v)
    )


def test_summary_statistics_for_churned_and_retained_customers(spark):
    # The quartiles are 6 and 8, so the upper IQR fence is exactly 11.
    tenures = [2, 5, 6, 6, 7, 8, 8, 11, 12]
    churned = [samples.make_attributes(tenure=tenure, churn=1) for tenure in tenures]
    retained = [
        samples.make_attributes(tenure=6, churn=0),
        samples.make_attributes(tenure=13, contract="Two year", churn=0),
    ]
    customers_df = samples.customers(spark, churned + retained)
    summary_df = exploration.numeric_summary(customers_df)
    tenure_stats_df = summary_df.where("column_name = 'tenure' AND churn = 1")
    assert_result_rows(
        tenure_stats_df,
        (
            "tenure",
            1,
            9,
            fmean(tenures),
            stdev(tenures),
            2.0,
            6.0,
            7.0,
            8.0,
            12.0,
            5.0,
            11.0,
            2,
        ),
    )
    assert_result_rows(
        exploration.profile_churners(customers_df, summary_df),
        (0, 2, 2 / 11, 9.5, 50.0, 600.0, 0.5, 0.0, 1.0),
        (1, 9, 9 / 11, 7.0, 50.0, 600.0, 1.0, 0.0, 1.0),
    )
    assert_result_rows(
        exploration.churn_by_category(customers_df, ["contract"]),
        ("contract", "Month-to-month", 10, 9, 0.9, 10 / 11, 1.0),
        ("contract", "Two year", 1, 0, 0.0, 1 / 11, 0.0),
    )
    pivot_df = exploration.contract_by_tenure(customers_df).select(
        "row_no", "n_0_6", "pct_0_6", "n_7_12", "pct_13_24"
    )
    assert_result_rows(
        pivot_df, (1, 5, 80.0, 5, None), (2, 0, None, 0, None), (3, 0, None, 0, 0.0)
    )


def test_yearly_subscriptions_uses_latest_report_per_year(spark):
    reports = [
        ("2020-01-01", "total", 1_000_000),
        ("2020-06-30", "total", 2_500_000),
        ("2021-01-01", "prepaid", 500),
    ]
    series_df = create_local_df(
        spark, reports, "day string, plan_type string, subscriptions bigint"
    )
    yearly_df = exploration.yearly_subscriptions(
        series_df.selectExpr("*", "date(day) AS report_date")
    )
    assert_result_rows(yearly_df, (2020, 2.5, None, None), (2021, None, None, 0.0005))


def test_feature_statistics_are_computed_after_imputation(spark):
    df = create_local_df(
        spark,
        zip([1, 2, 3, 10, None, math.inf], [*"bbaac", None]),
        "x double, level string",
    )
    stats_df = feature_statistics(df, FeatureSet(("x",), ("level",)))
    imputed = [1, 2, 3, 10, 2.5, 2.5]
    assert_result_rows(
        stats_df,
        ("x", 2, 2.5, fmean(imputed), pstdev(imputed), None, None),
        ("level", 1, None, None, None, "a", 3),
    )


def test_detects_duplicate_ids_and_missing_values(spark):
    cases = [
        ("A", {}),
        ("A", {}),
        ("B", {}),
        ("B", {"churn": "Yes"}),
        ("C", {}),
        ("C", {"churn": None}),
        ("D", {}),
    ]
    rows = [
        samples.make_snapshot_row(customer_id, gender=None, **overrides)
        for customer_id, overrides in cases
    ]
    snapshot_df = samples.make_snapshot(
        spark,
        rows
        + [samples.make_snapshot_row(None, gender=None, monthly_charges=math.nan)] * 3,
    )
    assert_result_rows(
        quality.find_duplicate_ids(snapshot_df),
        ("A", 2, 1, False),
        ("B", 2, 2, True),
        ("C", 2, 2, False),
    )
    missing_counts_df = quality.count_missing_values(
        snapshot_df, ["gender", "tenure", "monthly_charges"]
    )
    assert_result_rows(
        missing_counts_df,
        ("gender", 10, 10, 1.0, True),
        ("monthly_charges", 3, 10, 0.3, False),
    )


def test_prediction_drift_compares_each_batch_to_training_baseline(spark, small_dir):
    model = LinearEnsemble.load(spark, small_dir)
    baseline_pdf, current_pdf = (
        model.predict(read(spark, small_dir)).toPandas()
        for read in (inputs.customers, inputs.records)
    )
    baseline = np.sort(baseline_pdf["probability"])
    expected = []
    for batch_id, batch_pdf in current_pdf.groupby("batch_id"):
        current = np.sort(batch_pdf["probability"])
        points = np.union1d(baseline, current)
        cdf_diffs = abs(
            np.subtract(
                *(
                    sample.searchsorted(points, "right") / len(sample)
                    for sample in (baseline, current)
                )
            )
        )
        distance = float(cdf_diffs[:-1] @ np.diff(points) / baseline.std())
        expected.append(
            (
                batch_id,
                len(batch_pdf),
                distance,
                distance >= 0.1,
                int(batch_pdf["churn"].isin([0, 1]).sum()),
            )
        )
    drift_df = monitoring.prediction_drift_by_batch(spark, small_dir)
    assert_result_rows(
        drift_df.select(
            "batch_id",
            "n_records",
            "prediction_distance",
            "prediction_drifted",
            "n_labelled",
        ),
        *expected,
    )


def test_reason_mix_counts_records_per_reason_group(spark, small_dir):
    records_pdf = inputs.load_explained_records(spark, small_dir).toPandas()
    group_cols = ["batch_month", "risk_tier"]
    expected = []
    for key, reason_lists in records_pdf.groupby(group_cols)["reason_groups"]:
        for group in set().union(*reason_lists):
            n_records = sum(group in reasons for reasons in reason_lists)
            expected.append(
                (
                    *key,
                    group,
                    n_records,
                    sum(reasons[0] == group for reasons in reason_lists),
                    n_records / len(reason_lists),
                )
            )
    assert_result_rows(explanation.reason_mix_by_tier(spark, small_dir), *expected)
