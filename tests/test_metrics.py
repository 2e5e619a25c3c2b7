"""Tests for metrics and campaign economics on hand-computed cases, and for approximation error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from stayline.operators import campaign, metrics, sketches
from stayline.plans import evaluation
from stayline.plans.campaign import approx_capacity_cutoffs
from stayline.settings import Economics
from tests import samples
from tests.support import average_precision, run_sql_definition, physical_plan, roc_auc


def test_lift_and_recall_for_perfect_ranking(spark):
    row = metrics.evaluate(
        samples.scores(spark, [1] * 4 + [0] * 6, np.linspace(0.9, 0, 10))
    ).first()
    assert (
        row.lift_at_10,
        row.recall_at_20,
        row.roc_auc,
        row.pr_auc,
        row.n_scores,
    ) == (2.5, 0.5, 1, 1, 10)


def test_ties_at_cutoff_are_prorated(spark):
    gains_df = metrics.decile_gains(
        samples.scores(spark, [1, 1, 0, 1, 0], [0.9, 0.5, 0.5, 0.5, 0.1])
    )
    row = gains_df.where("decile = 4").first()
    assert (row.n_top, row.cutoff, row.recall_at_k, row.lift) == pytest.approx(
        (2, 0.5, 5 / 9, 25 / 18)
    )


def test_lift_and_recall_support_custom_percentages(spark):
    scores_df = samples.scores(spark, [1, 1, 0, 1, 0], [0.9, 0.5, 0.5, 0.5, 0.1])
    assert metrics.evaluate(
        scores_df, ["recall_at_33", "lift_at_100"]
    ).first() == pytest.approx((5, 5 / 9, 1))
    with pytest.raises(ValueError, match="lift_at_0"):
        metrics.evaluate(scores_df, ["lift_at_0"])


def test_decile_sizes_have_no_rounding_error(spark):
    gains_df = metrics.decile_gains(
        samples.scores(spark, [1, 0] * 15, np.linspace(0, 1, 30))
    )
    assert [row.n_top for row in gains_df.collect()] == list(range(3, 31, 3))


def test_expected_profit_deducts_cost_of_every_contact(spark):
    assert (
        metrics.evaluate(samples.scores(spark, [1, 0, 1], [0.8, 0.6, 0.2]))
        .first()
        .expected_profit
        == 134
    )


@pytest.mark.parametrize("label", [0, 1])
def test_auc_is_null_for_single_class(spark, label):
    row = metrics.evaluate(samples.scores(spark, [label] * 3, [0.1, 0.2, 0.3])).first()
    assert (row.roc_auc, row.pr_auc, row.precision_at_tau, row.lift_at_10) == (
        None,
        None,
        0,
        label,
    )


@pytest.mark.parametrize("partitions", [1, 7, 50])
def test_auc_is_exact_regardless_of_partitioning(sliced, partitions):
    rng = np.random.default_rng(partitions)
    scores = np.round(rng.random(2_000), 2)
    labels = rng.random(2_000) < scores
    row = metrics.evaluate(
        samples.scores(sliced, labels, scores).repartition(partitions)
    ).first()
    assert (row.roc_auc, row.pr_auc) == pytest.approx(
        (roc_auc(labels, scores), average_precision(labels, scores))
    )


def test_optimal_threshold_is_lowest_that_separates_classes(spark):
    scores_df = samples.scores(spark, [1, 1, 0, 0], [0.9, 0.7, 0.4, 0.1])
    threshold = campaign.find_threshold(scores_df)
    assert threshold == min(value for value in campaign.THRESHOLD_GRID if value > 0.4)
    outcome = campaign.strategy_outcomes(
        campaign.contact_totals(scores_df, [threshold]), {"best": threshold}
    ).first()
    assert (outcome.net_profit, outcome.profit_per_1k) == pytest.approx((368, 92_000))


def test_unprofitable_offer_targets_no_customers(spark):
    assert (
        campaign.find_threshold(
            samples.scores(spark, [1, 0], [0.9, 0.4]), Economics(offer_cost=500)
        )
        > 0.9
    )


def test_threshold_grid_is_evenly_spaced():
    assert campaign.THRESHOLD_GRID == tuple(np.linspace(0.01, 0.99, 100))


@pytest.mark.parametrize("width", [1.0, 1e-6])
def test_approx_auc_is_within_tolerance_even_when_scores_fall_in_one_bin(spark, width):
    rng = np.random.default_rng(5)
    risk = rng.random(20_000)
    labels = rng.random(20_000) < risk
    scores = 0.3 * (1 - width) + risk * width
    result_df = sketches.estimate_ranking_metrics(
        samples.scores(spark, labels, scores).selectExpr("*", "1 AS model"), "model"
    )
    (estimate,) = result_df.collect()
    assert estimate.roc_auc == pytest.approx(
        roc_auc(labels, scores), abs=sketches.ROC_AUC_TOLERANCE
    )
    assert estimate.pr_auc == pytest.approx(
        average_precision(labels, scores), abs=sketches.PR_AUC_TOLERANCE
    )
    assert estimate.n_scores == pytest.approx(len(set(scores)), rel=0.03)


def test_approx_auc_is_within_tolerance_for_holdout_score_columns(spark, odd_dir):
    holdout = pd.read_parquet(f"{odd_dir}/holdout_scores.parquet")
    result_df = evaluation.approx_ranking_metrics(spark, odd_dir)
    assert result_df.count() == 3
    for column, n_rows, n_churners, roc, pr, n_scores in result_df.collect():
        valid = holdout[holdout["y_true"].isin([0, 1]) & holdout[column].between(0, 1)]
        assert (n_rows, n_churners) == (len(valid), valid["y_true"].sum())
        assert roc == pytest.approx(roc_auc(valid["y_true"], valid[column]), abs=0.002)
        assert pr == pytest.approx(
            average_precision(valid["y_true"], valid[column]), abs=0.005
        )
        assert n_scores == pytest.approx(valid[column].nunique(), rel=0.05)


def test_approx_cutoffs_match_monthly_capacity(spark, odd_dir):
    records = pd.read_parquet(f"{odd_dir}/batch_records.parquet").merge(
        run_sql_definition("predict_churn_probability", odd_dir)
    )
    result = approx_capacity_cutoffs(spark, odd_dir).collect()
    assert len(result) == 2 * records["batch_month"].nunique()
    for month, percent, n_records, cutoff, n_customers in result:
        month_rows = records[records["batch_month"] == month]
        assert n_records == len(month_rows)
        assert (month_rows["probability"] > cutoff + 1e-12).sum() <= (
            percent / 100 + 0.001
        ) * n_records + 1
        assert (month_rows["probability"] >= cutoff - 1e-12).sum() >= (
            percent / 100 - 0.001
        ) * n_records - 1
        assert n_customers == pytest.approx(
            len(set(month_rows["customer_id"]) - {None, "UNKNOWN"}), rel=0.05, abs=2
        )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(evaluation.confusion_matrix(spark, small_dir))
    assert "In(y_true, [0,1])" in plan and "GreaterThanOrEqual(prob,0.0)" in plan
    assert (
        "ReadSchema: struct<tenure:int,monthly_charges:double,y_true:int,prob:double>"
        in plan
    )
