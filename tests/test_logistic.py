"""Tests for the logistic model, its cross-validation, and the Spark ML stages."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.tuning import CrossValidator

from stayline.functions.features import RAW_FEATURES
from stayline.functions.sql import with_expressions
from stayline.models.linear import LinearEnsemble
from stayline.models.logistic import LogisticLearner, fit_champion
from stayline.models.reasons import Explainer
from stayline.models.stages import AveragePrecision, churn_pipeline
from stayline.models.validation import (
    Holdout,
    calibrated_out_of_fold,
    training_rows,
    training_rows_without_folds,
)
from stayline.models.wording import STANDARD_RULES
from stayline.operators.sampling import with_class_weights
from stayline.plans import fairness, inputs
from stayline.sources.sinks import Output
from tests import samples
from tests.support import assert_same_rows, average_precision, read_json, roc_auc


def reference_probabilities(
    train: pd.DataFrame, test: pd.DataFrame, features
) -> np.ndarray:
    """Return probabilities for ``test`` from a dense NumPy logistic regression fitted only on ``train``."""
    numeric = list(features.numeric)
    categorical = list(features.categorical)
    levels = pd.get_dummies(train[categorical].astype(str)).columns

    def build_design_matrix(pdf):
        scaled = (pdf[numeric] - train[numeric].mean()) / train[numeric].std(ddof=0)
        one_hot = pd.get_dummies(pdf[categorical].astype(str)).reindex(
            columns=levels, fill_value=0
        )
        return np.column_stack([np.ones(len(pdf)), scaled, one_hot]).astype(float)

    x = build_design_matrix(train)
    y = train["churn"].to_numpy()
    weight = (len(y) / 2 / np.bincount(y))[y]
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (weight * p * (1 - p)) @ x + penalty,
            x.T @ (weight * (p - y)) + penalty @ beta,
        )
    return 1 / (1 + np.exp(-build_design_matrix(test) @ beta))


@pytest.fixture(scope="module")
def rows(spark):
    return training_rows(samples.customers(spark, samples.random_customers(900)))


def test_fit_rejects_single_class_data(spark):
    negatives_df = training_rows_without_folds(
        samples.customers(spark, samples.random_customers(40)).where("churn = 0")
    )
    with pytest.raises(ValueError, match="both stayers and churners"):
        LogisticLearner().fit(negatives_df, [Holdout()])


def test_constant_features_predict_probability_of_one_half(spark):
    records = [
        {"customer_id": str(i), **samples.make_attributes(), "churn": int(i < 2)}
        for i in range(9)
    ]
    train_df = training_rows_without_folds(samples.customers(spark, records))
    (fit,) = LogisticLearner().fit(train_df, [Holdout()])
    assert LinearEnsemble("1", (fit.as_member(),)).predict(
        train_df
    ).first().probability == pytest.approx(0.5)


def test_held_out_labels_do_not_leak_into_members_or_calibrators(rows):
    def score_first_fold(df):
        scores_df = calibrated_out_of_fold(
            df, LogisticLearner(), ["sigmoid", "isotonic"]
        )
        return scores_df.where("fold = 1").drop("y_true").collect()

    flipped_df = with_expressions(
        rows,
        y_true="if(fold = 1, 1 - churn, churn)",
        churn="if(fold = 1, 1 - churn, churn)",
    )
    assert_same_rows(score_first_fold(flipped_df), score_first_fold(rows))


def test_champion_round_trips_is_calibrated_and_imputes_nulls(spark, rows, tmp_path):
    champion = fit_champion(rows)
    champion.save(Output(spark, str(tmp_path)))
    assert LinearEnsemble.load(spark, str(tmp_path)) == champion
    assert {rule.term_name for rule in STANDARD_RULES} == {
        term.term_name for term in champion.members[0].terms
    }
    reasons = Explainer.deployed(spark, str(tmp_path)).score(rows).first().sentences
    assert len(reasons) == 3 and set(reasons) < {
        rule.sentence for rule in STANDARD_RULES
    }

    holdout = champion.predict(
        samples.customers(spark, samples.random_customers(3_000, seed=9))
    ).toPandas()
    assert roc_auc(holdout["churn"], holdout["probability"]) > 0.75
    assert holdout["probability"].mean() == pytest.approx(
        holdout["churn"].mean(), abs=0.04
    )

    median, mode = rows.selectExpr("median(monthly_charges)", "mode(partner)").first()
    nulls = {"monthly_charges": None, "partner": None}
    imputed = {"monthly_charges": median, "partner": mode}
    pair = [
        samples.make_attributes(total_charges=None, **changes)
        for changes in (nulls, {**imputed, "gender": "?"})
    ]
    null_row, imputed_row = champion.predict(samples.customers(spark, pair)).collect()
    assert null_row.probability == pytest.approx(imputed_row.probability)


def test_average_precision_works_as_cross_validator_evaluator(rows):
    classifier = LogisticRegression(labelCol="churn", elasticNetParam=1.0, maxIter=10)
    encoded_df = (
        PipelineModel(churn_pipeline(classifier, RAW_FEATURES).fit(rows).stages[:2])
        .transform(rows)
        .coalesce(1)
    )
    grid = [{classifier.regParam: penalty} for penalty in (10.0, 0.01)]
    cv = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=grid,
        evaluator=AveragePrecision(),
        numFolds=2,
    )
    best_model = cv.fit(encoded_df).bestModel
    scored_df = best_model.transform(encoded_df).select("churn", "probability")
    labels, probabilities = zip(*scored_df.collect())
    assert best_model.getRegParam() == 0.01
    expected = average_precision(
        labels, [probability[1] for probability in probabilities]
    )
    assert AveragePrecision().evaluate(scored_df) == pytest.approx(expected)


def test_fairness_audit_selects_eligible_option_with_smallest_gap(
    spark, medium_dir, tmp_path
):
    result = fairness.audit_fairness_options(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    customers = inputs.customers(spark, medium_dir).toPandas()
    contact_all_profit = (
        1000 * (3.6 * customers["monthly_charges"] * customers["churn"] - 50).mean()
    )
    assert (
        result["n_customers"].tolist() == [len(customers)] * 3
        and result["profit_per_1k"].min() > contact_all_profit
    )
    fairest = (
        result[result["eligible"]]
        .sort_values(["max_gap", "option_name"])["option_name"]
        .iloc[0]
    )
    audit = read_json(tmp_path / "fairness_audit.json")
    assert (
        result[result["selected"]]["option_name"].tolist()
        == [fairest]
        == [audit["selected"]]
    )
    assert len(audit["groups"]) == 12
