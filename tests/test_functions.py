"""Tests for row-level expressions."""

from __future__ import annotations

import bisect

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stayline.functions import draws, numbers, risk
from stayline.functions.features import DERIVED_FEATURES, with_features
from stayline.functions.sql import lit
from stayline.runtime import create_local_df
from stayline.schema import ADD_ONS, ATTRIBUTE_TYPES
from tests import samples


def evaluate(spark, sql_expr, values, data_type="double"):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"x {data_type}")
        .selectExpr(sql_expr)
        .collect()
    ]


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.one_of(st.text(), st.floats(allow_nan=False), st.lists(st.text(), min_size=1))
)
@example("${spark.app.name} it's \\u0041 \\")
def test_literals_round_trip(spark, value):
    assert evaluate(spark, lit(value), [0.0]) == [value]


def test_parses_only_plain_decimal_numbers(spark):
    texts = [
        "12",
        "+88.",
        "-.5",
        "1.25e3",
        "",
        ".",
        "e3",
        "NaN",
        "inf",
        "310d",
        "0x1p3",
        "1,204",
        "１２",
        " 5",
        "5\n",
    ]
    assert (
        evaluate(spark, numbers.decimal_number("x"), texts, "string")
        == [12, 88, -0.5, 1250] + [None] * 11
    )
    assert evaluate(
        spark, numbers.decimal_number("x", padded=True), [" 5\n", " 5"], "string"
    ) == [5, None]


@pytest.mark.parametrize(
    ("comparison", "search"), [(">=", bisect.bisect_right), (">", bisect.bisect_left)]
)
def test_bucket_index_matches_bisect(spark, comparison, search):
    edges = [i * 0.1 for i in range(1, 10)]
    values = [0.0, 0.3, 0.6, 0.7, 1.0, *edges]
    assert evaluate(spark, numbers.bucket_index("x", edges, comparison), values) == [
        search(edges, v) for v in values
    ]


def test_risk_tiers_use_rounded_probability(spark):
    tier_expr = risk.risk_tier(risk.rounded_probability("x"))
    assert evaluate(spark, tier_expr, [0.18816, 0.18814, 0.09406, 0.094, 0.0]) == [
        "High",
        "Medium",
        "Medium",
        "Low",
        "Low",
    ]
    assert evaluate(spark, risk.rounded_probability("x"), [0.03125, 0.09375]) == [
        0.0312,
        0.0938,
    ]


def test_random_draws_match_expected_distributions_and_are_uncorrelated(spark):
    draws_df = (
        spark.range(100_000)
        .selectExpr(
            "id",
            f"{draws.uniform('id', 1, 'a')} AS u",
            f"{draws.uniform('id', 1, 'b')} AS v",
        )
        .selectExpr(
            "u",
            "v",
            f"{draws.standard_normal('id', 1, 'a')} AS z",
            f"{draws.poisson_count('u')} AS k",
        )
        .toPandas()
    )
    assert np.allclose(draws_df.mean(), [0.5, 0.5, 0, 1], atol=0.015)
    assert np.allclose(draws_df.var(), [1 / 12, 1 / 12, 1, 1], rtol=0.03)
    assert abs(draws_df["u"].corr(draws_df["v"])) < 0.015


def test_derived_features_match_hand_computed_values(spark):
    no_add_ons = {**dict.fromkeys(ADD_ONS, "No"), "multiple_lines": "No"}
    rows = [
        samples.make_attributes(
            tenure=0,
            monthly_charges=30.0,
            total_charges=0.0,
            internet_service="Fiber optic",
            **no_add_ons,
        ),
        samples.make_attributes(
            tenure=24,
            total_charges=960.0,
            contract="One year",
            payment_method="Debit (Automatic)",
        ),
        samples.make_attributes(tenure=None, **{**no_add_ons, "tech_support": "Yes"}),
    ]
    actual = (
        with_features(samples.table(spark, rows, ATTRIBUTE_TYPES))
        .select(*DERIVED_FEATURES)
        .collect()
    )
    assert actual == [
        ("0-6m", 0.0, 30.0, 1, 0, 0, 1, 1),
        ("13-24m", 40.0, 1.25, 8, 1, 1, 0, 0),
        ("nan", None, None, 2, 1, 0, 1, 0),
    ]


def test_features_are_skipped_when_disabled_or_missing_input_columns(spark):
    partial_df = create_local_df(
        spark, [(3, "Two year")], "tenure int, contract string"
    )
    assert with_features(partial_df).columns == [
        "tenure",
        "contract",
        "tenure_bucket",
        "is_month_to_month",
    ]
    assert with_features(partial_df, enabled=False) is partial_df
