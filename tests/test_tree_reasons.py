"""Tests for ranking tree model attributions and mapping them to reason text."""

from __future__ import annotations

from stayline.functions.features import ALL_FEATURES
from stayline.functions.sql import with_expressions, lit
from stayline.models.tree_reasons import with_reasons
from stayline.models.wording import ReasonRule
from stayline.runtime import materialize
from tests import samples
from tests.support import physical_plan


def test_with_reasons_uses_native_sort_and_skips_nulls_and_duplicate_groups(spark):
    contributions = dict.fromkeys(ALL_FEATURES.names, 0.0) | {
        "total_charges": 3.0,
        "contract": 2.0,
        "tenure": 1.0,
    }
    attributions_expr = f"map_from_arrays({lit(list(contributions))}, {lit(list(contributions.values()))})"
    records_df = with_expressions(
        samples.customers(spark, [samples.make_attributes(total_charges=None)]),
        attributions=attributions_expr,
    )
    rules = [
        ReasonRule("total_charges", "always", 0.0, "bill", "Paid much"),
        ReasonRule("contract", "always", 0.0, "plan", "Names no level"),
        ReasonRule("contract=Month-to-month", "always", 0.0, "tenure", "Free to leave"),
    ]
    explained_df = with_reasons(materialize(records_df), rules, top=2)
    (actual,) = explained_df.collect()
    assert actual.reason_groups == ["tenure", "dependents=Yes"]
    assert (
        actual.sentences
        == actual.quoted_sentences
        == ["Free to leave", "dependents=Yes"]
    )
    assert "sort_array(array(" in physical_plan(explained_df)
