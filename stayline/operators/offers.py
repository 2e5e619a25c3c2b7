"""Retention offers expressed as changes to customer records, for what-if scoring of churn risk."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from stayline.functions.sql import array, with_expressions, lit


class Offer(NamedTuple):
    """An offer's eligibility condition (``fits``) and column updates (``changes``), as SQL expressions."""

    fits: str
    changes: Mapping[str, str]


OFFERS = {
    "one_year": Offer("contract = 'Month-to-month'", {"contract": "'One year'"}),
    "free_support": Offer(
        "internet_service = 'Fiber optic' AND tech_support = 'No'",
        {"tech_support": "'Yes'"},
    ),
    "auto_pay": Offer(
        "payment_method IN ('Electronic check', 'Mailed check')",
        {
            "payment_method": "'Credit card (automatic)'",
            "monthly_charges": "monthly_charges - 5",
        },
    ),
    "protection": Offer(
        "online_security = 'No' OR online_backup = 'No'",
        {
            name: f"if({name} = 'No', 'Yes', {name})"
            for name in ("online_security", "online_backup")
        },
    ),
}


def apply_offers(
    customers: DataFrame, offers: Mapping[str, Offer] = OFFERS
) -> DataFrame:
    """Return one row per customer record and eligible ``offer``, with the offer's changes applied."""
    eligible_offers = array(
        f"if({offer.fits}, {lit(name)}, NULL)" for name, offer in offers.items()
    )
    update_exprs: dict[str, str] = {}
    for name, offer in offers.items():
        for column, expr in offer.changes.items():
            update_exprs[column] = (
                f"if(offer = {lit(name)}, {expr}, {update_exprs.get(column, column)})"
            )
    return with_expressions(
        with_expressions(customers, offer=f"explode(array_compact({eligible_offers}))"),
        **update_exprs,
    )
