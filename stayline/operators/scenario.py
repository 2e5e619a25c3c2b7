"""Simulate an adverse market shift in the customer data to test how the model and its monitors respond to drift."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayline.functions.draws import standard_normal, uniform, uniform_int
from stayline.functions.sql import with_expressions, lit
from stayline.settings import SEED

# Standard deviations of the noise on each customer's price factor (relative) and recomputed total (absolute).
PRICE_NOISE = 0.05
TOTAL_CHARGES_NOISE = 5.0

# Maximum tenure of a new customer, in months.
NEW_CUSTOMER_MONTHS = 6


@dataclass(frozen=True)
class MarketShift:
    """Scenario parameters: a price multiplier and the probability of each change for eligible customers."""

    price_factor: float = 1.25
    to_month_to_month: float = 0.35
    dsl_to_fiber: float = 0.25
    to_electronic_check: float = 0.20
    to_newcomer: float = 0.30


def apply_market_shift(
    customers: DataFrame, shift: MarketShift, seed: int = SEED, key: str = "customer_id"
) -> DataFrame:
    """Apply ``shift`` to the columns that are present. Random draws derive from ``key``, so reruns are reproducible."""

    def replace_randomly(
        column: str, eligible: str, probability: float, new_value: str
    ) -> str:
        return f"if({eligible} AND {uniform(key, seed, column)} < {lit(probability)}, {new_value}, {column})"

    price_multiplier = f"{lit(shift.price_factor)} * (1 + {lit(PRICE_NOISE)} * {standard_normal(key, seed, 'price')})"
    new_tenure = f"int({uniform_int(key, seed, 'newcomer', NEW_CUSTOMER_MONTHS)})"
    changes = {
        "monthly_charges": f"bround(monthly_charges * {price_multiplier}, 2)",
        "contract": replace_randomly(
            "contract", "true", shift.to_month_to_month, "'Month-to-month'"
        ),
        "internet_service": replace_randomly(
            "internet_service",
            "internet_service = 'DSL'",
            shift.dsl_to_fiber,
            "'Fiber optic'",
        ),
        "payment_method": replace_randomly(
            "payment_method", "true", shift.to_electronic_check, "'Electronic check'"
        ),
        "tenure": replace_randomly(
            "tenure", f"tenure > {NEW_CUSTOMER_MONTHS}", shift.to_newcomer, new_tenure
        ),
    }
    shifted = with_expressions(
        customers,
        **{name: sql for name, sql in changes.items() if name in customers.columns},
    )
    if not {"tenure", "monthly_charges", "total_charges"} <= set(customers.columns):
        return shifted
    total = f"monthly_charges * tenure + {lit(TOTAL_CHARGES_NOISE)} * {standard_normal(key, seed, 'total')}"
    return with_expressions(
        shifted, total_charges=f"bround(if({total} < 0, 0, {total}), 2)"
    )
