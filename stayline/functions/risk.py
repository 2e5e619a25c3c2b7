"""SQL expressions that map churn probabilities to risk tiers, recommended actions and expected profit."""

from __future__ import annotations

from stayline.functions.numbers import finite
from stayline.functions.sql import lit
from stayline.schema import UNKNOWN_ID
from stayline.settings import ECONOMICS, OPERATING_THRESHOLD, Economics

# Recommended agent action for each tier, ordered from highest to lowest risk.
TIER_ACTIONS = {"High": "offer", "Medium": "engage", "Low": "none"}
TIERS = tuple(TIER_ACTIONS)

# Matches rows with a known customer id; the comparison also filters out null ids.
HAS_CUSTOMER_ID = f"customer_id != {lit(UNKNOWN_ID)}"


def rounded_probability(probability: str) -> str:
    """Round a probability to four decimal places for reporting, using half-even rounding."""
    return f"(rint({probability} * 1e4D) / 1e4D)"


def tier_thresholds(threshold: float = OPERATING_THRESHOLD) -> dict[str, float]:
    """Return the minimum probability for each tier."""
    return dict(zip(TIERS, (threshold, threshold / 2, 0.0)))


def risk_tier(probability: str, threshold: float = OPERATING_THRESHOLD) -> str:
    """Assign 'High' at or above the contact threshold, 'Medium' at or above half of it, and 'Low' below that."""
    cases = " ".join(
        f"WHEN {probability} >= {lit(low)} THEN '{tier}'"
        for tier, low in tier_thresholds(threshold).items()
    )
    return f"CASE {cases} END"


def tier_counts(tier: str) -> dict[str, str]:
    """Return aggregate expressions for ``high_count``, ``medium_count`` and ``low_count``."""
    return {f"{name.lower()}_count": f"count_if({tier} = '{name}')" for name in TIERS}


def next_action(tier: str) -> str:
    """Map a tier to its recommended action."""
    return (
        f"CASE {tier} "
        + " ".join(
            f"WHEN '{name}' THEN '{action}'" for name, action in TIER_ACTIONS.items()
        )
        + " END"
    )


def customer_value(economics: Economics = ECONOMICS) -> str:
    """Return the revenue from retaining the customer, or 0 if ``monthly_charges`` is null or non-finite."""
    return f"({economics.months_retained} * {finite('monthly_charges', 0.0)})"


def expected_offer_profit(probability: str, economics: Economics = ECONOMICS) -> str:
    """Return the expected profit of a retention offer, given the customer's churn probability."""
    expected_revenue = (
        f"{probability} * {lit(economics.success_rate)} * {customer_value(economics)}"
    )
    return f"({expected_revenue} - {lit(economics.offer_cost)})"
