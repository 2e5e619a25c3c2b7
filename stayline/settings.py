"""Default business assumptions and release criteria for the jobs."""

from __future__ import annotations

from dataclasses import dataclass

SEED = 42
MODEL_VERSION = "1.1.0"

# Minimum churn probability for contacting a customer under the deployed model. The Medium tier starts at half of it.
OPERATING_THRESHOLD = 0.1882

# Cutoffs of the deployed model under each targeting strategy.
STRATEGY_CUTOFFS = {
    "profit_optimal": OPERATING_THRESHOLD,
    "budget_top30": 0.3667,
    "budget_top20": 0.4714,
}

# Train, validation and test fractions, and the number of cross-validation folds.
SPLIT_SHARES = (0.70, 0.15, 0.15)
FOLDS = 5

# A snapshot or export with fewer rows is presumed to be truncated.
MIN_SNAPSHOT_ROWS = 5_000


@dataclass(frozen=True)
class Economics:
    """Cost and benefit assumptions for a retention offer.

    An offer retains a would-be churner with probability ``success_rate``. A retained customer is worth
    ``months_retained`` times their monthly charges, or ``flat_value`` when individual charges are not used.
    """

    offer_cost: float = 50.0
    success_rate: float = 0.30
    months_retained: int = 12
    flat_value: float = 780.0

    def __post_init__(self) -> None:
        if self.offer_cost < 0 or not 0 <= self.success_rate <= 1:
            raise ValueError(
                f"Offer cost must be at least 0 and success rate between 0 and 1, got {self}"
            )


ECONOMICS = Economics()
