"""The eight retention features, derived the same way for training and for scoring."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayline.functions.numbers import finite
from stayline.functions.sql import balanced_sum, with_expressions, lit
from stayline.schema import (
    ADD_ONS,
    ALLOWED_VALUES,
    CATEGORICAL_ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    PROTECTED_ATTRIBUTES,
)

# Inclusive month range of each tenure bucket, and the label for a null or out-of-range tenure.
TENURE_BUCKETS = ((0, 6), (7, 12), (13, 24), (25, 48), (49, 72))
MISSING_BUCKET = "nan"

SERVICES = ("phone_service", "multiple_lines", *ADD_ONS)
PROTECTION_SERVICES = ("online_security", "tech_support")
DERIVED_NUMERIC_FEATURES = (
    "avg_monthly_spend",
    "charge_increase_ratio",
    "num_services",
)
FLAG_FEATURES = (
    "has_protection_bundle",
    "is_auto_pay",
    "is_month_to_month",
    "fiber_no_support",
)
DERIVED_FEATURES = ("tenure_bucket", *DERIVED_NUMERIC_FEATURES, *FLAG_FEATURES)

# Valid levels of each categorical feature in cleaned customer data, as strings.
LEVELS: dict[str, tuple[str, ...]] = {
    **{name: tuple(map(str, values)) for name, values in ALLOWED_VALUES.items()},
    "tenure_bucket": tuple(f"{low}-{high}m" for low, high in TENURE_BUCKETS),
    **dict.fromkeys(FLAG_FEATURES, ("0", "1")),
}


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric and categorical input columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def without(self, *excluded: str) -> FeatureSet:
        """Return a copy that excludes the given columns."""
        return FeatureSet(
            tuple(name for name in self.numeric if name not in excluded),
            tuple(name for name in self.categorical if name not in excluded),
        )


RAW_FEATURES = FeatureSet(NUMERIC_ATTRIBUTES, CATEGORICAL_ATTRIBUTES)
ALL_FEATURES = FeatureSet(
    NUMERIC_ATTRIBUTES + DERIVED_NUMERIC_FEATURES,
    (*CATEGORICAL_ATTRIBUTES, "tenure_bucket", *FLAG_FEATURES),
)
NON_PROTECTED_FEATURES = ALL_FEATURES.without(*PROTECTED_ATTRIBUTES)


def tenure_bucket(tenure: str) -> str:
    """Map a tenure to its bucket label, such as '7-12m'."""
    cases = " ".join(
        f"WHEN {tenure} BETWEEN {low} AND {high} THEN '{low}-{high}m'"
        for low, high in TENURE_BUCKETS
    )
    return f"CASE {cases} ELSE '{MISSING_BUCKET}' END"


def level_index(feature: str, levels: Sequence[str], null_index: int) -> str:
    """Return the 1-based index of the exact string match in ``levels``; 0 if unmatched, ``null_index`` if null."""

    def level_condition(level: str) -> str:
        is_flag = LEVELS.get(feature) == ("0", "1") and level in LEVELS[feature]
        return (
            f"{feature} = {level}" if is_flag else f"string({feature}) = {lit(level)}"
        )

    cases = "".join(
        f"WHEN {level_condition(level)} THEN {index} "
        for index, level in enumerate(levels, start=1)
    )
    return f"CASE {cases}WHEN {feature} IS NULL THEN {null_index} ELSE 0 END"


def with_features(customers: DataFrame, *, enabled: bool = True) -> DataFrame:
    """Add every retention feature whose input columns are present. A no-op when ``enabled=False``."""
    expressions = _feature_expressions(customers.columns) if enabled else {}
    return with_expressions(customers, **expressions) if expressions else customers


def _feature_expressions(columns: Collection[str]) -> dict[str, str]:
    def has_columns(*required: str) -> bool:
        return all(name in columns for name in required)

    service_flags = [_flag(f"{name} = 'Yes'") for name in SERVICES if has_columns(name)]
    protection_conditions = [
        f"{name} = 'Yes'" for name in PROTECTION_SERVICES if has_columns(name)
    ]
    avg_spend = _per_unit(finite("total_charges"), "tenure")
    # Without the Unicode flag, (?i) is case-insensitive for ASCII letters only.
    auto_pay_condition = (
        "contains(payment_method, 'automatic') OR payment_method RLIKE '(?i)automatic'"
    )
    candidates = {
        "tenure_bucket": (has_columns("tenure"), tenure_bucket("tenure")),
        "avg_monthly_spend": (has_columns("tenure", "total_charges"), avg_spend),
        "charge_increase_ratio": (
            has_columns(*NUMERIC_ATTRIBUTES),
            _per_unit(finite("monthly_charges"), avg_spend),
        ),
        "num_services": (service_flags, balanced_sum(service_flags)),
        "has_protection_bundle": (
            protection_conditions,
            _flag(" OR ".join(protection_conditions)),
        ),
        "is_auto_pay": (has_columns("payment_method"), _flag(auto_pay_condition)),
        "is_month_to_month": (
            has_columns("contract"),
            _flag("contract = 'Month-to-month'"),
        ),
        "fiber_no_support": (
            has_columns("internet_service", "tech_support"),
            _flag("internet_service = 'Fiber optic' AND tech_support = 'No'"),
        ),
    }
    return {name: sql for name, (has_inputs, sql) in candidates.items() if has_inputs}


def _flag(condition: str) -> str:
    return f"if({condition}, 1, 0)"


def _per_unit(amount: str, units: str) -> str:
    """Return ``amount / max(units, 1)``, propagating nulls. Avoids ``greatest``, which ignores nulls."""
    return f"({amount} / if({units} < 1, 1, {units}))"
