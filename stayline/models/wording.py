"""Rules that map model terms to readable reasons, and the standard set published with every new model."""

from __future__ import annotations

from dataclasses import dataclass

from stayline.functions.features import TENURE_BUCKETS
from stayline.functions.sql import lit
from stayline.schema import ADD_ONS


@dataclass(frozen=True)
class ReasonRule:
    """Reason text for a term. ``applies`` is 'always', 'negative' (the contribution), 'at_most' or 'above' (the cutoff)."""

    term_name: str
    applies: str
    cutoff: float
    reason_group: str
    sentence: str

    def condition(self, value_expr: str, contribution_expr: str) -> str:
        """Build the rule's SQL predicate from expressions for the feature value and the term's contribution."""
        conditions = {
            "always": "true",
            "negative": f"{contribution_expr} < 0",
            "at_most": f"{value_expr} <= {lit(self.cutoff)}",
            "above": f"{value_expr} > {lit(self.cutoff)}",
        }
        return conditions.get(self.applies, "false")


# Rules that depend on the customer's feature value. They are listed first so they take precedence when they match.
_CONDITIONAL_RULES = (
    ReasonRule("tenure", "at_most", 6.0, "tenure", "Signed up six months ago or less"),
    ReasonRule("tenure", "negative", 0.0, "tenure", "Has stayed longer than most"),
    ReasonRule("monthly_charges", "above", 70.0, "charges", "Monthly bill is over 70"),
)

# Reason text keyed by reason group, then by term.
_UNCONDITIONAL_REASONS = {
    "contract": {
        "contract=Month-to-month": "Can cancel in any month",
        "is_month_to_month=1": "Can cancel in any month",
        "contract=One year": "On a one-year contract",
        "contract=Two year": "On a two-year contract",
        "is_month_to_month=0": "On a fixed-term contract",
    },
    "tenure": {
        "tenure": "Length of the relationship adds to the risk",
        **{
            f"tenure_bucket={low}-{high}m": f"A customer for {low} to {high} months"
            for low, high in TENURE_BUCKETS
        },
    },
    "payment": {
        "payment_method=Electronic check": "Pays by electronic check",
        "payment_method=Mailed check": "Pays by mailed check",
        "payment_method=Bank transfer (automatic)": "Pays by standing bank transfer",
        "payment_method=Credit card (automatic)": "Pays by stored credit card",
        "is_auto_pay=0": "Pays each bill by hand",
        "is_auto_pay=1": "Pays automatically",
    },
    "billing": {
        "paperless_billing=Yes": "Is billed online",
        "paperless_billing=No": "Is billed on paper",
    },
    "internet": {
        "internet_service=Fiber optic": "Has a fiber line",
        "internet_service=DSL": "Has a DSL line",
        "internet_service=No": "Has no internet service",
        **{
            f"{name}=No internet service": "Has no internet service" for name in ADD_ONS
        },
    },
    "phone": {
        "phone_service=Yes": "Has a phone line",
        "phone_service=No": "Has no phone line",
        "multiple_lines=No phone service": "Has no phone line",
        "multiple_lines=No": "Has a single phone line",
        "multiple_lines=Yes": "Has several phone lines",
    },
    "fiber_support": {
        "fiber_no_support=1": "Has fiber but no technical support",
        "fiber_no_support=0": "Has no unsupported fiber line",
    },
    "bundle": {
        "has_protection_bundle=0": "Has neither security nor support",
        "has_protection_bundle=1": "Has security or support",
    },
    **{
        name: {
            f"{name}=Yes": f"Takes {name.replace('_', ' ')}",
            f"{name}=No": f"Lacks {name.replace('_', ' ')}",
        }
        for name in ADD_ONS
    },
    "services": {"num_services": "Number of services affects the risk"},
    "charges": {"monthly_charges": "Monthly bill affects the risk"},
    "total_charges": {"total_charges": "Total billed so far affects the risk"},
    "avg_spend": {"avg_monthly_spend": "Average bill affects the risk"},
    "charge_trend": {"charge_increase_ratio": "Change in the bill affects the risk"},
    "partner": {"partner=No": "Has no partner", "partner=Yes": "Has a partner"},
    "dependents": {
        "dependents=No": "Has no dependents",
        "dependents=Yes": "Has dependents",
    },
}

STANDARD_RULES = (
    *_CONDITIONAL_RULES,
    *(
        ReasonRule(term, "always", 0.0, group, text)
        for group, terms in _UNCONDITIONAL_REASONS.items()
        for term, text in terms.items()
    ),
)
