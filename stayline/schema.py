"""Customer attributes, their allowed values and the input table schemas."""

from __future__ import annotations

from collections.abc import Mapping

UNKNOWN_ID = "UNKNOWN"

YES_NO = ("Yes", "No")
ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
PROTECTED_ATTRIBUTES = ("gender", "senior_citizen")
NUMERIC_ATTRIBUTES = ("tenure", "monthly_charges", "total_charges")

# Allowed values for each categorical attribute, in column order.
ALLOWED_VALUES: dict[str, tuple] = {
    "gender": ("Male", "Female"),
    "senior_citizen": (0, 1),
    "partner": YES_NO,
    "dependents": YES_NO,
    "phone_service": YES_NO,
    "multiple_lines": (*YES_NO, "No phone service"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    **dict.fromkeys(ADD_ONS, (*YES_NO, "No internet service")),
    "contract": ("Month-to-month", "One year", "Two year"),
    "paperless_billing": YES_NO,
    "payment_method": (
        "Electronic check",
        "Mailed check",
        "Bank transfer (automatic)",
        "Credit card (automatic)",
    ),
}
CATEGORICAL_ATTRIBUTES = tuple(ALLOWED_VALUES)

# Maximum tenure, in months, accepted for training and for scoring.
MAX_TRAINING_TENURE = 72
MAX_SCORING_TENURE = 100

ATTRIBUTE_TYPES = {
    "gender": "string",
    "senior_citizen": "int",
    "partner": "string",
    "dependents": "string",
    "tenure": "int",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    **dict.fromkeys(ADD_ONS, "string"),
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charges": "double",
    "total_charges": "double",
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)

# Raw snapshots store total_charges and the churn label as strings; cleaning converts both to numeric types.
SNAPSHOT_TYPES = {
    "customer_id": "string",
    **ATTRIBUTE_TYPES,
    "total_charges": "string",
    "churn": "string",
}
CUSTOMER_TYPES = {"customer_id": "string", **ATTRIBUTE_TYPES, "churn": "int"}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "subscribers": SNAPSHOT_TYPES,
    "export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "batch_records": {
        "record_id": "bigint",
        "batch_id": "bigint",
        "batch_month": "date",
        "received_at": "timestamp_ntz",
        **CUSTOMER_TYPES,
    },
    "score_requests": {
        "request_id": "bigint",
        "caller": "string",
        "sent_at": "timestamp_ntz",
        "logged_at": "timestamp_ntz",
        "endpoint": "string",
        "payload": "string",
    },
    "oof_scores": {
        "customer_id": "string",
        "y_true": "int",
        **dict.fromkeys(
            ("prob_uncal", "prob_sigmoid", "prob_isotonic", "monthly_charges"), "double"
        ),
    },
    "holdout_scores": {
        "customer_id": "string",
        "gender": "string",
        "senior_citizen": "int",
        **dict.fromkeys(("contract", "internet_service", "payment_method"), "string"),
        "tenure": "int",
        "monthly_charges": "double",
        "y_true": "int",
        **dict.fromkeys(("prob", "prob_uncal", "prob_runner_up"), "double"),
    },
    "experiment_scores": {
        "experiment": "string",
        "fold": "int",
        "customer_id": "string",
        "gender": "string",
        "senior_citizen": "int",
        "monthly_charges": "double",
        "y_true": "int",
        "prob": "double",
    },
    "model_members": {
        "member_id": "bigint",
        "model_version": "string",
        **dict.fromkeys(("intercept", "cal_slope", "cal_shift"), "double"),
    },
    "model_terms": {
        "term_id": "bigint",
        "member_id": "bigint",
        "term_name": "string",
        "feature": "string",
        "is_numeric": "boolean",
        "category": "string",
        **dict.fromkeys(("fill_value", "center", "spread", "weight"), "double"),
    },
    "reason_rules": {
        "rule_id": "bigint",
        "term_name": "string",
        "applies": "string",
        "cutoff": "double",
        "reason_group": "string",
        "sentence": "string",
    },
    "market_series": {
        "report_date": "date",
        "plan_type": "string",
        "subscriptions": "bigint",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
