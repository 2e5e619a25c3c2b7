"""Model metrics per customer segment, recall parity between protected groups, and the cost of bias mitigation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayline.functions.features import tenure_bucket
from stayline.functions.numbers import safe_divide
from stayline.functions.risk import customer_value
from stayline.functions.sql import with_expressions, explode_rows, lit, aliased_columns
from stayline.operators.metrics import evaluate
from stayline.settings import ECONOMICS, OPERATING_THRESHOLD, Economics

SEGMENTS = (
    "gender",
    "senior_citizen",
    "contract",
    "internet_service",
    "payment_method",
    "tenure_bucket",
)

# The two groups compared for each protected attribute, and the maximum allowed recall gap between them.
COMPARED_GROUPS = {"gender": ("Female", "Male"), "senior_citizen": (0, 1)}
MAX_RECALL_GAP = 0.05

# The features each mitigation option excludes from the model, and the maximum allowed relative profit loss.
UNMITIGATED = "all_features"
MITIGATION_OPTIONS = {
    UNMITIGATED: (),
    "no_gender": ("gender",),
    "no_gender_senior": ("gender", "senior_citizen"),
}
MAX_PROFIT_LOSS = 0.05

_PROTECTED_GROUPS = [
    (attribute, value)
    for attribute, values in COMPARED_GROUPS.items()
    for value in values
]


def compute_segment_metrics(
    scores: DataFrame,
    threshold: float = OPERATING_THRESHOLD,
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Compute metrics for ``prob`` overall and for every value of each segment column in a single scan."""
    if "tenure_bucket" in segments:
        scores = with_expressions(scores, tenure_bucket=tenure_bucket("tenure"))
    segment_exprs = {
        "Overall": "'All Customers'",
        **{name: f"string({name})" for name in segments},
    }
    segment_rows = explode_rows(
        {"slice_type": lit(name), "subgroup": expr}
        for name, expr in segment_exprs.items()
    )
    segmented_df = scores.select("y_true", "prob", segment_rows).filter(
        "subgroup IS NOT NULL"
    )
    rates = (
        "base_rate",
        "selection_rate",
        "recall_at_tau",
        "false_positive_rate",
        "precision_at_tau",
        "f1_at_tau",
    )
    metrics_df = evaluate(
        segmented_df,
        ("n_churners", *rates, "roc_auc", "pr_auc"),
        ["slice_type", "subgroup"],
        threshold,
    )
    return metrics_df.withColumnsRenamed(
        {
            "n_rows": "n_samples",
            "n_churners": "n_positives",
            "recall_at_tau": "recall_tpr",
        }
    )


def compute_group_rates(
    scores: DataFrame, by: Sequence[str] = (), threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compute churn rate, contact rate, precision and recall per protected group, with its attribute's recall gap."""
    group_rows = explode_rows(
        {
            "attribute_name": lit(attribute),
            "subgroup": lit(str(value)),
            "n_records": f"{attribute}_{value}_rows",
            "base_rate": safe_divide(
                f"{attribute}_{value}_churners", f"{attribute}_{value}_rows"
            ),
            "contact_rate": safe_divide(
                f"{attribute}_{value}_contacted", f"{attribute}_{value}_rows"
            ),
            "precision_at_tau": safe_divide(
                f"{attribute}_{value}_caught", f"{attribute}_{value}_contacted"
            ),
            "recall_at_tau": _recall_expr(attribute, value),
            "recall_gap": _recall_gap_expr(attribute),
            "passed": _parity_condition(attribute),
        }
        for attribute, value in _PROTECTED_GROUPS
    )
    return _count_protected_groups(scores, by, threshold).select(*by, group_rows)


def check_recall_parity(
    scores: DataFrame, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Return one row per protected attribute, indicating whether its recall gap is within ``MAX_RECALL_GAP``."""
    status = f"if({_parity_condition('gender')}, if({_parity_condition('senior_citizen')}, 'passed', 'gender_only'), 'failed')"
    attribute_rows = explode_rows(
        {
            "attribute_name": lit(attribute),
            "churners_a": f"{attribute}_{a}_churners",
            "churners_b": f"{attribute}_{b}_churners",
            "recall_a": _recall_expr(attribute, a),
            "recall_b": _recall_expr(attribute, b),
            "recall_gap": _recall_gap_expr(attribute),
            "passed": _parity_condition(attribute),
            "status": status,
        }
        for attribute, (a, b) in COMPARED_GROUPS.items()
    )
    return _count_protected_groups(scores, (), threshold).select(attribute_rows)


def choose_mitigation(
    scores: DataFrame,
    threshold: float = OPERATING_THRESHOLD,
    economics: Economics = ECONOMICS,
) -> DataFrame:
    """Compute profit and recall gaps per ``option_name``.

    ``selected`` marks the option with the smallest ``max_gap`` among those within ``MAX_PROFIT_LOSS``.
    """
    retained_value = f"if(y_true = 1, {lit(economics.success_rate)} * {customer_value(economics)}, 0)"
    profit = f"1000 * avg(if(prob >= {lit(threshold)}, {retained_value} - {lit(economics.offer_cost)}, 0))"
    counts = _count_protected_groups(
        scores, ["option_name"], threshold, n_customers="count(*)", profit_per_1k=profit
    )
    gaps = {
        "gender_gap": _recall_gap_expr("gender"),
        "senior_gap": _recall_gap_expr("senior_citizen"),
    }
    baseline_profit = (
        f"max(if(option_name = '{UNMITIGATED}', profit_per_1k, NULL)) OVER ()"
    )
    is_eligible = f"{baseline_profit} - profit_per_1k <= {lit(MAX_PROFIT_LOSS)} * abs({baseline_profit})"
    option_metrics = counts.select(
        "option_name",
        "n_customers",
        "profit_per_1k",
        *aliased_columns(
            **gaps,
            max_gap=f"greatest({', '.join(gaps.values())})",
            eligible=f"coalesce({is_eligible}, true)",
        ),
    )
    best_option = (
        "(min(if(eligible, struct(max_gap, option_name), NULL)) OVER ()).option_name"
    )
    return with_expressions(option_metrics, selected=f"option_name = {best_option}")


def _count_protected_groups(
    scores: DataFrame, by: Sequence[str], threshold: float, **extra: str
) -> DataFrame:
    """Aggregate counts into one wide row per ``by`` group, so that empty protected groups get zero counts."""
    is_contacted = f"prob >= {lit(threshold)}"
    conditions = {
        "rows": "true",
        "churners": "y_true = 1",
        "contacted": is_contacted,
        "caught": f"y_true = 1 AND {is_contacted}",
    }
    count_exprs = {
        f"{attribute}_{value}_{suffix}": f"count_if({attribute} = {lit(value)} AND {condition})"
        for attribute, value in _PROTECTED_GROUPS
        for suffix, condition in conditions.items()
    }
    return scores.groupBy(*by).agg(*aliased_columns(**count_exprs, **extra))


def _recall_expr(attribute: str, value: object) -> str:
    return safe_divide(f"{attribute}_{value}_caught", f"{attribute}_{value}_churners")


def _recall_gap_expr(attribute: str) -> str:
    recall_a, recall_b = (
        _recall_expr(attribute, value) for value in COMPARED_GROUPS[attribute]
    )
    return f"abs({recall_a} - {recall_b})"


def _parity_condition(attribute: str) -> str:
    return f"{_recall_gap_expr(attribute)} <= {lit(MAX_RECALL_GAP)}"
