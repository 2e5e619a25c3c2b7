"""Error analysis: confusion matrix and profiles of misclassified customers."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame

from stayline.functions.numbers import finite, safe_divide
from stayline.functions.sql import with_expressions, explode_rows, lit, aliased_columns
from stayline.operators.ordering import top_n_per_group
from stayline.settings import OPERATING_THRESHOLD

# Outcome names, indexed by true label and then by predicted label.
CORRECT = "Correct"
ERROR_TYPES = ((CORRECT, "False Positive"), ("False Negative", CORRECT))

PROFILE_COLUMNS = ("prob", "tenure", "monthly_charges")


def with_error_types(
    scores: DataFrame, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Add the ``predicted`` label and its ``error_type``."""
    predictions = with_expressions(scores, predicted=f"int(prob >= {lit(threshold)})")
    return with_expressions(
        predictions, error_type=f"get(get({lit(ERROR_TYPES)}, y_true), predicted)"
    )


def compute_confusion_matrix(
    scores: DataFrame, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Return all four confusion matrix cells, including empty ones, with the means of ``PROFILE_COLUMNS``."""
    agg_exprs, cells = {"_rows": "count(*)"}, []
    for label, prediction in product((0, 1), repeat=2):
        condition, cell_col = (
            f"y_true = {label} AND predicted = {prediction}",
            f"_{label}{prediction}",
        )
        agg_exprs[cell_col] = f"count_if({condition})"
        agg_exprs.update(
            {
                f"{cell_col}_{name}": f"avg(if({condition}, {finite(name)}, NULL))"
                for name in PROFILE_COLUMNS
            }
        )
        cells.append(
            {
                "y_true": lit(label),
                "predicted": lit(prediction),
                "error_type": lit(ERROR_TYPES[label][prediction]),
                "n_rows": cell_col,
                "share": safe_divide(cell_col, "_rows"),
                **{f"mean_{name}": f"{cell_col}_{name}" for name in PROFILE_COLUMNS},
            }
        )
    return (
        with_error_types(scores, threshold)
        .agg(*aliased_columns(**agg_exprs))
        .select(explode_rows(cells))
    )


def get_most_confident_errors(predictions: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most confident misclassifications per error type, ranked in ``error_rank``."""
    errors = with_expressions(
        predictions.filter(f"error_type != '{CORRECT}'"),
        _confidence="if(predicted = 1, prob, -prob)",
    )
    top_errors = top_n_per_group(
        errors, ["error_type"], ["_confidence DESC", "customer_id"], limit, "error_rank"
    )
    return top_errors.drop("_confidence")
