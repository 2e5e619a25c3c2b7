"""Out-of-fold scoring for any learner, with or without nested calibration.

Training rows are cleaned customer records with their features, a ``fold`` and a ``part``. Folds (the outer split)
are held out for testing. Within the remaining folds, parts (the inner split) are held out for calibration.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, Protocol

from pyspark.sql import DataFrame

from stayline.functions.features import with_features
from stayline.functions.sql import with_expressions, lit, aliased_columns
from stayline.models.calibrators import CALIBRATORS
from stayline.operators.calibration import METHOD_COLUMNS
from stayline.operators.sampling import stratified_folds
from stayline.runtime import run_concurrently, materialize, stored
from stayline.settings import FOLDS, SEED

# Columns kept with held-out scores so that quality, profit and fairness can be evaluated without a join.
PASSTHROUGH_COLUMNS = (
    "customer_id",
    "fold",
    "y_true",
    "monthly_charges",
    "gender",
    "senior_citizen",
)


@dataclass(frozen=True)
class Holdout:
    """The fold and the part excluded from one model's training set; 0 excludes none."""

    fold: int = 0
    part: int = 0

    @property
    def withheld(self) -> str:
        return f"(fold = {self.fold} OR part = {self.part})"

    def trains_on(self, fold: Any, part: Any) -> Any:
        """Test training set membership (the negation of ``withheld``) for scalars or arrays."""
        return (fold != self.fold) & (part != self.part)


def cv_holdouts(folds: int = FOLDS) -> list[Holdout]:
    """Return one holdout per fold, for k-fold cross-validation."""
    return [Holdout(fold) for fold in range(1, folds + 1)]


def nested_holdouts(folds: int = FOLDS, parts: int = FOLDS) -> list[Holdout]:
    """Return one holdout per (fold, part) pair, for nested calibration."""
    return [
        Holdout(fold, part)
        for fold in range(1, folds + 1)
        for part in range(1, parts + 1)
    ]


class Learner(Protocol):
    """Fits multiple models on overlapping subsets of the same training rows."""

    def fit(self, training_df: DataFrame, holdouts: Sequence[Holdout]) -> list:
        """Fit one model per holdout. Held-out rows must not leak into the model or its preprocessing."""

    def score_withheld(
        self, training_df: DataFrame, holdouts: Sequence[Holdout], models: Sequence
    ) -> DataFrame:
        """Score each model's held-out rows, returning ``PASSTHROUGH_COLUMNS``, the model index ``member`` and ``prob``."""


def training_rows(
    customers_df: DataFrame, seed: int = SEED, parts: int = FOLDS, folds: int = FOLDS
) -> DataFrame:
    """Assign cleaned customers to stratified folds and parts, and persist the result for all subsequent fits.

    Storage is columnar because the rows are wide and most of their many consumers read only a few columns.
    """
    return stored(
        training_rows_with_folds(customers_df, seed, parts, folds), "training_rows"
    )


def training_rows_with_folds(
    customers_df: DataFrame, seed: int = SEED, parts: int = FOLDS, folds: int = FOLDS
) -> DataFrame:
    """Like ``training_rows``, but leave persisting the result to the caller."""
    return _with_features_and_label(stratified_folds(customers_df, folds, seed, parts))


def training_rows_without_folds(customers_df: DataFrame) -> DataFrame:
    """Build and persist training rows for a single fit with no holdout."""
    return stored(
        with_expressions(_with_features_and_label(customers_df), fold="1", part="1"),
        "training_rows",
    )


def require_both_classes(class_counts: Sequence[float]) -> None:
    """Fail unless the training rows hold stayers and churners."""
    if not all(class_counts):
        raise ValueError(
            "A churn model needs both stayers and churners, got {:.0f} and {:.0f}".format(
                *class_counts
            )
        )


def out_of_fold(
    training_df: DataFrame, learners: Mapping[str, Learner], folds: int = FOLDS
) -> DataFrame:
    """Return each customer's out-of-fold ``prob`` for every ``experiment``."""

    def run_experiment(name: str, learner: Learner) -> DataFrame:
        scores_df = learner.score_withheld(
            training_df,
            cv_holdouts(folds),
            learner.fit(training_df, cv_holdouts(folds)),
        )
        return scores_df.selectExpr(
            f"{lit(name)} AS experiment", *PASSTHROUGH_COLUMNS, "prob"
        )

    experiment_dfs = run_concurrently(
        training_df.sparkSession,
        [partial(run_experiment, *entry) for entry in learners.items()],
    )
    return materialize(reduce(DataFrame.union, experiment_dfs))


def calibrated_out_of_fold(
    training_df: DataFrame,
    learner: Learner,
    methods: Sequence[str],
    parts: int = FOLDS,
    folds: int = FOLDS,
) -> DataFrame:
    """Return each customer's calibrated out-of-fold probability for every method, in ``prob_<method>``.

    Each probability is the mean over ``parts`` members trained without the customer's fold, each calibrated on
    its own held-out part. All calibration methods share the same fitted members.
    """
    holdouts = nested_holdouts(folds, parts)
    return calibrate_nested(
        learner.score_withheld(
            training_df, holdouts, learner.fit(training_df, holdouts)
        ),
        holdouts,
        methods,
    )


def calibrate_nested(
    scores_df: DataFrame, holdouts: Sequence[Holdout], methods: Sequence[str]
) -> DataFrame:
    """Compute ``calibrated_out_of_fold`` from the held-out scores of models fitted with ``nested_holdouts``."""
    is_test = f"fold = {lit([holdout.fold for holdout in holdouts])}[member]"
    test_df = scores_df.filter(is_test)
    for method in methods:
        calibrator = CALIBRATORS[method].fit(
            scores_df.filter(f"NOT {is_test}"), len(holdouts)
        )
        test_df = calibrator.apply(test_df, METHOD_COLUMNS[method])
    mean_exprs = {
        METHOD_COLUMNS[method]: f"avg({METHOD_COLUMNS[method]})" for method in methods
    }
    return test_df.groupBy(*PASSTHROUGH_COLUMNS).agg(*aliased_columns(**mean_exprs))


def _with_features_and_label(customers_df: DataFrame) -> DataFrame:
    return with_expressions(with_features(customers_df), y_true="churn")
