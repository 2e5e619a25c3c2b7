"""Class-balanced, L2-regularised logistic regression, and the calibrated champion ensemble built from it.

Nested calibration needs dozens of fits on overlapping training sets. Fitted separately with MLlib, each would
take a hundred passes over the data. With only about sixty coefficients, a single pass can instead aggregate the
exact gradient and Hessian of every model, and Newton's method converges for all of them in about seven passes.

Rows with the same categorical values differ only in a few numeric features. Rows are therefore cached in blocks,
sorted by *pattern* (their combination of categorical values), and one-hot products are computed once per pattern.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.features import NON_PROTECTED_FEATURES, FeatureSet
from stayline.functions.numbers import sigmoid
from stayline.functions.sql import (
    balanced_sum,
    array,
    with_expressions,
    aliased_columns,
    without_codegen,
)
from stayline.models import newton
from stayline.models.calibrators import SigmoidCalibrator
from stayline.models.linear import LinearEnsemble, Member, Term
from stayline.models.validation import (
    PASSTHROUGH_COLUMNS,
    Holdout,
    cv_holdouts,
    require_both_classes,
)
from stayline.operators.preprocessing import Encoding
from stayline.operators.sampling import balanced_weights
from stayline.runtime import cached, run_concurrently, create_local_df
from stayline.settings import FOLDS, MODEL_VERSION

# Above this many tasks, Hessians are summed with a two-level tree aggregation.
_FAN_IN = 256
# Number of Arrow batches a task sorts at a time, and the maximum number of rows per block.
_SORTED_BATCHES, _BLOCK_ROWS = 50, 16_384


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients on the unscaled features (intercept first), with the scaling statistics of the training set."""

    encoding: Encoding
    coefficients: tuple[float, ...]

    def as_member(self, imputation: Encoding | None = None) -> Member:
        """Convert to a deployable member on standardised features. ``imputation`` supplies fills for missing values."""
        imputation = imputation or self.encoding
        intercept, *weights = self.coefficients
        weight_iter, terms = iter(weights), []
        for column, imputer, weight in zip(
            self.encoding.numeric, imputation.numeric, weight_iter
        ):
            intercept += weight * column.center
            scaled = (column.center, column.spread, weight * column.spread)
            terms.append(
                Term(column.name, column.name, True, "", imputer.fill, *scaled)
            )
        for column, imputer in zip(self.encoding.categorical, imputation.categorical):
            for level, weight in zip(column.levels, weight_iter):
                fill = float(level == imputer.fill)
                terms.append(
                    Term(
                        f"{column.name}={level}",
                        column.name,
                        False,
                        level,
                        fill,
                        0.0,
                        1.0,
                        weight,
                    )
                )
        return Member(intercept, tuple(terms))


@dataclass(frozen=True)
class LogisticLearner:
    """Minimises the class-balanced log loss plus half the squared L2 norm of the non-intercept coefficients.

    Numeric features are standardised on each model's own training set; one-hot features are not scaled.
    ``new_levels`` maps each feature to undeclared levels that should also get a term.
    """

    features: FeatureSet = NON_PROTECTED_FEATURES
    new_levels: Mapping[str, Sequence[str]] | None = None

    def fit(
        self, training_df: DataFrame, holdouts: Sequence[Holdout]
    ) -> list[LogisticFit]:
        design = _DesignMatrix(Encoding.declared(self.features, self.new_levels))
        problems = _build_fit_problems(
            training_df.select(
                "fold", "part", "y_true", *aliased_columns(**design.columns)
            ),
            design,
            holdouts,
        )
        initial_coefs = {
            model_idx: np.zeros(design.width) for model_idx in range(len(problems))
        }
        num_partitions = training_df.rdd.getNumPartitions()
        with cached(_build_blocks(training_df, design)) as blocks_df:
            solutions = newton.minimise(
                lambda trial_coefs: _compute_derivatives(
                    blocks_df, num_partitions, design, problems, trial_coefs
                ),
                initial_coefs,
            )
        return [
            LogisticFit(problem.encoding, tuple(solutions[model_idx].tolist()))
            for model_idx, problem in enumerate(problems)
        ]

    def score_withheld(
        self,
        training_df: DataFrame,
        holdouts: Sequence[Holdout],
        models: Sequence[LogisticFit],
    ) -> DataFrame:
        design = _DesignMatrix(Encoding.declared(self.features, self.new_levels))
        member_ids = array(
            f"if({holdout.withheld}, {model_idx}, -1)"
            for model_idx, holdout in enumerate(holdouts)
        )
        encoded_df = training_df.select(
            *PASSTHROUGH_COLUMNS,
            *aliased_columns(
                **design.columns,
                members=f"array_remove({member_ids}, {without_codegen('-1')})",
            ),
        )
        exploded_df = with_expressions(encoded_df, member="explode_outer(members)")
        coef_rows = (
            (model_idx, model.coefficients) for model_idx, model in enumerate(models)
        )
        coefs_df = create_local_df(
            training_df.sparkSession, coef_rows, "member int, beta array<double>"
        )
        probability = aliased_columns(prob=sigmoid(design.margin("beta")))
        return exploded_df.join(F.broadcast(coefs_df), "member").select(
            *PASSTHROUGH_COLUMNS, "member", *probability
        )


def fit_champion(
    training_df: DataFrame, version: str = MODEL_VERSION, folds: int = FOLDS
) -> LinearEnsemble:
    """Fit one logistic member per fold, excluding protected attributes, and sigmoid-calibrate it on its held-out fold."""
    return fit_and_validate(
        training_df, LogisticLearner(NON_PROTECTED_FEATURES), version, folds
    )[0]


def fit_and_validate(
    training_df: DataFrame, learner: LogisticLearner, version: str, folds: int = FOLDS
) -> tuple[LinearEnsemble, DataFrame]:
    """Fit a calibrated ensemble with ``learner`` and return it with each row's calibrated out-of-fold ``prob``."""
    holdouts = cv_holdouts(folds)
    fits, imputation = run_concurrently(
        training_df.sparkSession,
        [
            lambda: learner.fit(training_df, holdouts),
            lambda: Encoding.fit(training_df, learner.features),
        ],
    )
    scores_df = learner.score_withheld(training_df, holdouts, fits)
    calibrator = SigmoidCalibrator.fit(scores_df, len(fits))
    members = (
        replace(fit.as_member(imputation), cal_slope=slope, cal_shift=shift)
        for fit, (slope, shift) in zip(fits, calibrator.lines)
    )
    return LinearEnsemble(version, tuple(members)), calibrator.apply(scores_df, "prob")


class _DesignMatrix:
    """Design matrix layout. Spark stores one level index per categorical feature; tasks expand it to one-hot."""

    def __init__(self, encoding: Encoding) -> None:
        self.encoding = encoding
        self.numbers = [f"x_{column.name}" for column in encoding.numeric]
        boundaries = list(
            accumulate(
                (len(column.levels) for column in encoding.categorical),
                initial=len(self.numbers),
            )
        )
        self.offsets = {
            f"slot_{column.name}": offset
            for column, offset in zip(encoding.categorical, boundaries)
        }
        self.width = boundaries[-1] + 1
        self.columns = {
            **dict(zip(self.numbers, (column.filled for column in encoding.numeric))),
            **dict(
                zip(
                    self.offsets,
                    (f"tinyint({column.slot})" for column in encoding.categorical),
                )
            ),
        }

    def margin(self, coefs_col: str) -> str:
        numeric_terms = [
            f"{coefs_col}[{idx}] * {name}"
            for idx, name in enumerate(self.numbers, start=1)
        ]
        categorical_terms = [
            f"if({name} > 0, {coefs_col}[{offset} + {name}], 0D)"
            for name, offset in self.offsets.items()
        ]
        return balanced_sum([f"{coefs_col}[0]", *numeric_terms, *categorical_terms])


@dataclass(frozen=True)
class _FitProblem:
    """Inputs to one fit: its holdout, and the class weights and scaling statistics of its training set."""

    holdout: Holdout
    class_weights: np.ndarray
    encoding: Encoding

    @property
    def penalty(self) -> np.ndarray:
        """L2 penalty per coefficient. Scaling a feature's penalty by its variance is equivalent to standardising it."""
        variances = [column.spread**2 for column in self.encoding.numeric]
        return np.array(
            [0.0, *variances, *[1.0] * (len(self.encoding.positions) - len(variances))]
        )


def _build_fit_problems(
    encoded_df: DataFrame, design: _DesignMatrix, holdouts: Sequence[Holdout]
) -> list[_FitProblem]:
    """Aggregate statistics once per (fold, part) group, then combine the groups that each model trains on."""
    aggregations = aliased_columns(
        sizes="array(count_if(y_true = 0), count_if(y_true = 1))",
        means=array(f"avg({name})" for name in design.numbers),
        variances=array(f"var_pop({name})" for name in design.numbers),
    )
    group_stats = encoded_df.groupBy("fold", "part").agg(*aggregations).collect()
    problems = []
    for holdout in holdouts:
        training_stats = sorted(
            row for row in group_stats if holdout.trains_on(row.fold, row.part)
        )
        class_counts = np.array([row.sizes for row in training_stats]).reshape(-1, 2)
        require_both_classes(class_counts.sum(axis=0))
        means = np.array([row.means for row in training_stats])
        variances = np.array([row.variances for row in training_stats])
        centers = means[0] + np.average(
            means - means[0], axis=0, weights=class_counts.sum(axis=1)
        )
        stddevs = np.sqrt(
            np.average(
                variances + (means - centers) ** 2,
                axis=0,
                weights=class_counts.sum(axis=1),
            )
        )
        numeric = (
            replace(column, center=center, spread=stddev or 1.0)
            for column, center, stddev in zip(
                design.encoding.numeric, centers.tolist(), stddevs.tolist()
            )
        )
        class_weights = np.array(balanced_weights(class_counts.sum(axis=0).tolist()))
        problems.append(
            _FitProblem(
                holdout, class_weights, replace(design.encoding, numeric=tuple(numeric))
            )
        )
    return problems


def _build_blocks(training_df: DataFrame, design: _DesignMatrix) -> DataFrame:
    """Serialise rows into blocks of folds, parts, labels, numeric features, pattern IDs and per-pattern one-hot vectors."""
    packing = design.encoding.packing
    cardinalities = [len(column.levels) for column in design.encoding.categorical]

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _SORTED_BATCHES):
            fold, part, labels, *packed = (
                column.to_numpy()
                for column in pa.Table.from_batches(batch_group).columns
            )
            order = np.lexsort([labels, *packed[packing.numbers :]])
            for row_indices in np.split(
                order, range(_BLOCK_ROWS, len(order), _BLOCK_ROWS)
            ):
                numeric, packed_levels = np.split(
                    np.array([values[row_indices] for values in packed]),
                    [packing.numbers],
                )
                is_pattern_start = np.append(
                    True, (packed_levels[:, 1:] != packed_levels[:, :-1]).any(axis=0)
                )
                slots = zip(
                    packing.slots(packed_levels[:, is_pattern_start]), cardinalities
                )
                indicators = [
                    slot == level + 1
                    for slot, cardinality in slots
                    for level in range(cardinality)
                ]
                one_hot = np.packbits(
                    np.array(indicators, bool).reshape(-1, is_pattern_start.sum()).T,
                    axis=1,
                )
                pattern_ids = is_pattern_start.cumsum(dtype=np.int32) - 1
                block = (
                    fold[row_indices],
                    part[row_indices],
                    labels[row_indices].astype(np.int8),
                    numeric,
                    pattern_ids,
                    one_hot,
                )
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    packed_cols = aliased_columns(
        **{f"value_{idx}": sql for idx, sql in enumerate(design.encoding.packed())}
    )
    return training_df.select("fold", "part", "y_true", *packed_cols).mapInArrow(
        serialise_blocks, "block binary"
    )


def _compute_derivatives(
    blocks_df: DataFrame,
    num_partitions: int,
    design: _DesignMatrix,
    problems: Sequence[_FitProblem],
    trial_coefs: newton.Points,
) -> newton.Derivatives:
    """Compute every model's regularised loss, gradient and Hessian in one pass by aggregating per-partition sums."""
    models = {
        model_idx: (
            problems[model_idx].holdout,
            problems[model_idx].class_weights,
            coefs,
        )
        for model_idx, coefs in trial_coefs.items()
    }
    width = design.width

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {model_idx: np.zeros(1 + width + width * width) for model_idx in models}
        for block in (block for batch in batches for block in batch["block"]):
            fold, part, labels, numeric, pattern_ids, one_hot = pickle.loads(
                block.as_buffer()
            )
            numeric = np.vstack([np.ones(len(labels)), numeric])
            one_hot = np.unpackbits(one_hot, axis=1, count=width - len(numeric)).astype(
                float, "C"
            )
            for model_idx, (holdout, class_weights, coefs) in models.items():
                if len(train_indices := np.flatnonzero(holdout.trains_on(fold, part))):
                    train_data = (
                        numeric.take(train_indices, axis=1),
                        pattern_ids[train_indices],
                        labels[train_indices],
                    )
                    sums[model_idx] += _log_loss_terms(
                        *train_data, one_hot, class_weights, coefs
                    )
        yield pa.record_batch({"model": list(sums), "sums": list(sums.values())})

    partial_sums_df = blocks_df.mapInArrow(
        aggregate_partition, "model bigint, sums array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    if num_partitions > _FAN_IN:
        partial_sums_df = partial_sums_df.groupBy(
            "model", F.spark_partition_id() % math.isqrt(num_partitions)
        ).agg(vector_sum)
    totals_df = partial_sums_df.groupBy("model").agg(vector_sum)
    derivatives = {}
    for model_idx, sums in totals_df.collect():
        loss, gradient, hessian = np.split(np.array(sums), [1, 1 + width])
        penalty, coefs = problems[model_idx].penalty, trial_coefs[model_idx]
        derivatives[model_idx] = (
            loss.item() + penalty @ coefs**2 / 2,
            gradient + penalty * coefs,
            hessian.reshape(width, width) + np.diag(penalty),
        )
    return derivatives


def _log_loss_terms(
    numeric: np.ndarray,
    pattern_ids: np.ndarray,
    y: np.ndarray,
    one_hot: np.ndarray,
    class_weights: np.ndarray,
    coefs: np.ndarray,
) -> np.ndarray:
    """Return the weighted log loss, gradient and Hessian, flattened into one vector.

    ``numeric`` has a row of ones and a row per numeric feature. ``pattern_ids`` must be sorted and indexes ``one_hot``.
    """
    sample_weight = class_weights.take(y)
    margin = coefs[: len(numeric)] @ numeric + (one_hot @ coefs[len(numeric) :]).take(
        pattern_ids
    )
    prob = (1 + np.tanh(margin / 2)) / 2
    loss = sample_weight @ (
        np.maximum(margin, 0) - np.log(np.maximum(prob, 1 - prob)) - y * margin
    )
    residuals = sample_weight * (prob - y)
    weighted_numeric = numeric * (sample_weight * prob * (1 - prob))

    pattern_starts = np.flatnonzero(np.diff(pattern_ids, prepend=-1))
    indicators = one_hot.take(pattern_ids[pattern_starts], axis=0)
    pattern_sums = np.add.reduceat(weighted_numeric, pattern_starts, axis=1)
    gradient = [
        numeric @ residuals,
        np.add.reduceat(residuals, pattern_starts) @ indicators,
    ]
    cross_terms = pattern_sums @ indicators
    indicators *= np.sqrt(pattern_sums[0])[:, None]
    hessian = np.block(
        [
            [weighted_numeric @ numeric.T, cross_terms],
            [cross_terms.T, indicators.T @ indicators],
        ]
    )
    return np.concatenate([[loss], *gradient, hessian.ravel()])
