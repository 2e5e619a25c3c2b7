"""Fit imputation values, scaling statistics and category levels on training data, and use them to encode features."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from stayline.functions.features import LEVELS, FeatureSet, level_index
from stayline.functions.numbers import finite
from stayline.functions.sql import (
    balanced_sum,
    array,
    with_expressions,
    lit,
    aliased_columns,
)
from stayline.operators.quantiles import (
    percentile,
    ranked_values,
    squared_deviations,
    string_value_counts,
)
from stayline.runtime import collect_small, run_concurrently, create_local_df

# A double represents integers of up to this many bits exactly.
_WORD_BITS = 53


def feature_statistics(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Return each feature's missing count, plus either its median, center and spread or its mode and cardinality."""
    statistics = _numeric_statistics(df, features).unionByName(
        _categorical_statistics(df, features), allowMissingColumns=True
    )
    all_features = create_local_df(
        df.sparkSession, zip(features.names), "feature string"
    )
    return all_features.join(statistics, "feature", "left").fillna({"n_missing": 0})


@dataclass(frozen=True)
class NumericColumn:
    """A numeric feature that is imputed and then standardised."""

    name: str
    fill: float = 0.0
    center: float = 0.0
    spread: float = 1.0

    @property
    def filled(self) -> str:
        return finite(self.name, self.fill)

    @property
    def scaled(self) -> str:
        return f"(({self.filled} - {lit(self.center)}) / {lit(self.spread)})"


@dataclass(frozen=True)
class CategoricalColumn:
    """A categorical feature that is imputed and then matched exactly against known levels."""

    name: str
    levels: tuple[str, ...]
    fill: str | None = None

    @property
    def slot(self) -> str:
        """SQL expression for the value's 1-based level index, or 0 for an unseen value."""
        return level_index(
            self.name,
            self.levels,
            self.levels.index(self.fill) + 1 if self.fill in self.levels else 0,
        )

    @property
    def one_hot(self) -> str:
        """SQL expression for the one-hot vector, sliced from a constant array. Unseen values encode as all zeros."""
        n_levels = len(self.levels)
        return f"slice({lit([0.0] * (n_levels - 1) + [1.0] + [0.0] * n_levels)}, {n_levels + 1} - {self.slot}, {n_levels})"


class PackedLayout(NamedTuple):
    """Bit-packed row layout: the count of leading numeric features, and the word, shift and mask per level index."""

    numbers: int
    fields: tuple[tuple[int, int, int], ...]

    def slots(self, words: np.ndarray) -> list[np.ndarray]:
        """Unpack an array with one row per word into one array of level indices per categorical column."""
        int_words = words.astype(np.int64, "C")
        return [int_words[word] >> shift & mask for word, shift, mask in self.fields]

    def indexed(self, packed: np.ndarray) -> np.ndarray:
        """Convert rows from the ``Encoding.packed`` format to the ``Encoding.indexed`` format."""
        return np.array(
            [*packed.T[: self.numbers], *self.slots(packed.T[self.numbers :])], float
        ).T


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing parameters. Encoding is a projection, so encoded rows cannot leak into the fit."""

    numeric: tuple[NumericColumn, ...]
    categorical: tuple[CategoricalColumn, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, features: FeatureSet) -> Encoding:
        """Fit exact medians, scaling statistics, modes and levels. Levels are sorted by code point."""
        numeric_stats, level_counts = run_concurrently(
            train_df.sparkSession,
            [
                lambda: _numeric_statistics(train_df, features)
                .filter("center IS NOT NULL")
                .collect(),
                lambda: collect_small(
                    string_value_counts(train_df, features.categorical).filter("n > 0"),
                    "the levels",
                ),
            ],
        )
        numeric_params = {
            row.feature: (row.fill_number, row.center, row.spread)
            for row in numeric_stats
        }
        categorical = []
        for name in features.categorical:
            frequency = dict(
                sorted(
                    (row.value, row.n)
                    for row in level_counts
                    if row.column_name == name
                )
            )
            most_frequent = max(frequency, key=frequency.get, default=None)
            categorical.append(CategoricalColumn(name, tuple(frequency), most_frequent))
        return cls(
            tuple(
                NumericColumn(name, *numeric_params.get(name, ()))
                for name in features.numeric
            ),
            tuple(categorical),
        )

    @classmethod
    def declared(
        cls, features: FeatureSet, new_levels: Mapping[str, Sequence[str]] | None = None
    ) -> Encoding:
        """Build an encoding without fitting: unscaled numeric features, and the allowed levels plus ``new_levels``."""
        levels = {
            name: {*LEVELS[name], *(new_levels or {}).get(name, ())}
            for name in features.categorical
        }
        return cls(
            tuple(NumericColumn(name) for name in features.numeric),
            tuple(
                CategoricalColumn(name, tuple(sorted(levels[name])))
                for name in features.categorical
            ),
        )

    @classmethod
    def from_json(cls, text: str) -> Encoding:
        saved = json.loads(text)
        return cls(
            tuple(NumericColumn(**column) for column in saved["numeric"]),
            tuple(
                CategoricalColumn(c["name"], tuple(c["levels"]), c["fill"])
                for c in saved["categorical"]
            ),
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def filled_like(self, fitted: Encoding) -> Encoding:
        """Return a copy with the imputation values of ``fitted``, which must encode the same features."""
        return Encoding(
            tuple(
                replace(column, fill=other.fill)
                for column, other in zip(self.numeric, fitted.numeric)
            ),
            tuple(
                replace(column, fill=other.fill)
                for column, other in zip(self.categorical, fitted.categorical)
            ),
        )

    @property
    def positions(self) -> list[str]:
        """Feature names in dense vector order, such as 'tenure' or 'contract=Two year'."""
        indicators = [
            f"{column.name}={level}"
            for column in self.categorical
            for level in column.levels
        ]
        return [column.name for column in self.numeric] + indicators

    def dense(self, *, scale: bool = True) -> str:
        """Return a SQL array of the numeric features followed by the one-hot vectors."""
        numeric_array = array(
            column.scaled if scale else column.filled for column in self.numeric
        )
        return f"concat({', '.join([numeric_array, *(column.one_hot for column in self.categorical)])})"

    def indexed(self) -> str:
        """Return a SQL array of the unscaled numeric features followed by the level indices, for tree models."""
        return array(
            [
                *(c.filled for c in self.numeric),
                *(f"double({c.slot})" for c in self.categorical),
            ]
        )

    @property
    def packing(self) -> PackedLayout:
        fields, word, shift = [], 0, 0
        for bits in (len(column.levels).bit_length() for column in self.categorical):
            if shift + bits > _WORD_BITS:
                word, shift = word + 1, 0
            fields.append((word, shift, (1 << bits) - 1))
            shift += bits
        return PackedLayout(len(self.numeric), tuple(fields))

    def packed(self) -> list[str]:
        """Return the ``indexed`` entries with level indices bit-packed, as transfer to Python has a per-value cost."""
        words: dict[int, list[str]] = {}
        for column, (word, shift, _) in zip(self.categorical, self.packing.fields):
            words.setdefault(word, []).append(
                f"shiftleft(bigint({column.slot}), {shift})"
            )
        return [column.filled for column in self.numeric] + [
            f"double({balanced_sum(terms)})" for terms in words.values()
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the dense ``features`` vector and per-row counts of imputed and unseen values."""
        input_exprs = [finite(column.name) for column in self.numeric] + [
            column.name for column in self.categorical
        ]
        return with_expressions(
            df,
            features=self.dense(),
            n_filled=balanced_sum([f"int({expr} IS NULL)" for expr in input_exprs]),
            n_unseen=balanced_sum(
                [f"int({column.slot} = 0)" for column in self.categorical]
            ),
        )


def _numeric_statistics(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute medians, and derive post-imputation center and spread from the observed moments to avoid a rescan."""
    ranked = ranked_values(df, features.numeric).withColumnRenamed(
        "column_name", "feature"
    )
    observed_stats = ranked.groupBy("feature").agg(
        *aliased_columns(
            n="sum(n)",
            n_missing="sum(n_missing)",
            fill_number=percentile(50),
            mean="max(mean)",
            squares=squared_deviations(),
        )
    )
    fill_offset = "(fill_number - mean)"
    missing_fraction = "(n_missing / (n + n_missing))"
    variance = (
        f"(squares + n * {missing_fraction} * pow({fill_offset}, 2)) / (n + n_missing)"
    )
    return observed_stats.selectExpr(
        "feature",
        "n_missing",
        "fill_number",
        f"if(squares = 0, fill_number, mean + {fill_offset} * {missing_fraction}) AS center",
        f"if(squares = 0, 1D, sqrt({variance})) AS spread",
    )


def _categorical_statistics(df: DataFrame, features: FeatureSet) -> DataFrame:
    counts = string_value_counts(df, features.categorical).withColumnRenamed(
        "column_name", "feature"
    )
    return counts.groupBy("feature").agg(
        *aliased_columns(
            n_missing="sum(n_missing)",
            fill_text="min(struct(-n, value)).value",
            n_levels="nullif(count(value), 0)",
        )
    )
