"""The deployable model: an averaging ensemble of sigmoid-calibrated linear models.

The model is stored in two small tables, ``model_members`` and ``model_terms``. It is loaded once and compiled to column
expressions, so scoring is a projection with no joins or shuffles and uses the same plan for batch and streaming.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property
from itertools import count, groupby

from pyspark.sql import DataFrame, Row, SparkSession

from stayline.functions.features import ALL_FEATURES, level_index, with_features
from stayline.functions.numbers import finite, sigmoid
from stayline.functions.risk import risk_tier, rounded_probability
from stayline.functions.sql import (
    balanced_sum,
    array,
    with_expressions,
    lit,
    select_output_columns,
    without_codegen,
)
from stayline.models.wording import STANDARD_RULES, ReasonRule
from stayline.runtime import (
    collect_small,
    run_concurrently,
    create_local_df,
    configure_codegen_limit,
)
from stayline.schema import ATTRIBUTES, TABLE_SCHEMAS, to_ddl
from stayline.settings import OPERATING_THRESHOLD
from stayline.sources import files
from stayline.sources.sinks import Output
from stayline.sources.tables import require_columns, table_path

METADATA_TABLE = "model_metadata"
PREDICTION_COLUMNS = ("churn_probability", "risk_tier", "model_version")

# Sentinel for a categorical value that does not appear in any model term.
UNSEEN = object()


@dataclass(frozen=True)
class Term:
    """A weighted input of an ensemble member: a standardised numeric feature or a one-hot category indicator."""

    term_name: str
    feature: str
    is_numeric: bool
    category: str
    fill_value: float
    center: float
    spread: float
    weight: float

    def contribution_at(self, level: object) -> float:
        """Return the term's log-odds contribution for a feature level. ``None`` denotes a missing value."""
        value = self.fill_value if level is None else float(level == self.category)
        return self.weight * (value - self.center) / (self.spread or 1.0) + 0.0


@dataclass(frozen=True)
class Member:
    """A linear model whose margin ``m`` is calibrated to a probability by ``sigmoid(cal_slope * m + cal_shift)``."""

    intercept: float
    terms: tuple[Term, ...]
    cal_slope: float = 1.0
    cal_shift: float = 0.0


@dataclass(frozen=True)
class LinearEnsemble:
    """An ensemble that averages its members' calibrated probabilities. Explanations use the first member."""

    version: str
    members: tuple[Member, ...]
    threshold: float = OPERATING_THRESHOLD

    @classmethod
    def deployed(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> LinearEnsemble:
        """Load the model published in ``model_dir`` if given, otherwise the model stored in ``data_dir``."""
        if model_dir in (None, data_dir) and not files.exists(
            spark, f"{data_dir}/{METADATA_TABLE}.json"
        ):
            return cls.load(spark, data_dir)
        return cls.published(spark, model_dir or data_dir)

    @classmethod
    def published(cls, spark: SparkSession, model_dir: str) -> LinearEnsemble:
        """Load a published model and its threshold. Metadata is written last, so a model without it is incomplete."""
        metadata = files.read_json(
            spark, f"{model_dir}/{METADATA_TABLE}.json", "The model's metadata"
        )
        return replace(cls.load(spark, model_dir), threshold=metadata["threshold"])

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearEnsemble:
        """Load the model from the ``model_members`` and ``model_terms`` tables in ``model_dir``."""
        member_rows, term_rows = run_concurrently(
            spark,
            [
                lambda name=name: read_model_table(spark, model_dir, name)
                for name in ("model_members", "model_terms")
            ],
        )
        if not member_rows:
            raise ValueError(f"The model in {model_dir} has no members")
        terms_by_member = defaultdict(list)
        for _, member_id, *fields in term_rows:
            terms_by_member[member_id].append(Term(*fields))
        members = tuple(
            Member(
                r.intercept,
                tuple(terms_by_member[r.member_id]),
                r.cal_slope,
                r.cal_shift,
            )
            for r in member_rows
        )
        return cls(member_rows[0].model_version, members)

    def save(
        self, writer: Output, rules: Sequence[ReasonRule] = STANDARD_RULES
    ) -> None:
        """Write the two model tables read by ``load``, plus the ``reason_rules`` table of explanation text."""
        indexed_members = list(enumerate(self.members, start=1))
        term_ids = count(1)
        rows = {
            "model_members": [
                (i, self.version, m.intercept, m.cal_slope, m.cal_shift)
                for i, m in indexed_members
            ],
            "model_terms": [
                (next(term_ids), i, *astuple(term))
                for i, m in indexed_members
                for term in m.terms
            ],
            "reason_rules": [
                (10 * i, *astuple(rule)) for i, rule in enumerate(rules, start=1)
            ],
        }
        writer.tables(
            **{
                n: create_local_df(
                    writer.spark, rows[n], to_ddl(TABLE_SCHEMAS[n])
                ).coalesce(1)
                for n in rows
            }
        )

    @cached_property
    def inputs(self) -> ModelInputs:
        return ModelInputs(self)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add unrounded ``probability`` and ``uncalibrated`` columns. Missing inputs are imputed, so neither is null."""
        columns = {"probability": "_probability", "uncalibrated": "_uncalibrated"}
        return select_output_columns(
            with_expressions(self._with_probabilities(df), **columns), df, *columns
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns: rounded ``churn_probability``, ``risk_tier`` and ``model_version``."""
        return select_output_columns(
            self.score_keeping_inputs(df), df, *PREDICTION_COLUMNS
        )

    def score_keeping_inputs(self, df: DataFrame) -> DataFrame:
        """Like ``score``, but keep the helper columns from ``inputs`` for downstream use."""
        scored_df = with_expressions(
            self._with_probabilities(df),
            churn_probability=rounded_probability("_probability"),
        )
        return self.with_verdict(scored_df)

    def with_verdict(self, scored_df: DataFrame) -> DataFrame:
        """Add ``risk_tier`` and ``model_version`` to a DataFrame that already has ``churn_probability``."""
        return with_expressions(
            scored_df,
            risk_tier=risk_tier("churn_probability", self.threshold),
            model_version=lit(self.version),
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add the first member's per-term log-odds ``contributions`` and its ``margin``."""
        member = self.members[0]
        columns = {
            "contributions": self.inputs.contributions(member),
            "margin": self.inputs.margin(member),
        }
        return select_output_columns(
            with_expressions(self.inputs.attach(df), **columns), df, *columns
        )

    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        margins = {
            f"_margin_{i}": self.inputs.margin(member)
            for i, member in enumerate(self.members)
        }
        calibrated = [
            f"{lit(m.cal_slope)} * {margin} + {lit(m.cal_shift)}"
            for m, margin in zip(self.members, margins)
        ]
        return with_expressions(
            with_expressions(self.inputs.attach(df), **margins),
            _probability=f"{balanced_sum([sigmoid(z) for z in calibrated])} / {len(margins)}",
            _uncalibrated=f"{balanced_sum([sigmoid(z) for z in margins])} / {len(margins)}",
        )


class ModelInputs:
    """Builds the helper columns and SQL expressions used to evaluate model terms efficiently.

    Each categorical feature is encoded as a level index (its slot) once per row. Values that depend only on that
    feature are precomputed for every level and looked up by index.
    """

    def __init__(self, model: LinearEnsemble) -> None:
        terms = [
            term
            for member in model.members
            for term in member.terms
            if term.feature in ALL_FEATURES.names
        ]
        self.numbers = sorted({term.feature for term in terms if term.is_numeric})
        self.levels = {
            feature: sorted(
                {
                    term.category
                    for term in terms
                    if term.feature == feature and not term.is_numeric
                }
            )
            for feature in dict.fromkeys(
                term.feature for term in terms if not term.is_numeric
            )
        }

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the retention features and helper columns to a DataFrame of customer attributes."""
        configure_codegen_limit(df.sparkSession)
        used_features = {*self.numbers, *self.levels}
        require_columns(
            df,
            (name for name in ATTRIBUTES if name in used_features),
            "The table to score",
        )
        numeric_exprs = {
            f"_number_{name}": finite(f"try_cast({name} AS double)")
            for name in self.numbers
        }
        index_exprs = {
            f"_slot_{name}": level_index(name, levels, len(levels) + 1)
            for name, levels in self.levels.items()
        }
        return with_expressions(with_features(df), **numeric_exprs, **index_exprs)

    def number(self, term: Term) -> str | None:
        """Return the name of a numeric term's input column (null where missing), or ``None`` for any other term."""
        return (
            f"_number_{term.feature}"
            if term.is_numeric and term.feature in self.numbers
            else None
        )

    def by_level(self, feature: str, value_fn: Callable[[object], object]) -> str:
        """Build a SQL lookup of ``value_fn(level)`` for each row's level. Unknown features are treated as missing."""
        if feature not in self.levels:
            return lit(value_fn(None))
        return f"{lit([value_fn(level) for level in (UNSEEN, *self.levels[feature], None)])}[_slot_{feature}]"

    def numeric_contribution(self, term: Term) -> str:
        """Build the SQL expression for a numeric term's log-odds contribution."""
        value = f"coalesce({self.number(term)}, {lit(term.fill_value)})"
        return f"({lit(term.weight)} * ({value} - {lit(term.center)}) / {lit(term.spread or 1.0)})"

    def split(self, member: Member) -> tuple[list[Term], dict[str, list[Term]]]:
        """Split a member's terms into numeric terms and lookup terms grouped by feature."""
        lookup_terms = defaultdict(list)
        for term in member.terms:
            if not self.number(term):
                lookup_terms[term.feature].append(term)
        return [term for term in member.terms if self.number(term)], lookup_terms

    def margin(self, member: Member) -> str:
        """Build the SQL expression for a member's margin: its intercept plus all term contributions."""
        numeric_terms, lookup_terms = self.split(member)
        lookup_exprs = [
            self.by_level(
                feature,
                lambda level, terms=terms: sum(
                    term.contribution_at(level) for term in terms
                ),
            )
            for feature, terms in lookup_terms.items()
        ]
        return balanced_sum(
            [
                without_codegen(lit(member.intercept)),
                *map(self.numeric_contribution, numeric_terms),
                *lookup_exprs,
            ]
        )

    def contributions(self, member: Member) -> str:
        """Build a SQL array of the member's contributions in term order."""
        array_exprs = ["cast(array() AS array<double>)"]
        for (feature, numeric_col), group in groupby(
            member.terms, lambda term: (term.feature, self.number(term))
        ):
            terms = list(group)
            if numeric_col:
                array_exprs.append(array(map(self.numeric_contribution, terms)))
            else:
                array_exprs.append(
                    self.by_level(
                        feature,
                        lambda level, terms=terms: [
                            t.contribution_at(level) for t in terms
                        ],
                    )
                )
        return f"concat({', '.join(array_exprs)})"


def read_model_table(spark: SparkSession, model_dir: str, name: str) -> list[Row]:
    """Collect a small model table and return its rows sorted by the first column."""
    path = files.require_path(
        spark, table_path(model_dir, name), f"Model file '{name}'"
    )
    rows = collect_small(
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(path),
        f"the model file {path}",
    )
    if any(None in tuple(row) for row in rows):
        raise ValueError(f"The model file {path} has empty fields")
    return sorted(rows, key=lambda row: row[0])
