"""Reason codes: the top distinct drivers of a customer's churn risk, as sentences for retention agents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import (
    array,
    with_expressions,
    lit,
    select_output_columns,
    struct,
    without_codegen,
)
from stayline.models.linear import (
    UNSEEN,
    PREDICTION_COLUMNS,
    LinearEnsemble,
    Term,
    read_model_table,
)
from stayline.models.wording import ReasonRule
from stayline.runtime import run_concurrently
from stayline.sources import files
from stayline.sources.tables import table_path

DEFAULT_TOP_REASONS = 3


class _ReasonCandidate(NamedTuple):
    """A candidate reason. Sorts by descending contribution (``weakness`` is its negation), then by term name."""

    weakness: float
    term_no: int
    group_no: int
    sentence_no: int


class Explainer:
    """Scores records and derives reason codes from the term contributions of the first ensemble member.

    The first matching rule sets a term's group and sentence; if none matches, both default to the term name.
    Reasons are deduplicated by group, keeping the term with the largest contribution.
    """

    def __init__(self, model: LinearEnsemble, rules: Sequence[ReasonRule] = ()) -> None:
        self.model = model
        self._inputs = model.inputs
        term_names = sorted({term.term_name for term in model.members[0].terms})
        self._rules = [
            *rules,
            *(ReasonRule(name, "always", 0.0, name, name) for name in term_names),
        ]
        self._term_no = _index_texts(term_names)
        self._group_no = _index_texts(rule.reason_group for rule in self._rules)
        self._sentence_no = _index_texts(rule.sentence for rule in self._rules)

    @classmethod
    def deployed(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> Explainer:
        """Load an explainer from ``LinearEnsemble.deployed`` and ``deployed_rules``."""
        loaders = [
            partial(load, spark, data_dir, model_dir)
            for load in (LinearEnsemble.deployed, deployed_rules)
        ]
        return cls(*run_concurrently(spark, loaders))

    def score(self, df: DataFrame, top: int = DEFAULT_TOP_REASONS) -> DataFrame:
        """Add the columns of ``LinearEnsemble.score`` and the ``top`` reasons as ``reason_groups`` and ``sentences``.

        All expressions are row-wise, and columns that the caller drops are pruned rather than computed.
        """
        groups_expr = _lookup_texts(self._group_no, "_group_nos", top)
        explained_df = with_expressions(
            self.rate(df, top), reason_groups=groups_expr, sentences=self.sentences(top)
        )
        return select_output_columns(
            explained_df, df, *PREDICTION_COLUMNS, "reason_groups", "sentences"
        )

    def rate(self, df: DataFrame, top: int = DEFAULT_TOP_REASONS) -> DataFrame:
        """Like ``score``, but return the reasons as indices in ``_group_nos`` and ``_sentence_nos``."""
        sorted_candidates = f"sort_array({self._candidates(top)})"
        scored_df = self.model.score_keeping_inputs(df)
        ranked_df = with_expressions(
            scored_df,
            _groups=f"{sorted_candidates}.group_no",
            _sentences=f"{sorted_candidates}.sentence_no",
        )
        top_groups_df = with_expressions(
            ranked_df, _group_nos=f"slice(array_distinct(_groups), 1, {top})"
        )
        sentence_indices = _unrolled_transform(
            "_group_nos",
            top,
            lambda group_idx: f"get(_sentences, int(array_position(_groups, {group_idx})) - 1)",
        )
        return select_output_columns(
            with_expressions(top_groups_df, _sentence_nos=sentence_indices),
            df,
            *PREDICTION_COLUMNS,
            "_group_nos",
            "_sentence_nos",
        )

    def sentences(self, top: int = DEFAULT_TOP_REASONS) -> str:
        """Return a SQL expression that maps the ``_sentence_nos`` added by ``rate`` to their text."""
        return _lookup_texts(self._sentence_no, "_sentence_nos", top)

    def _candidates(self, top: int) -> str:
        """Build a SQL array of the row's candidates, one for each term that could rank in the ``top`` reasons."""
        numeric_terms, lookup_terms = self._inputs.split(self.model.members[0])
        precomputed = {
            feature: {
                level: sorted(self._fixed_candidate(term, level) for term in terms)
                for level in (UNSEEN, *self._inputs.levels.get(feature, ()), None)
            }
            for feature, terms in lookup_terms.items()
        }
        cutoff = _top_k_lower_bound(
            [
                [candidates[0] for candidates in by_level.values()]
                for by_level in precomputed.values()
            ],
            top,
        )

        def prune_candidates(candidates: list[_ReasonCandidate]) -> list[dict]:
            return [
                candidate._asdict()
                for candidate in candidates
                if cutoff is None or candidate <= cutoff
            ]

        empty_array = f"slice({lit([_ReasonCandidate(0.0, 0, 0, 0)._asdict()])}, 1, {without_codegen('0')})"
        lookups = [
            self._inputs.by_level(
                feature,
                lambda level, by_level=by_level: prune_candidates(by_level[level]),
            )
            for feature, by_level in precomputed.items()
        ]
        return f"concat({', '.join([empty_array, array(map(self._numeric_candidate, numeric_terms)), *lookups])})"

    def _fixed_candidate(self, term: Term, level: object) -> _ReasonCandidate:
        contribution = term.contribution_at(level)
        conditions = {"always": True, "negative": contribution < 0}
        rule = next(
            rule
            for rule in self._rules
            if rule.term_name == term.term_name and conditions.get(rule.applies)
        )
        group_idx = self._group_no[rule.reason_group]
        sentence_idx = self._sentence_no[rule.sentence]
        return _ReasonCandidate(
            0.0 - contribution, self._term_no[term.term_name], group_idx, sentence_idx
        )

    def _numeric_candidate(self, term: Term) -> str:
        value = self._inputs.number(term)
        contribution = self._inputs.numeric_contribution(term)
        rules = (rule for rule in self._rules if rule.term_name == term.term_name)
        cases = [(rule.condition(value, contribution), rule) for rule in rules]
        group_cases = " ".join(
            f"WHEN {condition} THEN {self._group_no[rule.reason_group]}"
            for condition, rule in cases
        )
        sentence_cases = " ".join(
            f"WHEN {condition} THEN {self._sentence_no[rule.sentence]}"
            for condition, rule in cases
        )
        return struct(
            weakness=f"0D - {contribution}",
            term_no=lit(self._term_no[term.term_name]),
            group_no=f"CASE {group_cases} END",
            sentence_no=f"CASE {sentence_cases} END",
        )


def deployed_rules(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> list[ReasonRule]:
    """Load the ordered ``reason_rules`` from ``data_dir``, falling back to those published in ``model_dir``."""
    data_dir_has_rules = files.exists(spark, table_path(data_dir, "reason_rules"))
    rules_dir = model_dir if model_dir and not data_dir_has_rules else data_dir
    return [
        ReasonRule(*fields)
        for _, *fields in read_model_table(spark, rules_dir, "reason_rules")
    ]


def reason_columns(sentences_expr: str) -> dict[str, str]:
    """Flatten a sentence array into ``reason_1``, ``reason_2``, ... for flat files, padding with empty strings."""
    return {
        f"reason_{idx + 1}": f"coalesce(get({sentences_expr}, {idx}), '')"
        for idx in range(DEFAULT_TOP_REASONS)
    }


def _lookup_texts(texts: Iterable[str], indices_expr: str, top: int) -> str:
    lookup_array = f"cast({lit(list(texts))} AS array<string>)"
    return _unrolled_transform(
        indices_expr, top, lambda idx: f"get({lookup_array}, {idx})"
    )


def _unrolled_transform(
    array_expr: str, max_size: int, func: Callable[[str], str]
) -> str:
    """Map over an array of at most ``max_size`` elements. Unrolled because ``transform`` would run interpreted."""
    return f"slice({array(func(f'get({array_expr}, {idx})') for idx in range(max_size))}, 1, size({array_expr}))"


def _top_k_lower_bound(
    best_by_feature: list[list[_ReasonCandidate]], top: int
) -> _ReasonCandidate | None:
    """Return a cutoff that no reported reason can rank below, or None if unprovable. It keeps per-row sorts short.

    Each feature contributes one of its per-level best candidates. If ``top`` features have disjoint reason
    groups, every row has ``top`` distinct reasons that rank at least as high as their lowest such candidate.
    """
    seen_groups: set[int] = set()
    num_guaranteed = 0
    for best_candidates in sorted(best_by_feature, key=max):
        groups = {candidate.group_no for candidate in best_candidates}
        if seen_groups.isdisjoint(groups):
            seen_groups |= groups
            num_guaranteed += 1
            if num_guaranteed == top:
                return max(best_candidates)
    return None


def _index_texts(texts: Iterable[str]) -> dict[str, int]:
    return {text: idx for idx, text in enumerate(dict.fromkeys(texts))}
