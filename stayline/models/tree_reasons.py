"""Reason codes from boosted-tree attributions, using the same reason rules as the linear model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayline.functions.features import ALL_FEATURES, with_features
from stayline.functions.numbers import finite
from stayline.functions.sql import (
    array,
    with_expressions,
    lit,
    select_output_columns,
    struct,
)
from stayline.models.reasons import DEFAULT_TOP_REASONS
from stayline.models.wording import ReasonRule

REASON_ARRAY_COLUMNS = (
    "reason_terms",
    "reason_groups",
    "sentences",
    "quoted_sentences",
)

# Per feature, a SQL expression that formats the customer's value for display in a reason sentence.
_DISPLAY_VALUE_EXPRESSIONS = {
    **dict.fromkeys(("tenure", "tenure_bucket"), "concat('tenure ', tenure)"),
    **{
        name: f"format_string('%.2f', double({name}))"
        for name in ("monthly_charges", "total_charges")
    },
}


def with_reasons(
    attributed_df: DataFrame,
    rules: Sequence[ReasonRule],
    top: int = DEFAULT_TOP_REASONS,
) -> DataFrame:
    """Add the ``REASON_ARRAY_COLUMNS``, computed row-wise from the map of ``attributions`` by feature.

    Each non-missing feature yields one term: its name if numeric, otherwise 'feature=value'. Terms are sorted by
    descending attribution, then by name, deduplicated by group, and limited to the first ``top``.
    ``quoted_sentences`` appends the customer's tenure or charges to the sentences about those features.
    """
    if top < 1:
        raise ValueError("At least one reason must be asked for")
    # Inputs to higher-order functions run interpreted, so build and sort the terms outside of them.
    attributions_expr = array(
        f"attributions[{lit(feature)}]" for feature in ALL_FEATURES.names
    )
    candidates = array(
        _reason_candidate(feature_idx, feature, rules)
        for feature_idx, feature in enumerate(ALL_FEATURES.names)
    )
    ranked_df = with_expressions(
        with_expressions(with_features(attributed_df), _in_order=attributions_expr),
        _ranked=f"sort_array({candidates})",
    )
    top_groups = f"slice(array_compact(array_distinct(_ranked.reason_group)), 1, {top})"
    first_in_group = (
        "name -> element_at(_ranked, int(array_position(_ranked.reason_group, name)))"
    )
    top_reasons_df = with_expressions(
        ranked_df, _top=f"transform({top_groups}, {first_in_group})"
    )

    sentences = array(["string(NULL)", *(lit(rule.sentence) for rule in rules)])
    sentence = f"if(found.rule = 0, found.term, {sentences}[found.rule])"
    value_cases = " ".join(
        f"WHEN {ALL_FEATURES.names.index(name)} THEN {value_expr}"
        for name, value_expr in _DISPLAY_VALUE_EXPRESSIONS.items()
    )
    sentence_with_value = f"concat({sentence}, coalesce(concat(' (', CASE found.place {value_cases} END, ')'), ''))"
    array_exprs = (
        "_top.term",
        "_top.reason_group",
        *(
            f"transform(_top, found -> {expr})"
            for expr in (sentence, sentence_with_value)
        ),
    )
    return select_output_columns(
        with_expressions(
            top_reasons_df, **dict(zip(REASON_ARRAY_COLUMNS, array_exprs))
        ),
        attributed_df,
        *REASON_ARRAY_COLUMNS,
    )


def _reason_candidate(
    feature_idx: int, feature: str, rules: Sequence[ReasonRule]
) -> str:
    """Build a struct of a feature's term, group and 1-based ``rule`` (0 if none). Missing values give a null term and group."""
    attribution = f"_in_order[{feature_idx}]"
    is_numeric = feature in ALL_FEATURES.numeric
    numeric_value = finite(feature) if is_numeric else "double(NULL)"
    term = (
        f"if({numeric_value} IS NULL, NULL, '{feature}')"
        if is_numeric
        else f"concat('{feature}=', string({feature}))"
    )
    cases = [(f"{numeric_value if is_numeric else feature} IS NULL", 0, None)]
    for rule_idx, rule in enumerate(rules, start=1):
        name, has_level, level = rule.term_name.partition("=")
        if name == feature and bool(has_level) != is_numeric:
            condition = rule.condition(numeric_value, attribution)
            condition = (
                f"string({feature}) = {lit(level)} AND {condition}"
                if has_level
                else condition
            )
            cases.append((condition, rule_idx, rule.reason_group))
    group_cases = " ".join(
        f"WHEN {condition} THEN {lit(group)}" for condition, _, group in cases
    )
    rule_cases = " ".join(
        f"WHEN {condition} THEN {rule_idx}" for condition, rule_idx, _ in cases
    )
    rule_fields = {
        "reason_group": f"CASE {group_cases} ELSE {term} END",
        "rule": f"CASE {rule_cases} ELSE 0 END",
    }
    return struct(
        weakness=f"0D - {attribution}", term=term, **rule_fields, place=str(feature_idx)
    )
