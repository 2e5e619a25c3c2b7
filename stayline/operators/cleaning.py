"""Clean the raw snapshot into one typed, complete row per customer, and deduplicate uploads to the latest record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.numbers import decimal_number, full_match
from stayline.functions.risk import HAS_CUSTOMER_ID
from stayline.functions.sql import (
    balanced_sum,
    with_expressions,
    lit,
    aliased_columns,
    is_in,
)
from stayline.operators.ordering import top_n_per_group
from stayline.operators.quality import (
    SNAPSHOT_RULES,
    TOTAL_CHARGES_EXPR,
    DataQualityError,
    Rule,
    passes_rules,
    require_no_missing_values,
    with_violations,
)
from stayline.runtime import fits_broadcast, materialize
from stayline.schema import (
    ALLOWED_VALUES,
    CUSTOMER_TYPES,
    NUMERIC_ATTRIBUTES,
    SNAPSHOT_TYPES,
    YES_NO,
)

CLEANING_RULES = (
    *SNAPSHOT_RULES,
    Rule("monthly_charges", "finite", "monthly_charges = double('inf')"),
)
CONFLICT_VIOLATION = "customer_id:conflict"

# The categorical columns and the label are bit-packed into a single integer for the shuffle.
_RAW_LEVELS = {**ALLOWED_VALUES, "churn": YES_NO}
_DECODED_LEVELS = {**ALLOWED_VALUES, "churn": (1, 0)}
_BITS_PER_COLUMN = max(len(values) - 1 for values in _RAW_LEVELS.values()).bit_length()

_KEEP_CONDITION = "_all_valid AND _all_same"

# Number of most frequent IDs treated as hot keys. Any other ID accounts for less than 0.1% of the rows.
HOT_IDS = 1_000


def clean_customers(snapshot: DataFrame) -> DataFrame:
    """Return one row per customer whose rows are all valid and identical, with numeric total charges and label.

    An ID with conflicting rows is dropped entirely, since there is no way to tell which row is correct. Total
    charges and labels that are already numeric are also accepted, so cleaning is idempotent.
    """
    return _select_valid_customers(_aggregate_by_customer(snapshot))


def clean_and_quarantine(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``clean_customers`` result and every dropped customer's rows, with the reasons in ``violations``.

    A valid row whose ID also has a different row is marked 'customer_id:conflict'. Both outputs share one shuffle.
    """
    per_customer_df = materialize(_aggregate_by_customer(snapshot).filter("_any_valid"))
    flagged_df = _mark_conflicts(
        _to_raw_schema(snapshot),
        with_expressions(per_customer_df, _conflict=f"NOT ({_KEEP_CONDITION})"),
    )
    quarantine_df = with_violations(
        flagged_df.filter(f"_conflict OR NOT {passes_rules(CLEANING_RULES)}"),
        CLEANING_RULES,
    )
    violations_expr = (
        f"if(size(violations) > 0, violations, {lit([CONFLICT_VIOLATION])})"
    )
    return _select_valid_customers(per_customer_df), with_expressions(
        quarantine_df, violations=violations_expr
    ).drop("_conflict")


def validate_snapshot_for_cleaning(snapshot: DataFrame) -> None:
    """Fail fast on an invalid label or a missing value instead of letting cleaning drop the row."""
    raw_df = _to_raw_schema(snapshot).select(*SNAPSHOT_TYPES)
    num_invalid_labels = raw_df.filter(f"NOT {is_in('churn', YES_NO)}").count()
    if num_invalid_labels:
        raise DataQualityError(
            f"{num_invalid_labels} rows have a churn label other than 'Yes' or 'No'"
        )
    require_no_missing_values(raw_df, "The snapshot")


def parse_total_and_label(records: DataFrame) -> DataFrame:
    """Parse ``total_charges`` and ``churn`` if they are string columns.

    A whitespace-only total indicates a new customer and becomes 0, as in training. Labels may be 'Yes', 'No' or
    numeric. Anything else becomes null.
    """
    parse_exprs = {
        "total_charges": f"if({full_match('total_charges', r'\s+')}, 0D, {decimal_number('total_charges', padded=True)})",
        "churn": "CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 ELSE try_cast(churn AS int) END",
    }
    conversions = {
        name: sql
        for name, sql in parse_exprs.items()
        if (name, "string") in records.dtypes
    }
    return with_expressions(records, **conversions) if conversions else records


def get_latest_records(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest record per group for each customer with an ID. Older records are pruned before the shuffle."""
    newest_first = [
        f"{name} DESC"
        for name in ("batch_month", "received_at", "record_id")
        if name not in by
    ]
    return top_n_per_group(
        records.filter(HAS_CUSTOMER_ID), ["customer_id", *by], newest_first, 1, "_age"
    ).drop("_age")


def _mark_conflicts(rows: DataFrame, per_customer_df: DataFrame) -> DataFrame:
    """Join each customer's ``_conflict`` flag onto the valid rows. Hot keys and invalid rows are never shuffled."""
    conflicts_df = materialize(
        per_customer_df.filter("_conflict").select("customer_id", "_conflict")
    )
    if fits_broadcast(conflicts_df):
        return rows.join(F.broadcast(conflicts_df), "customer_id", "left")
    hot_keys_df = (
        per_customer_df.orderBy(F.desc("_rows"), "customer_id")
        .limit(HOT_IDS)
        .select(*conflicts_df.columns)
    )
    flagged_df = rows.join(F.broadcast(hot_keys_df), "customer_id", "left")
    needs_lookup = f"_conflict IS NULL AND {passes_rules(CLEANING_RULES)}"
    remaining_df = (
        flagged_df.filter(needs_lookup)
        .drop("_conflict")
        .join(conflicts_df.hint("merge"), "customer_id", "left")
    )
    return flagged_df.filter(f"NOT ({needs_lookup})").unionByName(remaining_df)


def _to_raw_schema(snapshot: DataFrame) -> DataFrame:
    column_types = dict(snapshot.dtypes)
    to_string_exprs = {
        "total_charges": "coalesce(string(total_charges), '')",
        "churn": "CASE churn WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE string(churn) END",
    }
    conversions = {
        name: sql
        for name, sql in to_string_exprs.items()
        if column_types.get(name, "string") != "string"
    }
    return with_expressions(snapshot, **conversions) if conversions else snapshot


def _aggregate_by_customer(snapshot: DataFrame) -> DataFrame:
    """Return one fixed-width row per ID, using a hash aggregation that combines hot keys before the shuffle."""
    code_exprs = [
        _encode_category_expr(name, values, i * _BITS_PER_COLUMN)
        for i, (name, values) in enumerate(_RAW_LEVELS.items())
    ]
    # Invalid values encode to null, so the categorical columns need no separate validation.
    passes_other_rules = passes_rules(
        [rule for rule in CLEANING_RULES if rule.column not in _RAW_LEVELS]
    )
    encoded_df = with_expressions(
        _to_raw_schema(snapshot).selectExpr(
            "customer_id", *NUMERIC_ATTRIBUTES, f"{balanced_sum(code_exprs)} AS _codes"
        ),
        _valid=f"_codes IS NOT NULL AND {passes_other_rules}",
        _version=f"xxhash64(_codes, {', '.join(NUMERIC_ATTRIBUTES)})",
        total_charges=TOTAL_CHARGES_EXPR,
    )
    return encoded_df.groupBy("customer_id").agg(
        *aliased_columns(
            **{name: f"min({name})" for name in ("_codes", *NUMERIC_ATTRIBUTES)},
            _rows="count(*)",
            _all_valid="bool_and(_valid)",
            _any_valid="bool_or(_valid)",
            _all_same="min(_version) = max(_version)",
        )
    )


def _select_valid_customers(per_customer_df: DataFrame) -> DataFrame:
    decode_exprs = {
        name: f"{lit(values)}[int(shiftright(_codes, {i * _BITS_PER_COLUMN}) & {2**_BITS_PER_COLUMN - 1})]"
        for i, (name, values) in enumerate(_DECODED_LEVELS.items())
    }
    return per_customer_df.filter(_KEEP_CONDITION).selectExpr(
        *(f"{decode_exprs.get(name, name)} AS {name}" for name in CUSTOMER_TYPES)
    )


def _encode_category_expr(column: str, values: Sequence, shift: int) -> str:
    when_clauses = " ".join(
        f"WHEN {lit(value)} THEN {code << shift}L" for code, value in enumerate(values)
    )
    return f"CASE {column} {when_clauses} END"
