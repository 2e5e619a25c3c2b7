"""Declarative table-level and row-level data-quality rules, plus key and missing-value checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.numbers import decimal_number, finite
from stayline.functions.sql import (
    array,
    with_expressions,
    explode_rows,
    lit,
    aliased_columns,
    is_in,
)
from stayline.schema import (
    ALLOWED_VALUES,
    ATTRIBUTES,
    MAX_SCORING_TENURE,
    MAX_TRAINING_TENURE,
    SNAPSHOT_TYPES,
    YES_NO,
)
from stayline.settings import MIN_SNAPSHOT_ROWS

# Raw total_charges parsed as a number. It is blank for new customers, so non-numeric values default to 0.
TOTAL_CHARGES_EXPR = finite(decimal_number("total_charges", padded=True), 0.0)


class DataQualityError(ValueError):
    """Raised when a table fails a data-quality check."""


@dataclass(frozen=True)
class Rule:
    """A row-level rule. ``broken`` is a SQL predicate that is true for violating rows; null counts as false."""

    column: str
    name: str
    broken: str
    severity: str = "error"

    @property
    def label(self) -> str:
        return f"{self.column}:{self.name}"


def is_missing(column: str, dtype: str) -> str:
    """Return a SQL predicate that matches nulls and, in floating-point columns, NaN."""
    return (
        f"(`{column}` IS NULL OR isnan(`{column}`))"
        if dtype in ("float", "double")
        else f"(`{column}` IS NULL)"
    )


# Validation rules for every row of a labelled snapshot.
SNAPSHOT_RULES = (
    *(
        Rule(name, "not_null", is_missing(name, dtype))
        for name, dtype in SNAPSHOT_TYPES.items()
    ),
    *(
        Rule(name, "allowed", f"NOT {is_in(name, values)}")
        for name, values in ALLOWED_VALUES.items()
    ),
    Rule("churn", "allowed", f"NOT {is_in('churn', YES_NO)}"),
    Rule("tenure", "range", f"tenure NOT BETWEEN 0 AND {MAX_TRAINING_TENURE}"),
    Rule("monthly_charges", "range", "monthly_charges <= 0"),
)

# A billed customer's total should cover at least one month. Only a warning, as price changes can explain exceptions.
MIN_TOTAL_CHARGES_RULE = Rule(
    "total_charges",
    "covers_month",
    f"tenure >= 1 AND total_charges IS NOT NULL AND NOT isnan(monthly_charges) AND {TOTAL_CHARGES_EXPR} < monthly_charges",
    severity="warn",
)

# Validation rules that a record must pass to be accepted for scoring.
SCORING_RULES = (
    *(Rule(name, "missing", f"{name} IS NULL") for name in ATTRIBUTES),
    *(
        Rule(name, "invalid", f"NOT {is_in(name, values)}")
        for name, values in ALLOWED_VALUES.items()
    ),
    Rule("tenure", "invalid", f"tenure NOT BETWEEN 0 AND {MAX_SCORING_TENURE}"),
    *(
        Rule(c, "invalid", f"NOT ({c} >= 0 AND {c} < double('inf'))")
        for c in ("monthly_charges", "total_charges")
    ),
)


def passes_rules(rules: Sequence[Rule]) -> str:
    """Return a SQL predicate that is true for rows that violate none of the rules."""
    return (
        "CASE "
        + " ".join(f"WHEN {rule.broken} THEN false" for rule in rules)
        + " ELSE true END"
    )


def with_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``violations``, the sorted ``column:rule`` labels of the rules that each row violates."""
    labels = (
        f"if({rule.broken}, {lit(rule.label)}, '')"
        for rule in sorted(rules, key=lambda rule: rule.label)
    )
    return with_expressions(df, violations=f"array_remove({array(labels)}, '')")


def validate_column_types(
    df: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Return ``df``, raising if an expected column is missing or has a different type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise DataQualityError(
            f"The table does not match its schema: {'; '.join(mismatches)}"
        )
    return df


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule], key: str, min_rows: int = MIN_SNAPSHOT_ROWS
) -> DataFrame:
    """Report violation counts for each rule, ``key`` uniqueness and ``min_rows``, with an overall ``table_ok`` flag.

    All row-level rules share one aggregation. The uniqueness check needs a second scan, of the key column only.
    """
    key_counts = df.filter(f"{key} IS NOT NULL").groupBy(key).count()
    duplicate_count = key_counts.agg(
        F.expr("coalesce(sum(count) FILTER (WHERE count > 1), 0)")
    ).scalar()
    count_exprs = {
        f"_bad_{i}": f"count_if({rule.broken})" for i, rule in enumerate(rules)
    }
    totals = df.agg(*aliased_columns(n_rows="count(*)", **count_exprs)).withColumn(
        "_repeated", duplicate_count
    )

    checks = [
        *(
            (rule.column, rule.name, rule.severity, n_bad)
            for rule, n_bad in zip(rules, count_exprs)
        ),
        (key, "unique", "error", "_repeated"),
        ("*", "min_rows", "error", f"bigint(n_rows < {min_rows})"),
    ]
    error_counts = array(
        n_bad for _, _, severity, n_bad in checks if severity == "error"
    )
    report = with_expressions(totals, table_ok=f"array_max({error_counts}) = 0").select(
        explode_rows(
            {
                "column_name": lit(column),
                "rule_name": lit(name),
                "severity": lit(severity),
                "n_bad": n_bad,
            }
            for column, name, severity, n_bad in checks
        ),
        "n_rows",
        "table_ok",
    )
    return report.selectExpr(*report.columns[:-1], "n_bad = 0 AS passed", "table_ok")


def enforce_rules(report: DataFrame) -> None:
    """Raise if the report contains failed rules of severity 'error', listing all of them."""
    failed_rules = report.filter("severity = 'error' AND NOT passed").collect()
    if failed_rules:
        details = ", ".join(
            f"{row.column_name}:{row.rule_name} ({row.n_bad})" for row in failed_rules
        )
        raise DataQualityError(f"The table breaks these rules: {details}")


def count_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and column with missing values, flagging columns entirely missing in a group."""
    dtypes = dict(df.dtypes)
    count_exprs = {
        f"_missing_{i}": f"count_if({is_missing(name, dtypes[name])})"
        for i, name in enumerate(columns)
    }
    totals = df.groupBy(*by).agg(*aliased_columns(n_records="count(*)", **count_exprs))
    per_column = explode_rows(
        {"column_name": lit(name), "n_missing": count}
        for name, count in zip(columns, count_exprs)
    )
    return with_expressions(
        totals.select(*by, per_column, "n_records").filter("n_missing > 0"),
        missing_share="n_missing / n_records",
        column_absent="n_missing = n_records",
    )


def require_no_missing_values(df: DataFrame, description: str) -> None:
    """Raise if ``df`` has missing values, reporting the count per column."""
    missing_counts = count_missing_values(df, df.columns).collect()
    if missing_counts:
        raise DataQualityError(
            f"{description} has missing values: "
            + ", ".join(f"{r[0]} ({r.n_missing})" for r in missing_counts)
        )


def find_duplicate_ids(snapshot: DataFrame) -> DataFrame:
    """Return duplicate customer ids with their total and distinct row counts and a label conflict flag."""
    # Group on all columns first to spread a skewed id across partitions and collapse exact duplicates map-side.
    distinct_rows = (
        snapshot.filter("customer_id IS NOT NULL").groupBy(*SNAPSHOT_TYPES).count()
    )
    aggregates = aliased_columns(
        n_rows="sum(count)",
        n_versions="count(*)",
        label_conflict="bool_or(churn <=> 'Yes') AND bool_or(churn <=> 'No')",
    )
    return distinct_rows.groupBy("customer_id").agg(*aggregates).filter("n_rows > 1")


def count_keys_by_table(
    tables: Mapping[str, DataFrame], key: str = "customer_id"
) -> DataFrame:
    """Count each key's rows in each table as ``<table>_rows``, using a union and one aggregation to avoid joins."""
    tagged = [
        table.select(key, F.lit(i).alias("_table"))
        for i, table in enumerate(tables.values())
    ]
    count_exprs = {
        f"{name}_rows": f"count_if(_table = {i})" for i, name in enumerate(tables)
    }
    return (
        reduce(DataFrame.union, tagged)
        .groupBy(key)
        .agg(*aliased_columns(**count_exprs))
    )


def require_disjoint(tables: Mapping[str, DataFrame], key: str = "customer_id") -> None:
    """Raise if any key occurs in more than one of the tables."""
    overlap_count = (
        count_keys_by_table(tables, key)
        .filter(" + ".join(f"int({name}_rows > 0)" for name in tables) + " > 1")
        .count()
    )
    if overlap_count:
        raise DataQualityError(
            f"{overlap_count} values of {key} occur in more than one of {', '.join(tables)}"
        )
