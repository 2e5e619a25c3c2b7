"""Builders for test rows and tables. All customers, requests and corrupted lines are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stayline.runtime import create_local_df
from stayline.schema import (
    ALLOWED_VALUES,
    CUSTOMER_TYPES,
    SNAPSHOT_TYPES,
    TABLE_SCHEMAS,
    to_ddl,
)

Record = dict[str, Any]

NAN, INF = float("nan"), float("inf")
MODEL_TABLES = ("model_members", "model_terms", "reason_rules")

# Attribute values that are missing, on a boundary, out of range, or near misses of allowed values.
EDGE_CASE_ATTRIBUTES = (
    *({"tenure": tenure} for tenure in (None, -1, 0, 6, 7, 72, 73, 100, 101)),
    *(
        {"monthly_charges": charge}
        for charge in (None, NAN, INF, -INF, 0.0, -5.5, 70.0)
    ),
    *(
        {"contract": text}
        for text in (None, "", "two year", "Two year ", "Two year", "x" * 500)
    ),
    *(
        {"payment_method": text}
        for text in ("AUTOMATIC debit", "automatİc", "ａutomatic", "it's ${odd} \\")
    ),
    {"gender": None, "senior_citizen": 2},
    {"internet_service": "Fiber optic", "tech_support": None, "online_security": "Yes"},
)


def make_attributes(**overrides: Any) -> Record:
    """Return valid defaults for the 19 attributes, with optional overrides."""
    defaults = {name: values[0] for name, values in ALLOWED_VALUES.items()}
    return {
        **defaults,
        "tenure": 12,
        "monthly_charges": 50.0,
        "total_charges": 600.0,
        **overrides,
    }


def make_snapshot_row(customer_id: str | None, **overrides: Any) -> Record:
    """Return a valid raw snapshot row, with optional overrides."""
    return {
        "customer_id": customer_id,
        **make_attributes(total_charges="600.0"),
        "churn": "No",
        **overrides,
    }


def table(
    spark: SparkSession, rows: Iterable[Mapping], column_types: Mapping[str, str]
) -> DataFrame:
    return create_local_df(
        spark,
        ([row.get(name) for name in column_types] for row in rows),
        to_ddl(column_types),
    )


def make_snapshot(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, rows, SNAPSHOT_TYPES)


def scores(
    spark: SparkSession, labels: Iterable, probabilities: Iterable, charge: float = 65.0
) -> DataFrame:
    rows = (
        (int(label), float(probability), charge)
        for label, probability in zip(labels, probabilities, strict=True)
    )
    return create_local_df(
        spark, rows, "y_true int, prob double, monthly_charges double"
    )


def random_customers(count: int, seed: int = 0) -> list[Record]:
    """Generate clean customer records whose churn depends on contract, tenure and monthly charges."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        row = {name: rng.choice(values) for name, values in ALLOWED_VALUES.items()}
        tenure = rng.randint(0, 72)
        charge = round(rng.uniform(18, 120), 2)
        log_odds = (
            1.8 * (row["contract"] == "Month-to-month")
            - 0.04 * tenure
            + 0.02 * charge
            - 1.9
        )
        churn = int(rng.random() < 1 / (1 + math.exp(-log_odds)))
        numeric_values = {
            "tenure": tenure,
            "monthly_charges": charge,
            "total_charges": round(tenure * charge * 0.97, 2),
        }
        rows.append(
            {"customer_id": f"C-{i:05d}", **row, **numeric_values, "churn": churn}
        )
    return rows


def customers(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, rows, CUSTOMER_TYPES)


def copy_tables(source: str, target: Path, **overrides: list[Record]) -> str:
    """Copy all tables from ``source`` to ``target``, replacing the rows of those named in ``overrides``."""
    target.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        original = pq.read_table(f"{source}/{name}.parquet")
        rows = (
            pa.Table.from_pylist(overrides[name], original.schema)
            if name in overrides
            else original
        )
        pq.write_table(rows, target / f"{name}.parquet")
    return str(target)


def read_table_rows(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_empty_tables(source: str, target: Path) -> str:
    return copy_tables(
        source,
        target,
        **{name: [] for name in TABLE_SCHEMAS if name not in MODEL_TABLES},
    )


def write_single_row_tables(source: str, target: Path) -> str:
    probabilities = dict.fromkeys(
        ("prob", "prob_uncal", "prob_sigmoid", "prob_isotonic", "prob_runner_up"), 0.4
    )
    score_row = {
        "customer_id": "A",
        "experiment": "no_gender",
        "fold": 1,
        "y_true": 1,
        **probabilities,
    }
    metadata = {
        "record_id": 1,
        "batch_id": 1,
        "batch_month": date(2025, 1, 1),
        "received_at": datetime(2025, 1, 2),
    }
    rows = {
        "subscribers": [make_snapshot_row("A")],
        "batch_records": [{**metadata, "customer_id": "A"}],
        **dict.fromkeys(
            ("oof_scores", "holdout_scores", "experiment_scores"), [score_row]
        ),
        **{
            name: read_table_rows(source, name)[:1]
            for name in ("export_lines", "score_requests", "market_series")
        },
    }
    return copy_tables(source, target, **rows)


def write_edge_case_tables(source: str, target: Path) -> str:
    """Copy the tables, adding edge-case rows and skew (about a third of the rows share one key or score)."""
    builders = {
        "subscribers": _add_snapshot_edge_cases,
        "batch_records": _add_record_edge_cases,
        "export_lines": _add_line_edge_cases,
        "score_requests": _add_request_edge_cases,
        "market_series": _add_series_edge_cases,
        "model_terms": _add_term_edge_cases,
        "reason_rules": _add_rule_edge_cases,
        **dict.fromkeys(
            ("oof_scores", "holdout_scores", "experiment_scores"), _add_score_edge_cases
        ),
    }
    return copy_tables(
        source,
        target,
        **{
            name: build(read_table_rows(source, name))
            for name, build in builders.items()
        },
    )


def _add_snapshot_edge_cases(rows: list[Record]) -> list[Record]:
    totals = (
        None,
        "",
        " ",
        "\t12.5\n",
        "+88.",
        "-.5",
        "1.25e3",
        "1e999",
        "NaN",
        "310d",
        "0x10",
        "1,204.50",
        "１２",
    )
    return [
        *rows,
        *({**row, "customer_id": "HOT"} for row in rows[: len(rows) // 2]),
        *[make_snapshot_row("COPIED", churn="Yes")] * 200,
        *(
            make_snapshot_row(f"A-{i}", **overrides)
            for i, overrides in enumerate(EDGE_CASE_ATTRIBUTES)
        ),
        *(
            make_snapshot_row(f"T-{i}", total_charges=total)
            for i, total in enumerate(totals)
        ),
        *(
            make_snapshot_row("SPELT-TWICE", total_charges=total)
            for total in ("12.0", "12.00")
        ),
        *(make_snapshot_row("HALF-VALID", churn=label) for label in ("Yes", "yes")),
        *[make_snapshot_row("NAN-TWICE", monthly_charges=NAN)] * 2,
        *(
            make_snapshot_row(customer_id)
            for customer_id in (None, "", "hot", "\U0001f600", "Ａ")
        ),
        dict.fromkeys(SNAPSHOT_TYPES),
    ]


def _add_record_edge_cases(rows: list[Record]) -> list[Record]:
    base_row = {
        "batch_id": -1,
        "batch_month": date(2025, 3, 1),
        "received_at": datetime(2025, 3, 2),
        "churn": 1,
    }
    extra_rows = [
        *[{**base_row, **make_attributes(), "customer_id": "HOT"}] * (len(rows) // 2),
        *(
            {**base_row, **make_attributes(**overrides), "customer_id": f"A-{i}"}
            for i, overrides in enumerate(EDGE_CASE_ATTRIBUTES)
        ),
        *(
            {**base_row, **make_attributes(total_charges=total), "customer_id": ""}
            for total in (NAN, INF, -0.0, 1e9)
        ),
        {**base_row, "batch_id": -2, "batch_month": date(2026, 1, 1), "churn": 2},
    ]
    return rows + [
        {**row, "record_id": -i} for i, row in enumerate(extra_rows, start=1)
    ]


def _add_score_edge_cases(rows: list[Record]) -> list[Record]:
    score_columns = [name for name in rows[0] if name.startswith("prob")]
    tied_rows = [
        {**row, **dict.fromkeys(score_columns, 0.25)} for row in rows[: len(rows) // 2]
    ]
    edge_case_scores = (
        None,
        NAN,
        INF,
        -0.1,
        1.1,
        0.0,
        1.0,
        0.1,
        0.3,
        0.5,
        0.6,
        0.01,
        0.99,
        0.1882,
        0.18815,
        0.09405,
    )
    edge_case_rows = [
        {
            **rows[0],
            **dict.fromkeys(score_columns, score),
            "y_true": label,
            "monthly_charges": charge,
        }
        for score in edge_case_scores
        for label, charge in (
            (0, 20.0),
            (1, 80.0),
            (1, NAN),
            (1, None),
            (1, INF),
            (None, 1.0),
            (2, 1.0),
        )
    ]
    extra_rows = [
        {**row, "customer_id": f"ODD-{i}"}
        for i, row in enumerate(tied_rows + edge_case_rows)
    ]
    return rows + extra_rows + extra_rows[-20:]


def _add_line_edge_cases(rows: list[Record]) -> list[Record]:
    def make_line(**overrides: str) -> str:
        row = make_snapshot_row("L-1", **overrides)
        return ",".join(str(row[name]) for name in SNAPSHOT_TYPES)

    lines = [
        *(
            "",
            "   ",
            "\r",
            "\t",
            ",",
            "," * 20,
            make_line() + "\r",
            make_line() + ',"note, ""quoted"""',
            make_line() + ',"open',
        ),
        *(
            make_line(tenure=text)
            for text in (
                "+7",
                "-7",
                "7.0",
                " 7",
                "2147483647",
                "2147483648",
                '"7"',
                '""',
                "７",
            )
        ),
        *(
            make_line(monthly_charges=text)
            for text in ("nan", '"59,90"', "1e2", ".5", "5.", "5d", "-1", "0")
        ),
        *(
            make_line(contract=text)
            for text in (
                '"a,b"',
                '"say ""hi"""',
                " padded ",
                '" "',
                "back\\slash",
                '"\\"',
            )
        ),
        "#" + make_line(),
    ]
    numbered_lines = enumerate(lines, start=2)
    return rows + [
        {"line_id": -i, "file_name": "odd.csv", "line_no": i, "line_text": text}
        for i, text in numbered_lines
    ]


def _add_request_edge_cases(rows: list[Record]) -> list[Record]:
    valid = make_attributes()
    overrides = (
        *(
            {"tenure": value}
            for value in ("12", 12.0, "1.2e1", 12.5, " 12", True, [12], {}, None, 1e30)
        ),
        *({"senior_citizen": value} for value in ("1", 1.0, False, 2)),
        *({"customer_id": value} for value in (None, 7, "")),
        {
            "total_charges": "1e999",
            "monthly_charges": "NaN",
            "partner": True,
            "extra": {"tenure": -1},
        },
    )
    single_payloads = [json.dumps({**valid, **override}) for override in overrides]
    single_payloads += [
        None,
        "",
        "null",
        "5",
        "[]",
        "{}",
        json.dumps([valid]),
        json.dumps(valid) + " x",
        str(valid),
    ]
    batches = (
        [],
        [valid, valid],
        [valid, None],
        [valid, 5],
        [valid, {}],
        valid,
        "[]",
        None,
    )
    batch_payloads = [json.dumps({"customers": batch}) for batch in batches] + [
        "{}",
        json.dumps([valid]),
    ]
    metadata = {
        "caller": None,
        "sent_at": datetime(2026, 3, 1, 23, 59, 59),
        "logged_at": datetime(2026, 3, 9),
    }
    requests = [("/predict", payload) for payload in single_payloads] + [
        ("/predict/batch", payload) for payload in batch_payloads
    ]
    extra_rows = [
        {**metadata, "request_id": -i, "endpoint": endpoint, "payload": text}
        for i, (endpoint, text) in enumerate(requests, 1)
    ]
    return rows + extra_rows + extra_rows + extra_rows[:1] * len(rows)


def _add_series_edge_cases(rows: list[Record]) -> list[Record]:
    reports = (
        (1990, 1, "total", 5),
        (1990, 6, "total", None),
        (1990, 9, "prepaid", 7),
        (1991, 1, "Total", 9),
    )
    return rows + [
        {"report_date": date(y, m, 1), "plan_type": plan, "subscriptions": n}
        for y, m, plan, n in reports
    ]


def _add_term_edge_cases(rows: list[Record]) -> list[Record]:
    defaults = {
        "member_id": 1,
        "category": "",
        "fill_value": 1.0,
        "center": 0.0,
        "spread": 1.0,
        "weight": 0.11,
    }
    extra_rows = [
        {
            **defaults,
            "term_name": "shoe_size",
            "feature": "shoe_size",
            "is_numeric": True,
            "spread": 0.0,
        },
        {
            **defaults,
            "term_name": "senior_citizen",
            "feature": "senior_citizen",
            "is_numeric": True,
            "weight": 0.6,
        },
        {
            **defaults,
            "term_name": "gender=Male",
            "feature": "gender",
            "is_numeric": False,
            "category": "Male",
        },
        {
            **defaults,
            "term_name": "odd",
            "feature": "payment_method",
            "is_numeric": False,
            "category": "it's ${odd} \\",
        },
        {
            **defaults,
            "term_name": "orphan",
            "feature": "tenure",
            "is_numeric": True,
            "member_id": 99,
        },
    ]
    extra_rows[2].update(center=0.5, spread=0.25)
    return [{**row, "term_id": 9_000 + i} for i, row in enumerate(extra_rows)] + rows


def _add_rule_edge_cases(rows: list[Record]) -> list[Record]:
    extra_rules = (
        ("tenure", "negative", "loyalty"),
        ("num_services", "above", "contract"),
        ("partner=No", "at_most", "no"),
    )
    return rows + [
        {
            "rule_id": -i,
            "term_name": term,
            "applies": condition,
            "cutoff": 5.0,
            "reason_group": group,
            "sentence": "'\\",
        }
        for i, (term, condition, group) in enumerate(extra_rules, start=1)
    ]
