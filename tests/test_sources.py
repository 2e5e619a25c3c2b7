"""Tests for readers and parsers, using Python's ``csv`` and ``json`` as references. All input is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

import pandas as pd
import pytest

from stayline.plans import data_quality, exploration
from stayline.runtime import create_local_df
from stayline.schema import SNAPSHOT_TYPES
from stayline.sources import files
from stayline.sources.exports import parse_export_lines, read_export_lines
from stayline.sources.requests import BATCH, SINGLE, parse_request_records
from stayline.sources.sinks import Output
from stayline.sources.tables import read_path
from tests import samples
from tests.support import assert_matches_sql_definition, configured, read_json


def csv_line(values, quoting=csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\n")


def parse(spark, lines):
    lines_df = create_local_df(
        spark, enumerate(lines, start=2), "line_no bigint, line_text string"
    )
    return parse_export_lines(lines_df).select("outcome", *SNAPSHOT_TYPES).collect()


def test_export_lines_round_trip_arbitrary_text(spark):
    rng = random.Random(3)
    alphabet = [*'ab ,,""\\\t\r#\'é  ﻿', "\U0001f600"]

    def random_value(dtype):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 5))) or None
        return {
            "int": rng.randint(-99, 99),
            "double": rng.uniform(-9, 9),
            "string": text,
        }[dtype]

    rows = [
        [random_value(dtype) for dtype in SNAPSHOT_TYPES.values()] for _ in range(1_500)
    ]
    quoting_modes = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
    lines = [
        csv_line(
            row + [random_value("string")] * rng.randint(0, 2),
            rng.choice(quoting_modes),
        )
        for row in rows
    ]
    assert parse(spark, lines) == [("loaded", *row) for row in rows]


def test_parses_very_long_quoted_field_in_full(spark):
    row = samples.make_snapshot_row("A")
    line = csv_line(
        [*(row[name] for name in SNAPSHOT_TYPES), 'a "b", c' * 100_000]
    ).rstrip("\r")
    assert [parsed.outcome for parsed in parse(spark, [line, line[:-1]])] == [
        "loaded",
        "malformed",
    ]


def test_csv_load_matches_export_lines_and_is_idempotent(spark, small_dir, tmp_path):
    lines_pdf = pd.read_parquet(f"{small_dir}/export_lines.parquet").sort_values(
        ["file_name", "line_no"]
    )
    (tmp_path / "in").mkdir()
    for file_name, lines in lines_pdf.groupby("file_name")["line_text"]:
        (tmp_path / "in" / file_name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_lines = (
            read_export_lines(spark, str(tmp_path / "in"))
            .where("line_no > 1")
            .collect()
        )
    assert sorted(numbered_lines) == list(
        lines_pdf[lines_pdf["line_no"] > 1]
        .drop(columns="line_id")
        .itertuples(index=False)
    )
    for _ in range(2):
        loaded_df = data_quality.load_customer_exports(
            spark,
            small_dir,
            input_path=str(tmp_path / "in"),
            output_dir=str(tmp_path / "out"),
        )
    assert_matches_sql_definition(loaded_df, "load_customer_exports", small_dir)
    malformed_pdf = pd.read_parquet(tmp_path / "out" / "malformed_lines.parquet")
    assert 0 < len(malformed_pdf) == len(malformed_pdf.merge(lines_pdf))


VALID_PAYLOAD = json.dumps(samples.make_attributes())
MALFORMED_VIOLATIONS = [["payload:malformed"]]


@pytest.mark.parametrize(
    ("endpoint", "payload", "violations"),
    [
        (SINGLE, f" \n{VALID_PAYLOAD}\t", [[]]),
        (
            SINGLE,
            VALID_PAYLOAD.replace('"tenure"', '"\\u0074enure"').replace(
                '"Male"', '"M\\u0061le"'
            ),
            [[]],
        ),
        (
            SINGLE,
            '{"tenure": -1, "_flaw": 1, "customers": 5, ' + VALID_PAYLOAD[1:],
            [[]],
        ),
        (
            SINGLE,
            VALID_PAYLOAD[:-1] + ', "tenure": -1, "gender": null}',
            [["gender:missing", "tenure:invalid"]],
        ),
        (SINGLE, VALID_PAYLOAD.replace('"tenure"', '"Tenure"'), [["tenure:missing"]]),
        (SINGLE, VALID_PAYLOAD + VALID_PAYLOAD, MALFORMED_VIOLATIONS),
        (SINGLE, f"{VALID_PAYLOAD},{VALID_PAYLOAD}", MALFORMED_VIOLATIONS),
        (SINGLE, VALID_PAYLOAD + "]}", MALFORMED_VIOLATIONS),
        (SINGLE, VALID_PAYLOAD + ",null]}", MALFORMED_VIOLATIONS),
        (SINGLE, VALID_PAYLOAD[:-1] + ",}", MALFORMED_VIOLATIONS),
        (SINGLE, VALID_PAYLOAD.replace("600.0", "NaN"), MALFORMED_VIOLATIONS),
        (BATCH, f'{{"customers": 5, "customers": [{VALID_PAYLOAD}]}}', [[]]),
        (
            BATCH,
            f'{{"customers": [{VALID_PAYLOAD}], "customers": 5}}',
            MALFORMED_VIOLATIONS,
        ),
        (
            BATCH,
            f'{{"customers": [{VALID_PAYLOAD}], "customers": null}}',
            MALFORMED_VIOLATIONS,
        ),
        (
            BATCH,
            f'{{"customers": [{VALID_PAYLOAD}, [{VALID_PAYLOAD}]]}}',
            MALFORMED_VIOLATIONS,
        ),
        (
            BATCH,
            f'{{"customers": [{VALID_PAYLOAD}, {json.dumps(VALID_PAYLOAD)}]}}',
            MALFORMED_VIOLATIONS,
        ),
        ("/Predict", "", []),
    ],
    ids=lambda value: "case",
)
def test_parses_payloads_as_strict_json(spark, endpoint, payload, violations):
    requests_df = create_local_df(
        spark,
        [(1, endpoint, payload)],
        "request_id bigint, endpoint string, payload string",
    )
    assert [
        row.violations for row in parse_request_records(requests_df).collect()
    ] == violations


def test_truncated_payloads_are_malformed(spark):
    payloads = {
        SINGLE: VALID_PAYLOAD,
        BATCH: f'{{"customers": [{VALID_PAYLOAD}, {VALID_PAYLOAD}], "tags": [1, {{"a": [2]}}]}}',
    }
    truncated = [
        (endpoint, payload[:length])
        for endpoint, payload in payloads.items()
        for length in range(len(payload))
    ]
    records_df = parse_request_records(
        create_local_df(spark, truncated, "endpoint string, payload string")
    )
    assert [
        row.violations for row in records_df.collect()
    ] == MALFORMED_VIOLATIONS * len(truncated)


def test_malformed_detection_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(7)
    record = json.dumps(
        {
            **samples.make_attributes(),
            "partner": [1, {"a": "b"}],
            "customer_id": {"n": [2]},
            "note": ["x"],
        }
    )

    def mutate_payload(payload: str) -> str:
        pos = rng.randrange(len(payload))
        return (
            payload[:pos]
            + rng.choice(["", *'{}[]",:\\\t0-ex'])
            + payload[pos + rng.randint(0, 2) :]
        )

    def is_malformed(endpoint: str, payload: str) -> bool:
        try:
            body = json.loads(payload)
            records = [body] if endpoint == SINGLE else body["customers"]
        except (ValueError, KeyError, TypeError):
            return True
        return not isinstance(records, list) or not all(
            isinstance(record, dict) for record in records
        )

    payloads = {
        SINGLE: record,
        BATCH: f'{{"customers": [{record}, {record}], "tags": [1]}}',
    }
    requests = [
        (endpoint, mutate_payload(payload))
        for endpoint, payload in payloads.items()
        for _ in range(6_000)
    ]
    request_rows = (
        (request_id, *request) for request_id, request in enumerate(requests)
    )
    records_df = parse_request_records(
        create_local_df(
            spark, request_rows, "request_id int, endpoint string, payload string"
        )
    )
    malformed = {
        requests[row.request_id] for row in records_df.where("record_no = 0").collect()
    }
    assert (
        malformed ^ {request for request in requests if is_malformed(*request)} == set()
    )


def test_reads_csv_by_header_with_declared_types(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('note,tenure\n" a ""b"", c",7\n007,many\n')
    rows = read_path(spark, str(tmp_path / "rows.csv"), {"tenure": "int"}).collect()
    assert rows == [(' a "b", c', 7), ("007", None)]


def test_column_matching_ignores_case_and_underscores(spark, small_dir, tmp_path):
    # Synthetic export with a byte order mark and camel case column names.
    export_pdf = pd.DataFrame(
        [samples.make_snapshot_row("A", total_charges=" ", churn="Yes")]
    )
    export_pdf.columns = [name.title().replace("_", "") for name in export_pdf.columns]
    export_pdf.to_csv(tmp_path / "export.csv", index=False, encoding="utf-8-sig")
    (actual,) = data_quality.clean_subscribers(
        spark, small_dir, input_path=str(tmp_path / "export.csv")
    ).collect()
    assert actual.asDict() == {
        "customer_id": "A",
        **samples.make_attributes(total_charges=0.0),
        "churn": 1,
    }


def test_market_trend_accepts_csv_input(spark, small_dir, tmp_path):
    Output(spark, str(tmp_path)).csv(
        "series", spark.read.parquet(f"{small_dir}/market_series.parquet")
    )
    trend_df = exploration.market_trend(
        spark, small_dir, input_path=str(tmp_path / "series.csv")
    )
    assert_matches_sql_definition(trend_df, "market_trend", small_dir)


@pytest.mark.parametrize(
    "job", [exploration.market_trend, data_quality.load_customer_exports]
)
def test_missing_input_error_includes_file_name(spark, small_dir, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        job(spark, small_dir, input_path=str(tmp_path / "nowhere.csv"))


def test_write_json_fully_overwrites_report_with_valid_json(spark, tmp_path):
    path = tmp_path / "deep" / "report.json"
    files.write_json(spark, str(path), {"long": "x" * 100})
    files.write_json(spark, str(path), {"é": (float("nan"), 1.5)})
    assert (
        read_json(path)
        == files.read_json(spark, str(path), "The report")
        == {"é": [None, 1.5]}
    )
    assert not list(path.parent.glob("*.draft"))


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "part-0").write_text("one")
    before = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "part-0").write_text("three")
    assert files.fingerprint(spark, str(tmp_path)) != before


def test_job_does_not_overwrite_externally_written_data(spark, small_dir, tmp_path):
    data_dir = samples.copy_tables(small_dir, tmp_path)
    with pytest.raises(FileExistsError, match="subscribers.parquet"):
        data_quality.load_customer_exports(spark, data_dir, output_dir=data_dir)
    assert len(samples.read_table_rows(data_dir, "subscribers")) == len(
        samples.read_table_rows(small_dir, "subscribers")
    )
