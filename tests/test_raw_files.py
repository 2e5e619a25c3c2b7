"""Tests for scoring and drift checks on raw source files, and for requests with duplicate JSON keys."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from stayline.plans import monitoring, scoring
from stayline.runtime import create_local_df
from stayline.sources.requests import BATCH, MALFORMED_PAYLOAD, parse_request_records
from tests import samples
from tests.support import read_csv_parts


@pytest.fixture(scope="module")
def raw() -> pd.DataFrame:
    """Return 40 churners with total charges and labels as strings; the first is a new customer with a blank total."""
    customers = pd.DataFrame(samples.random_customers(40))
    return customers.assign(
        churn="Yes",
        total_charges=[" ", *customers["total_charges"][1:].map("{:.3f}".format)],
    )


def write_two_files(pdf: pd.DataFrame, output_dir) -> str:
    output_dir.mkdir()
    for name, part in (("b", pdf[25:]), ("a", pdf[:25])):
        getattr(part, f"to_{output_dir.suffix[1:]}")(
            output_dir / f"{name}{output_dir.suffix}", index=False
        )
    return str(output_dir)


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_scoring_ranks_per_file_and_preserves_raw_values(
    spark, small_dir, raw, tmp_path, suffix
):
    path = write_two_files(raw, tmp_path / f"in.{suffix}")
    scoring.score_batch_files(
        spark, small_dir, input_path=path, output_dir=str(tmp_path)
    )
    exported = pd.DataFrame(read_csv_parts(tmp_path / "scored.csv"))
    assert exported["risk_rank"].astype(int).tolist() == [*range(1, 26), *range(1, 16)]
    exported = exported.sort_values("customer_id")
    assert exported["batch_id"].tolist() == ["1"] * 25 + ["2"] * 15
    assert (
        exported[["churn", "total_charges"]].values.tolist()
        == raw[["churn", "total_charges"]].values.tolist()
    )

    typed = raw.assign(
        churn=1, total_charges=raw["total_charges"].replace(" ", "0").astype(float)
    )
    scored_df = scoring.LinearEnsemble.load(spark, small_dir).score(
        samples.customers(spark, typed.to_dict("records"))
    )
    assert exported["churn_probability"].astype(float).tolist() == [
        row.churn_probability for row in scored_df.collect()
    ]


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_label_drift_is_detected_in_raw_files(spark, small_dir, raw, tmp_path, suffix):
    path = write_two_files(raw, tmp_path / f"in.{suffix}")
    report = monitoring.drift_report(spark, small_dir, current_path=path).first()
    assert report.n_columns == 21 and "churn" in report.drifted_columns


def test_last_value_of_duplicate_json_key_must_be_array(spark):
    array_json = json.dumps([samples.make_attributes(customer_id='a "quoted": [id \\')])
    cases = {
        "{}": False,
        '"[]"': False,
        json.dumps(array_json): False,
        "7": False,
        "null": False,
        array_json: True,
    }
    payloads = {
        f'{{"customers":{array_json},"customers":{last}}}': is_valid
        for last, is_valid in cases.items()
    }
    payloads[f'{{"customers":{{}},"customers": {array_json}}}'] = True
    log_df = create_local_df(
        spark,
        ((text, BATCH, text) for text in payloads),
        "sent string, endpoint string, payload string",
    )
    violations = {
        row.sent: row.violations for row in parse_request_records(log_df).collect()
    }
    assert violations == {
        text: [] if is_valid else [MALFORMED_PAYLOAD]
        for text, is_valid in payloads.items()
    }
