"""Assertion helpers and simple, unoptimized reference implementations."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stayline import definitions
from stayline.schema import TABLE_SCHEMAS

# Disable AQE partition coalescing so that small test tables span multiple partitions, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.from_arrow(pq.read_table(f"{data_dir}/{name}.parquet")).create(name)
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def run_sql_definition(job_name: str, data_dir: str) -> pd.DataFrame:
    """Run a job's SQL definition and return the result as a pandas DataFrame."""
    columns, rows = run_sql(definitions.render_statement(job_name), data_dir)
    return pd.DataFrame(rows, columns=columns)


def assert_matches_sql_definition(
    result_df: DataFrame, job_name: str, data_dir: str
) -> None:
    """Assert that the result has the same columns and rows as the job's SQL definition."""
    columns, rows = run_sql(definitions.render_statement(job_name), data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(
            left, right
        ), f"\nfound    {tuple(left)}\nexpected {tuple(right)}"


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, as printed by ``explain``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def read_json(path: Path) -> Any:
    return json.loads(path.read_text(encoding="utf-8"))


def read_csv_parts(export_dir: Path) -> list[dict[str, str]]:
    """Read the rows from all part files of a CSV export, in write order."""
    rows = []
    for part_path in sorted(export_dir.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the mean precision over positive examples, using each one's score as the threshold."""
    is_positive, scores = np.asarray(labels) == 1, pd.Series(np.asarray(scores))
    predicted_positives, true_positives = (
        series.rank(method="max", ascending=False)
        for series in (scores, scores[is_positive])
    )
    return (true_positives / predicted_positives[is_positive]).mean()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
