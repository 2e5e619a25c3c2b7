"""Test that reports match their reference SQL, where defined, and can be run from the CLI."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from stayline import cli
from stayline.llm import definitions, queries
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.contamination_report: definitions.CONTAMINATED_PAIRS_SQL,
    queries.repeated_passages_report: definitions.REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("report", SQL_BY_QUERY, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, small_dir, report):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{small_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(SQL_BY_QUERY[report])
        result = report(spark, small_dir)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_cli_writes_report_to_result_path(spark, small_dir, tmp_path):
    argv = ["secrets_report", small_dir, "--result-path", str(tmp_path / "result")]
    assert cli.main(argv, {job.__name__: job for job in queries.JOBS}) == 0
    assert len(pq.read_table(tmp_path / "result")) == len(
        pq.read_table(f"{small_dir}/documents.parquet")
    )
