"""Write tables, exports and reports to a job's output directory."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stayline.runtime import collect_small, run_concurrently, resolve_output_dir
from stayline.sources import files
from stayline.sources.tables import CSV_OPTIONS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """Writer for named outputs in one directory. A rerun overwrites only previous outputs with the same name."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> Output:
        """Create a writer for ``output_dir``, defaulting to a unique path under the shared directory."""
        resolved_dir = resolve_output_dir(spark, output_dir, job_name)
        log.info("%s writes to %s", job_name, resolved_dir)
        return cls(spark, resolved_dir)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def subfolder(self, name: str) -> Output:
        return Output(self.spark, self.path(name))

    def claim(self, name: str) -> str:
        """Mark an output path as safe to overwrite and return it. Raise if it exists without an ownership marker."""
        path = self.path(name)
        marker = self.path(f".{name}.claimed")
        if not files.exists(self.spark, marker):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} is not an earlier result, so it is not replaced; choose another folder"
                )
            files.touch(self.spark, marker)
        return path

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``<name>.parquet`` and read it back, so that downstream steps do not recompute it."""
        path = self.claim(f"{name}.parquet")
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, [partial(self.table, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs))

    def csv(self, name: str, df: DataFrame) -> None:
        """Write ``<name>.csv`` as a directory of part files with headers, preserving sort order across parts."""
        df.write.options(**CSV_OPTIONS).mode("overwrite").csv(self.claim(f"{name}.csv"))

    def json_lines(self, name: str, df: DataFrame) -> None:
        """Write ``<name>.jsonl`` as a directory of JSON Lines part files."""
        df.write.json(self.claim(f"{name}.jsonl"), mode="overwrite")

    def json(self, name: str, document: Any) -> None:
        """Write ``<name>.json`` as a single file."""
        files.write_json(self.spark, self.path(f"{name}.json"), document)


def collect_report_rows(
    summary_df: DataFrame, *sort_columns: str
) -> list[dict[str, Any]]:
    """Collect an aggregated DataFrame as dictionaries for a JSON report, sorted by ``sort_columns``."""
    rows = [
        row.asDict(recursive=True)
        for row in collect_small(summary_df, "a report table")
    ]
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])
