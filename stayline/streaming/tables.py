"""Parquet tables with idempotent writes, so a stream can safely replay an increment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stayline.functions.sql import with_expressions, aliased_columns
from stayline.runtime import create_local_df
from stayline.sources import files
from stayline.sources.sinks import Output

# SQL templates that aggregate a key's values across increments; {0} is the column name.
SUM_AGG = "sum({0})"
LATEST_AGG = "max_by({0}, _increment)"


class AppendOnlyTable:
    """A table partitioned by increment. Replaying an increment overwrites its partition, so appends are idempotent."""

    def __init__(self, writer: Output, name: str, schema: str) -> None:
        self._spark = writer.spark
        self._folder = writer.claim(name)
        self._schema = schema

    def append(self, df: DataFrame, increment: int) -> None:
        columns = StructType.fromDDL(self._schema).names
        df.select(*columns).write.parquet(
            f"{self._folder}/increment={increment}", mode="overwrite"
        )

    def read(self) -> DataFrame:
        if not files.exists(self._spark, self._folder):
            return create_local_df(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._folder)
            .drop("increment")
        )


class MergedTable:
    """A table with one row per key, stored as a few delta directories that are merged on read.

    Each increment writes only its own rows. Newer deltas are compacted into an older one once their total row count
    reaches its own, so both the number of deltas and the write amplification are logarithmic in the table size.
    A manifest listing the deltas is written last as the commit: an interrupted write leaves the previous snapshot
    intact, and an increment that is already committed is skipped.

    ``aggregations`` is ``SUM_AGG``, ``LATEST_AGG``, or a mapping from column name to aggregate expression. Each
    expression must be safe to reapply to its own partial results.
    """

    def __init__(
        self,
        writer: Output,
        name: str,
        schema: str,
        keys: Sequence[str],
        aggregations: str | Mapping[str, str] = SUM_AGG,
    ) -> None:
        self._spark = writer.spark
        self._folder = writer.claim(name)
        self._keys = keys
        self._schema = f"{schema}, _increment bigint"
        self._columns = StructType.fromDDL(schema).names
        if isinstance(aggregations, str):
            aggregations = {
                column: aggregations.format(column)
                for column in self._columns
                if column not in keys
            }
        self._combine = {**aggregations, "_increment": "max(_increment)"}
        manifest_paths = files.glob_paths(
            self._spark, f"{self._folder}/manifests/[0-9]*.json"
        )
        empty_manifest = {"increment": -1, "folders": []}
        self._manifest = (
            files.read_json(self._spark, manifest_paths[-1], "The table's manifest")
            if manifest_paths
            else empty_manifest
        )

    @property
    def is_empty(self) -> bool:
        return not self._manifest["folders"]

    def covers(self, increment: int) -> bool:
        """Return whether the increment has already been merged."""
        return increment <= self._manifest["increment"]

    def read(self) -> DataFrame:
        """Read the merged table. Files are sorted by key, so a filter on the first key column skips most of them."""
        return self._combined(self._manifest["folders"]).select(*self._columns)

    def merge(self, df: DataFrame, increment: int) -> None:
        """Upsert ``df`` into the table. Keys must be unique within ``df``."""
        if self.covers(increment):
            return
        new_delta = self._write(
            with_expressions(df, _increment=f"{increment}L"), f"changes-{increment}"
        )
        deltas = [
            delta for delta in (*self._manifest["folders"], new_delta) if delta["rows"]
        ]
        for index, delta in enumerate(deltas):
            if delta["rows"] <= sum(newer["rows"] for newer in deltas[index + 1 :]):
                deltas[index:] = [
                    self._write(self._combined(deltas[index:]), f"folded-{increment}")
                ]
                break
        manifest = {"increment": increment, "folders": deltas}
        files.write_json(
            self._spark, f"{self._folder}/manifests/{increment:012d}.json", manifest
        )
        self._manifest = manifest

    def _write(self, df: DataFrame, name: str) -> dict:
        """Write a delta and return its manifest entry.

        Partitions are sorted and written without a shuffle, so the file count scales with the data.
        """
        path = f"{self._folder}/{name}"
        df.select(*self._columns, "_increment").sortWithinPartitions(
            *self._keys
        ).write.parquet(path, "overwrite")
        # Count by reading back: an Observation would make the session unserializable, along with every MLlib model
        # that has a summary.
        return {
            "name": name,
            "rows": self._spark.read.schema(self._schema).parquet(path).count(),
        }

    def _combined(self, deltas: Sequence[dict]) -> DataFrame:
        if not deltas:
            return create_local_df(self._spark, [], self._schema)
        df = self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/{delta['name']}" for delta in deltas)
        )
        return (
            df.groupBy(*self._keys).agg(*aliased_columns(**self._combine))
            if len(deltas) > 1
            else df
        )
