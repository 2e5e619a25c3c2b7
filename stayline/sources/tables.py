"""Read input tables from Parquet, or from CSV with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from stayline.runtime import create_local_df, configure_codegen_limit
from stayline.schema import ATTRIBUTE_TYPES, TABLE_SCHEMAS, UNKNOWN_ID, to_ddl
from stayline.sources import files

# Standard CSV: header row, quotes escaped by doubling, whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether a file or directory path has a ``.parquet`` extension."""
    return path.rstrip("/").lower().endswith(".parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir``, or from the Parquet or CSV data at ``path`` if given."""
    return read_path(
        spark,
        path or table_path(data_dir, name),
        TABLE_SCHEMAS[name],
        f"Input for '{name}'",
    )


def read_path(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    description: str = "Input",
) -> DataFrame:
    """Read ``path`` as Parquet if it has a ``.parquet`` extension, otherwise as CSV.

    Columns are matched to ``column_types`` ignoring case and underscores, so 'MonthlyCharges' is read as
    'monthly_charges'. CSV types are never inferred: undeclared columns remain strings, and values that cannot
    be parsed as their declared type become null.
    """
    files.require_path(spark, path, description)
    configure_codegen_limit(spark)
    canonical_names = {_normalize_column_name(name): name for name in column_types}
    if is_parquet(path):
        df = spark.read.parquet(path)
    else:
        header = spark.read.options(**CSV_OPTIONS).csv(path).columns or list(
            column_types
        )
        schema = to_ddl(
            {
                name: column_types.get(
                    canonical_names.get(_normalize_column_name(name)), "string"
                )
                for name in header
            }
        )
        df = (
            spark.read.options(**CSV_OPTIONS, enforceSchema=False)
            .schema(schema)
            .csv(path)
        )
    columns = [
        canonical_names.get(_normalize_column_name(name), name) for name in df.columns
    ]
    return (
        df
        if columns == df.columns or len(set(columns)) < len(columns)
        else df.toDF(*columns)
    )


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Return ``df`` if it has all required columns, otherwise raise ``ValueError`` listing the missing ones."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")
    return df


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from in-memory customer records, with a 1-based ``record_id``. The input may be empty."""
    rows = (
        (
            record_id,
            record.get("customer_id") or UNKNOWN_ID,
            *(record.get(name) for name in ATTRIBUTE_TYPES),
        )
        for record_id, record in enumerate(records, start=1)
    )
    return create_local_df(
        spark,
        rows,
        to_ddl({"record_id": "bigint", "customer_id": "string", **ATTRIBUTE_TYPES}),
    )


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()
