"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.sql import is_in
from stayline.models.linear import LinearEnsemble
from stayline.models.reasons import Explainer
from stayline.operators.cleaning import clean_customers, parse_total_and_label
from stayline.operators.metrics import filter_valid_scores
from stayline.runtime import spread
from stayline.schema import CUSTOMER_TYPES, SNAPSHOT_TYPES, TABLE_SCHEMAS, YES_NO
from stayline.sources.tables import (
    is_parquet,
    read_path,
    read_table,
    require_columns,
    table_path,
)


def read_snapshot(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the raw labelled snapshot, or the raw or already cleaned table at ``path`` if given."""
    snapshot = require_columns(
        read_table(spark, data_dir, "subscribers", path), SNAPSHOT_TYPES, "The snapshot"
    )
    # CSV files carry no column types, so use the label values to distinguish a cleaned table from a raw one.
    if (
        path
        and not is_parquet(path)
        and snapshot.filter(is_in("churn", YES_NO)).isEmpty()
    ):
        return read_path(spark, path, CUSTOMER_TYPES)
    return snapshot


def customers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Read the snapshot and return the cleaned customers."""
    return clean_customers(read_snapshot(spark, data_dir, path))


def records(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Read all uploaded records, valid or not, with total charges and the label parsed as numbers."""
    return parse_total_and_label(read_uploads(spark, data_dir, path))


def read_uploads(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the raw uploaded records. In a file at ``path``, total charges and the label may be unparsed strings."""
    raw_schema = {**TABLE_SCHEMAS["batch_records"], **SNAPSHOT_TYPES}
    return read_path(
        spark,
        path or table_path(data_dir, "batch_records"),
        raw_schema,
        "Input for 'batch_records'",
    )


def read_records_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded records, partitioned so that scoring uses every core."""
    return spread(records(spark, data_dir), "record_id")


def load_scored_records(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score all uploaded records, adding the rounded churn probability and risk tier."""
    return LinearEnsemble.deployed(spark, data_dir, model_dir).score(
        read_records_to_score(spark, data_dir)
    )


def load_explained_records(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score all uploaded records, adding the rounded churn probability, risk tier and reason codes."""
    return Explainer.deployed(spark, data_dir, model_dir).score(
        read_records_to_score(spark, data_dir)
    )


def holdout_scores(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Read the holdout rows that have both a label and a valid champion score. Duplicates are kept."""
    return filter_valid_scores(
        read_table(spark, data_dir, "holdout_scores", path), "prob"
    )


def read_threshold_scores(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    score_column: str = "prob_isotonic",
) -> DataFrame:
    """Read the out-of-fold scores used for threshold tuning, with ``score_column`` aliased as ``prob``."""
    scores = filter_valid_scores(
        read_table(spark, data_dir, "oof_scores", path), score_column
    )
    return scores.selectExpr("y_true", "monthly_charges", f"{score_column} AS prob")


def experiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored experiment rows that have both a label and a valid score."""
    return filter_valid_scores(read_table(spark, data_dir, "experiment_scores"), "prob")
