"""Training data preparation jobs: feature engineering, encoding, class weights, splits and oversampling."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.features import (
    ALL_FEATURES,
    NON_PROTECTED_FEATURES,
    DERIVED_FEATURES,
    with_features,
)
from stayline.functions.risk import HAS_CUSTOMER_ID
from stayline.functions.sql import with_expressions, lit, aliased_columns
from stayline.operators import cleaning, neighbours, quality, sampling
from stayline.operators.preprocessing import Encoding, feature_statistics
from stayline.plans import inputs
from stayline.runtime import run_concurrently, materialize
from stayline.settings import FOLDS, SEED, SPLIT_SHARES
from stayline.sources.sinks import Output


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    enabled: bool = True,
) -> DataFrame:
    """Derive the eight retention features for each uploaded record, or return the records unchanged if disabled."""
    features_df = with_features(
        inputs.records(spark, data_dir, input_path), enabled=enabled
    )
    if not enabled:
        return features_df
    return features_df.select(
        *(
            name
            for name in ("record_id", *DERIVED_FEATURES)
            if name in features_df.columns
        )
    )


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's imputation value, scale or cardinality from uploaded records, including incomplete ones."""
    return feature_statistics(
        with_features(inputs.records(spark, data_dir)), ALL_FEATURES
    )


def encode_feature_matrix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Impute, standardise and one-hot encode the uploaded records using statistics from the training data.

    The feature name for each array index is stored in ``feature_positions.json`` and the ``features`` column metadata.
    """
    _, encoder = _load_customers_and_encoder(spark, data_dir)
    Output.for_job(spark, output_dir, "encode_feature_matrix").json(
        "feature_positions", encoder.positions
    )
    encoded = encoder.encode(
        with_features(inputs.read_records_to_score(spark, data_dir))
    )
    matrix = encoded.select("record_id", "features", "n_filled", "n_unseen")
    return matrix.withMetadata("features", {"positions": encoder.positions})


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training customers so that churners and non-churners have equal total weight."""
    return sampling.with_class_weights(
        materialize(inputs.customers(spark, data_dir).select("customer_id", "churn"))
    )


def prepare_training_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str | None = None,
    output_dir: str | None = None,
    shares: Sequence[float] = SPLIT_SHARES,
    seed: int = SEED,
) -> DataFrame:
    """Clean the snapshot and write stratified train, validation and test sets as both Parquet and CSV.

    Rejected rows are written to ``quarantine``. Returns each customer's split, read back from the written files.
    """
    output = Output.for_job(spark, output_dir, "prepare_training_splits")
    splits = write_splits(
        inputs.read_snapshot(spark, data_dir, input_path), output, shares, seed
    )
    assignments = [
        with_expressions(split.select("customer_id", "churn"), split_name=lit(name))
        for name, split in splits.items()
    ]
    return reduce(DataFrame.union, assignments)


def write_splits(
    snapshot: DataFrame, output: Output, shares: Sequence[float], seed: int
) -> dict[str, DataFrame]:
    """Clean, split and write the snapshot, and return each split as a DataFrame backed by the written files."""
    sampling.validate_split_shares(shares)
    customers, quarantined = cleaning.clean_and_quarantine(snapshot)
    assigned = sampling.stratified_split(customers, shares, seed)
    quality.require_no_missing_values(assigned, "The cleaned snapshot")
    splits = {
        name: assigned.filter(f"split_name = '{name}'").drop("split_name")
        for name in sampling.SPLITS
    }
    written_tables = output.tables(**splits, quarantine=quarantined)
    del written_tables["quarantine"]
    export_tasks = [
        partial(output.csv, name, split) for name, split in written_tables.items()
    ]
    run_concurrently(
        output.spark, [partial(quality.require_disjoint, written_tables), *export_tasks]
    )
    return written_tables


def assign_stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign customers to cross-validation folds, stratified by churn label."""
    labels = inputs.customers(spark, data_dir).select("customer_id", "churn")
    return sampling.stratified_folds(labels, folds, seed).drop("part")


def stable_customer_split(
    spark: SparkSession,
    data_dir: str,
    *,
    shares: Sequence[float] = SPLIT_SHARES,
    seed: int = SEED,
) -> DataFrame:
    """Split uploaded customers by hash so that assignments stay stable as new customers are added."""
    records_with_id = inputs.records(spark, data_dir).filter(HAS_CUSTOMER_ID)
    return sampling.hash_split(
        records_with_id.groupBy("customer_id").agg(
            *aliased_columns(n_records="count(*)")
        ),
        shares,
        seed,
    )


def sample_customers(
    spark: SparkSession, data_dir: str, *, size: int = 500, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of customers for inspection and plots."""
    customers = inputs.customers(spark, data_dir).select(
        "customer_id", "tenure", "contract", "monthly_charges", "churn"
    )
    return sampling.uniform_sample(customers, size, seed)


def churner_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = neighbours.NEIGHBOURS
) -> DataFrame:
    """Find each churner's exact k-nearest neighbours among the other churners."""
    customers, encoder = _load_customers_and_encoder(spark, data_dir)
    return neighbours.nearest_neighbours(customers.filter("churn = 1"), encoder, k)


def oversample_churners(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Generate synthetic rows to balance the classes by interpolating between nearest neighbours (SMOTE)."""
    return neighbours.oversample(*_load_customers_and_encoder(spark, data_dir), seed)


def _load_customers_and_encoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Encoding]:
    customers = materialize(with_features(inputs.customers(spark, data_dir)))
    return customers, Encoding.fit(customers, NON_PROTECTED_FEATURES)


JOBS = (
    engineer_features,
    fit_preprocessing,
    encode_feature_matrix,
    class_balance_weights,
    prepare_training_splits,
    assign_stratified_folds,
    stable_customer_split,
    sample_customers,
    churner_neighbours,
    oversample_churners,
)
