"""Deterministic splits, folds and samples. Results depend on ids and the seed, never on row order or file layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayline.functions.draws import shuffle_key, uniform
from stayline.functions.sql import with_expressions, lit, aliased_columns
from stayline.operators.ordering import rank
from stayline.settings import FOLDS, SEED, SPLIT_SHARES

SPLITS = ("train", "val", "test")


def validate_split_shares(shares: Sequence[float]) -> None:
    """Raise unless there is one non-negative share per split and the shares sum to 1."""
    if (
        len(shares) != len(SPLITS)
        or min(shares) < 0
        or not abs(sum(shares) - 1) <= 1e-6
    ):
        raise ValueError(
            f"The shares of {', '.join(SPLITS)} must be at least 0 and add up to 1, got {tuple(shares)}"
        )


def stratified_split(
    customers: DataFrame,
    shares: Sequence[float] = SPLIT_SHARES,
    seed: int = SEED,
    strata: Sequence[str] = ("churn",),
) -> DataFrame:
    """Add ``split_name``, matching ``shares`` to within one row per stratum. Unstratified if ``strata`` is empty."""
    split_name = _split_name_expr("(_place - 0.5D) / _stratum_rows", shares)
    ranked = _rank_randomly_within_strata(customers, strata, seed, "split")
    return with_expressions(ranked, split_name=split_name).select(
        *customers.columns, "split_name"
    )


def hash_split(
    df: DataFrame, shares: Sequence[float] = SPLIT_SHARES, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` by hashing the id. Shares are approximate, but assignments stay stable as data is added."""
    return with_expressions(
        df,
        split_name=_split_name_expr(
            uniform("customer_id", seed, "stable split"), shares
        ),
    )


def stratified_folds(
    customers: DataFrame, folds: int = FOLDS, seed: int = SEED, parts: int = FOLDS
) -> DataFrame:
    """Add ``fold`` and, for nested cross-validation, the inner fold ``part``. Both are 1-based, stratified by churn."""
    if min(folds, parts) < 2:
        raise ValueError("Cross-validation needs at least two folds")
    fold_assignments = with_expressions(
        _rank_randomly_within_strata(customers, ["churn"], seed, "folds"),
        fold=f"int((_place - 1) % {folds}) + 1",
        part=f"int((_place - 1) div {folds} % {parts}) + 1",
    )
    return fold_assignments.select(*customers.columns, "fold", "part")


def uniform_sample(customers: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` customers without replacement, or all if fewer exist. Each task keeps only its top ``size``."""
    keyed = with_expressions(customers, _key=shuffle_key("customer_id", seed, "sample"))
    return keyed.orderBy("_key", "customer_id").limit(size).drop("_key")


def count_classes(customers: DataFrame) -> tuple[int, int]:
    """Return the non-churner and churner counts."""
    return tuple(
        customers.agg(
            *aliased_columns(
                stayers="count_if(churn = 0)", churners="count_if(churn = 1)"
            )
        ).first()
    )


def balanced_weights(class_counts: Sequence[int]) -> list[float]:
    """Return class weights that give each non-empty class equal total weight, with a mean row weight of 1."""
    n_classes = sum(count > 0 for count in class_counts)
    return [
        sum(class_counts) / (n_classes * count) if count else 0.0
        for count in class_counts
    ]


def with_class_weights(customers: DataFrame) -> DataFrame:
    """Add the balanced class ``weight``, and ``boost_weight``, which balances classes by upweighting only churners."""
    n_negative, n_positive = class_counts = count_classes(customers)
    boost_weights = [1.0, n_negative / max(n_positive, 1)]
    return with_expressions(
        customers,
        weight=f"{lit(balanced_weights(class_counts))}[churn]",
        boost_weight=f"{lit(boost_weights)}[churn]",
    )


def _rank_randomly_within_strata(
    customers: DataFrame, strata: Sequence[str], seed: int, salt: str
) -> DataFrame:
    keyed = with_expressions(customers, _key=shuffle_key("customer_id", seed, salt))
    return rank(keyed, strata, ["_key", "customer_id"], "_place", size="_stratum_rows")


def _split_name_expr(fraction: str, shares: Sequence[float]) -> str:
    validate_split_shares(shares)
    train, val, test = SPLITS
    train_cutoff = lit(float(shares[0]))
    val_cutoff = lit(float(shares[0] + shares[1]))
    return f"CASE WHEN {fraction} < {train_cutoff} THEN '{train}' WHEN {fraction} < {val_cutoff} THEN '{val}' ELSE '{test}' END"
