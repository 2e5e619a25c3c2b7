"""Poisson bootstrap: resampling with replacement without shuffling the replicates.

Each row gets an independent Poisson(1) weight in each replicate. A replicate therefore matches the table's size
on average, and each partition can be sampled independently (Hanley and MacGibbon, 2006).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData

from stayline.functions.draws import shuffle_key, poisson_count, bits_to_uniform
from stayline.functions.numbers import ceil_percent, safe_divide
from stayline.functions.risk import customer_value
from stayline.functions.sql import with_expressions, explode_rows, lit, aliased_columns
from stayline.operators.metrics import score_counts, score_curve
from stayline.runtime import run_concurrently, materialize, compute_task_count
from stayline.settings import ECONOMICS, SEED, Economics

REPLICATES = 1_000

# Bounds on the number of distinct scores per block. Block sizes depend only on the data, so sampling is
# reproducible on any cluster.
MIN_BLOCK_POINTS = 2_048
MAX_BLOCK_POINTS = 262_144
_TARGET_BLOCK_COUNT = 16

# Bounds on the number of random draws per task.
_MIN_TASK_DRAWS = 1_000_000
_MAX_TASK_DRAWS = 2_000_000_000


def resample(
    df: DataFrame, key: str, replicates: int = REPLICATES, seed: int = SEED
) -> DataFrame:
    """Return each row once per ``replicate``, with the number of times it was sampled in ``draws``.

    ``key`` must be unique. Aggregate the result by replicate so that the exploded rows are never shuffled.
    """
    keyed_df = materialize(
        with_expressions(df, _key=shuffle_key(key, seed, "bootstrap"))
    )
    num_tasks = compute_task_count(
        df.sparkSession, keyed_df.count() * replicates, _MIN_TASK_DRAWS, _MAX_TASK_DRAWS
    )
    exploded_df = with_expressions(
        keyed_df.repartition(num_tasks, "_key"),
        replicate=f"explode(sequence(1, {replicates}))",
    )
    weighted_df = with_expressions(
        with_expressions(
            exploded_df, _chance=bits_to_uniform("xxhash64(_key, replicate)")
        ),
        draws=poisson_count("_chance"),
    )
    return weighted_df.drop("_key", "_chance")


def confidence_intervals(
    scores: DataFrame,
    threshold: float,
    economics: Economics = ECONOMICS,
    replicates: int = REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return 95% percentile intervals for the release metrics as ``metric, ci_lower, ci_upper``.

    A sum of n Poisson(1) counts is Poisson(n), so rows that are equivalent for a metric are sampled together:
    rows with equal score for the ranking metrics, and rows with equal gain for profit. Each group of ties
    therefore needs only one draw. Replicates with a single class are skipped.
    """
    resampler = _Resampler(replicates, seed, threshold)
    metrics_df, profit_df = run_concurrently(
        scores.sparkSession,
        [
            lambda: _resampled_metrics(scores, resampler),
            lambda: _resampled_profit(scores, resampler, economics),
        ],
    )
    bounds = aliased_columns(
        ci_lower="percentile(value, 0.025)", ci_upper="percentile(value, 0.975)"
    )
    return metrics_df.union(profit_df).groupBy("metric").agg(*bounds)


@dataclass(frozen=True)
class _Resampler:
    """Samples bootstrap replicates for one block of score counts, using RNGs seeded by the block ID."""

    replicates: int
    seed: int
    threshold: float

    TOTALS = "block int, replicate int, pos bigint, neg bigint, score_sum double"
    SUMS = (
        "pos",
        "neg",
        "concordant",
        "precision",
        "squared_error",
        "top_10",
        "top_20",
        "caught",
        "contacted",
    )

    def totals(self, block: pd.DataFrame) -> pd.DataFrame:
        """Return the block's sampled positive count, negative count and score sum for each replicate."""
        block_id, scores, counts = _unpack_block(block)
        rng = np.random.default_rng([abs(self.seed), block_id, 1])
        totals = []
        for replicate in range(self.replicates):
            pos, neg = rng.poisson(counts)
            totals.append(
                (block_id, replicate, pos.sum(), neg.sum(), scores @ (pos + neg))
            )
        return pd.DataFrame(totals)

    def sums(self, block: pd.DataFrame, offsets: pd.DataFrame) -> pd.DataFrame:
        """Compute partial metric sums per replicate, given the sample counts of this block and higher-scoring blocks."""
        block_id, scores, counts = _unpack_block(block)
        rng = np.random.default_rng([abs(self.seed), block_id, 2])
        partial_sums = []
        sampling_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        contacted = 1.0 * (scores >= self.threshold)
        pos_squared_error = (1 - scores) ** 2
        neg_squared_error = scores**2
        for offset in offsets.sort_values("replicate").itertuples():
            pos, neg = rng.multinomial([offset.pos, offset.neg], sampling_probs).astype(
                float
            )
            sampled = pos + neg
            cum_pos = offset.pos_above + pos.cumsum()
            cum_sampled = offset.drawn_above + sampled.cumsum()
            churn_rate = pos / np.maximum(sampled, 1)
            partial_sums.append(
                (
                    offset.replicate,
                    pos.sum(),
                    neg.sum(),
                    neg @ (cum_pos - pos / 2),
                    pos @ (cum_pos / np.maximum(cum_sampled, 1)),
                    pos @ pos_squared_error + neg @ neg_squared_error,
                    churn_rate
                    @ np.clip(offset.places_10 - cum_sampled + sampled, 0, sampled),
                    churn_rate
                    @ np.clip(offset.places_20 - cum_sampled + sampled, 0, sampled),
                    pos @ contacted,
                    sampled @ contacted,
                )
            )
        return pd.DataFrame(partial_sums)


def _unpack_block(block: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the block ID, its scores in descending order, and the positive and negative counts per score."""
    sorted_block = block.sort_values("score", ascending=False)
    return (
        int(block["block"].iloc[0]),
        sorted_block["score"].to_numpy(),
        sorted_block[["pos", "neg"]].to_numpy(float).T.copy(),
    )


def _resampled_metrics(scores: DataFrame, resampler: _Resampler) -> DataFrame:
    """Bootstrap the metrics in two passes: sample each score block's size to get rank offsets, then sample its rows."""
    curve_df = materialize(
        score_curve(scores).select("score", "pos", "neg", "cum_point")
    )
    num_points = curve_df.count()
    block_size = _block_size(num_points)
    blocks_df = with_expressions(
        curve_df, block=f"int((cum_point - 1) div {block_size})"
    )
    block_counts_df = blocks_df.groupBy("block").agg(
        *aliased_columns(score="max(score)", pos="sum(pos)", neg="sum(neg)")
    )

    cumulative_window = "OVER (PARTITION BY replicate ORDER BY block)"
    sample_size_expr = "sum(pos + neg) OVER (PARTITION BY replicate)"
    offsets_df = with_expressions(
        _group_by_block(block_counts_df, num_points).applyInPandas(
            lambda block: resampler.totals(block), resampler.TOTALS
        ),
        pos_above=f"sum(pos) {cumulative_window} - pos",
        drawn_above=f"sum(pos + neg) {cumulative_window} - pos - neg",
        places_10=ceil_percent(sample_size_expr, 10),
        places_20=ceil_percent(sample_size_expr, 20),
    )
    schema = ", ".join(
        ["replicate int", *(f"{name} double" for name in resampler.SUMS)]
    )
    cogrouped = _group_by_block(blocks_df, num_points).cogroup(
        _group_by_block(offsets_df, num_points)
    )
    partial_sums_df = cogrouped.applyInPandas(
        lambda block, offsets: resampler.sums(block, offsets), schema
    )
    sums = partial_sums_df.groupBy("replicate").agg(
        *aliased_columns(**{name: f"sum({name})" for name in resampler.SUMS})
    )
    metric_exprs = {
        "roc_auc": "concordant / (pos * neg)",
        "pr_auc": "precision / pos",
        "brier": "squared_error / (pos + neg)",
        "lift_at_10": f"top_10 / {ceil_percent('bigint(pos + neg)', 10)} / (pos / (pos + neg))",
        "recall_at_20": "top_20 / pos",
        "precision_at_tau": safe_divide("caught", "contacted"),
        "recall_at_tau": "caught / pos",
        "f1_at_tau": "2 * caught / (contacted + pos)",
    }
    return _two_class_metrics(sums, metric_exprs)


def _resampled_profit(
    scores: DataFrame, resampler: _Resampler, economics: Economics
) -> DataFrame:
    retained_value_expr = f"if(y_true = 1, {lit(economics.success_rate)} * {customer_value(economics)}, 0)"
    gain_expr = f"if(prob >= {lit(resampler.threshold)}, {retained_value_expr} - {lit(economics.offer_cost)}, 0D)"
    counts_df = materialize(score_counts(scores, score=gain_expr))
    num_points = counts_df.count()
    blocks = _group_by_block(
        with_expressions(
            counts_df, block=f"pmod(hash(score), {_block_count(num_points)})"
        ),
        num_points,
    )
    totals = blocks.applyInPandas(
        lambda block: resampler.totals(block), resampler.TOTALS
    )
    sums = totals.groupBy("replicate").agg(
        *aliased_columns(pos="sum(pos)", neg="sum(neg)", gain="sum(score_sum)")
    )
    return _two_class_metrics(sums, {"profit_per_1k": "1000 * gain / (pos + neg)"})


def _block_size(num_points: int) -> int:
    return min(
        max(math.ceil(num_points / _TARGET_BLOCK_COUNT), MIN_BLOCK_POINTS),
        MAX_BLOCK_POINTS,
    )


def _block_count(num_points: int) -> int:
    return max(1, math.ceil(num_points / _block_size(num_points)))


def _group_by_block(df: DataFrame, num_points: int) -> GroupedData:
    """Group with one partition per block. Blocks are small but compute-heavy, so they must not be coalesced by size."""
    return df.repartitionById(_block_count(num_points), "block").groupBy("block")


def _two_class_metrics(sums: DataFrame, metric_exprs: dict[str, str]) -> DataFrame:
    metric_rows = explode_rows(
        {"metric": lit(name), "value": sql} for name, sql in metric_exprs.items()
    )
    return sums.where("pos > 0 AND neg > 0").select(metric_rows)
