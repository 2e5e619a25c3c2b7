"""Approximate inner-product search with a forest of hash prefixes (LSH Forest: Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to 64 random-hyperplane bits and stores the hashes in a sorted array, so vectors that share
a prefix form a contiguous range. A query descends to its longest matching prefix, and all trees then ascend
synchronously, one bit at a time, until their ranges contain enough candidates. Candidates are scored exactly.

Every vector is indexed, in shards of bounded size, and each block of queries is run against every shard. The number
of candidates needed depends on the data, so each search first measures recall against brute force on a query sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.arrays import members, chunk_slices
from stayline.runtime import materialize

HASH_BITS = 64
QUERY_BATCH_SIZE = 256
CANDIDATE_BATCH_SIZE = 1 << 20
# Approximate cap on vector elements per shard or block, so high-dimensional vectors get fewer rows in each.
MAX_PARTITION_ELEMENTS = 1 << 21

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """Search settings. The candidate budget grows until ``tuning_queries`` sampled queries reach ``target_recall``."""

    trees: int = 96
    target_recall: float = 0.95
    tuning_queries: int = 64
    shard_rows: int = 8192
    block_rows: int = 8192
    seed: int = 42


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Only ``vec_id`` and ``embedding`` are read from each table. Rows are ignored if the id is null, or the vector is
    null, empty, zero or contains a null or non-finite value. For duplicate ids, the lexicographically smallest vector
    is kept. Vectors are compared only with those of the same dimension. A query with at most ``k`` candidates returns
    them all, and an empty table gives no rows.

    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id), ``vec_id`` and ``score``, the inner product of
    the original vectors in double precision.
    """
    if (
        min(
            k,
            settings.trees,
            settings.tuning_queries,
            settings.shard_rows,
            settings.block_rows,
        )
        < 1
    ):
        raise ValueError("k and all sizes must be positive")
    queries = materialize(_clean_vectors(queries))
    vectors = materialize(_clean_vectors(vectors))
    num_blocks = _num_partitions(queries, settings.block_rows)
    num_shards = _num_partitions(vectors, settings.shard_rows)
    dim = F.size("embedding").alias("length")
    query_blocks = queries.select(
        "*",
        dim,
        _explode_partition_ids(num_shards).alias("shard"),
        _hash_partition_id(num_blocks).alias("block"),
    )
    index_shards = vectors.select(
        "*",
        dim,
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    matches = (
        query_blocks.groupBy("length", "shard", "block")
        .cogroup(index_shards.groupBy("length", "shard", "block"))
        .applyInArrow(
            lambda left, right: _search_shard(left, right, k, settings),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class HashForest:
    """LSH Forest index for one shard; ``ids`` must be ascending."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, num_trees: int, seed: int
    ) -> None:
        self.ids, self.vectors = ids, vectors
        shape = (num_trees, vectors.shape[1] + 1, HASH_BITS)
        self.planes = np.random.default_rng(seed).standard_normal(
            shape, dtype=np.float32
        )
        # An extra coordinate gives all vectors the same norm, so ranking by angle matches ranking by inner product.
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        hashes = self._hash(scaled, np.sqrt(squared_norms.max() - squared_norms))
        self.rows = np.argsort(hashes, axis=1)
        self.strings = np.take_along_axis(hashes, self.rows, axis=1)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int, budget: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row and score of each query's top ``k`` among at least ``budget`` tree entries."""
        results = []
        for batch_start in range(0, len(ids), QUERY_BATCH_SIZE):
            range_starts, sizes = self._ascend(
                queries[batch_start : batch_start + QUERY_BATCH_SIZE], budget
            )
            range_starts += np.arange(len(self.rows)) * len(self.ids)
            for chunk in chunk_slices(sizes.sum(axis=1), CANDIDATE_BATCH_SIZE):
                ranges, offsets = members(sizes[chunk].ravel())
                mask = np.zeros((chunk.stop - chunk.start, len(self.ids)), bool)
                mask[
                    ranges // len(self.rows),
                    self.rows.ravel()[range_starts[chunk].ravel()[ranges] + offsets],
                ] = True
                # Fall back to brute force for queries with too few distinct candidates.
                mask[mask.sum(axis=1) <= k] = True
                for query_idx, candidates in enumerate(mask, batch_start + chunk.start):
                    rows, scores = self.best(
                        ids[query_idx],
                        queries[query_idx],
                        np.flatnonzero(candidates),
                        k,
                    )
                    results.append((np.full(len(rows), query_idx), rows, scores))
        return tuple(map(np.concatenate, zip(*results)))

    def best(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``rows``, which must be ascending, and their exact scores."""
        rows = rows[self.ids[rows] != query_id]
        # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self.vectors[rows], query)
        if len(rows) > k:
            top_k_mask = ~(scores < np.partition(scores, -k)[-k])
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        order = np.argsort(-scores, kind="stable")[:k]
        return rows[order], scores[order]

    def tune(
        self, ids: np.ndarray, queries: np.ndarray, k: int, target_recall: float
    ) -> int:
        """Return the smallest budget tried at which these queries reach ``target_recall`` against brute force."""
        all_rows = np.arange(len(self.ids))
        ground_truth = np.zeros((len(ids), len(self.ids)), bool)
        for query_idx, (query_id, query) in enumerate(zip(ids, queries)):
            ground_truth[query_idx, self.best(query_id, query, all_rows, k)[0]] = True
        # Recall measured on few queries is noisy; a minimum budget protects the other queries in a small block.
        budget = 4 * len(self.rows) + 16 * k
        while budget < self.rows.size:
            query_indices, rows, _ = self.search(ids, queries, k, budget)
            if (
                ground_truth[query_indices, rows].sum()
                >= target_recall * ground_truth.sum()
            ):
                break
            budget += budget // 2
        return budget

    def _hash(self, vectors: np.ndarray, extra_coordinate: np.ndarray) -> np.ndarray:
        """Compute the hash of each vector in each tree."""
        augmented = np.column_stack([vectors, extra_coordinate]).astype(np.float32)
        hashes = [
            np.packbits(augmented @ planes > 0, axis=1).view(">u8").ravel()
            for planes in self.planes
        ]
        return np.array(hashes, dtype=np.uint64)

    def _descend(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix that each query shares with an entry of any tree."""
        min_xor = np.full(hashes.shape[1], 2**HASH_BITS - 1, np.uint64)
        for entries, query_hashes in zip(self.strings, hashes):
            positions = np.searchsorted(entries, query_hashes)
            for neighbour in (positions - 1, positions):
                min_xor = np.minimum(
                    min_xor, entries.take(neighbour, mode="clip") ^ query_hashes
                )
        return np.array(
            [HASH_BITS - difference.bit_length() for difference in min_xor.tolist()]
        )

    def _ascend(
        self, queries: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range start and size per query and tree, at the deepest level that fills the budget."""
        hashes = self._hash(
            queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros(len(queries))
        )
        suffix_masks = np.array(
            [2 ** (HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
        )
        depths = self._descend(hashes)
        active = np.arange(len(queries))
        range_starts, sizes = np.zeros((2, len(queries), len(hashes)), np.int64)
        while len(active):
            masks, probes = suffix_masks[depths[active]], hashes[:, active]
            starts = np.array(
                [
                    tree.searchsorted(lower)
                    for tree, lower in zip(self.strings, probes & ~masks)
                ]
            )
            ends = np.array(
                [
                    tree.searchsorted(upper, "right")
                    for tree, upper in zip(self.strings, probes | masks)
                ]
            )
            range_starts[active], sizes[active] = starts.T, (ends - starts).T
            active = active[(sizes[active].sum(axis=1) < budget) & (depths[active] > 0)]
            depths[active] -= 1
        return range_starts, sizes


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = typed.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _num_partitions(vectors: DataFrame, rows_per_partition: int) -> int:
    num_rows, num_elements = vectors.agg(
        F.count("*"), F.sum(F.size("embedding"))
    ).first()
    return max(
        1,
        math.ceil(num_rows / rows_per_partition),
        math.ceil((num_elements or 0) / MAX_PARTITION_ELEMENTS),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    return table["vec_id"].to_numpy(), table[
        "embedding"
    ].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, settings: ForestSettings
) -> pa.Table:
    """Search one shard for one block of queries."""
    if not len(block) or not len(shard):
        return _MATCH_SCHEMA.empty_table()
    forest = HashForest(*_to_ids_and_matrix(shard), settings.trees, settings.seed)
    ids, queries = _to_ids_and_matrix(block)
    sample = slice(None, None, math.ceil(len(ids) / settings.tuning_queries))
    budget = forest.tune(ids[sample], queries[sample], k, settings.target_recall)
    query_indices, rows, scores = forest.search(ids, queries, k, budget)
    return pa.table(
        [ids[query_indices], forest.ids[rows], scores], schema=_MATCH_SCHEMA
    )
