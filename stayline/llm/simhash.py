"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within Hamming distance ``r`` match on at least one of ``r + 1`` bit blocks. Each distinct fingerprint is
therefore assigned to one candidate group per block, and probes only the trees in the shards that hold its groups.
Groups skewed by many near-duplicates are split again in the same way on their remaining bits. Each task reduces its
matches to a spanning forest before emitting them, so a large cluster is never expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.arrays import members, split_words, iter_byte_ranges
from stayline.llm.bk_tree import BITS, BKTree, build_tree
from stayline.llm.components import connected_components, update_local_roots
from stayline.llm.corpus import (
    KEY_COLUMNS,
    nest_rows,
    select_keyed_text,
    map_text,
    row_key,
    shuffle_partitions,
    aggregate_for_join,
)
from stayline.runtime import materialize

HASH_SEED = 42
PROBE_BATCH_SIZE = 256
# Split a candidate group again if it fills more than this many trees.
MAX_GROUP_TREES = 4
# Stop splitting if it could assign a fingerprint to more than this many groups.
MAX_MEMBERSHIPS = 256


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 2048,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A fingerprint bit is 1 if it is set in the
    XXH64 of more than half of the text's shingles, counting duplicates. A text with fewer words than a shingle
    is a single shingle; a null text or one without words has fingerprint 0 and is linked like any other.

    Shard trees are broadcast if their total size is at most ``broadcast_bytes``, or else sort-merge joined by shard.

    Returns each row's ``doc_id``, ``fingerprint`` (as a signed long) and ``component_id``, the smallest id in
    the group (null if the group has only null ids). Rows are linked by text alone, not by sharing an id.
    """
    doc_fingerprints, groups = _group(
        docs, shingle_words, max_distance, tree_size, broadcast_bytes
    )
    return doc_fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 2048,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the row.
    """
    _, groups = _group(docs, shingle_words, max_distance, tree_size, broadcast_bytes)
    canonical_keys = groups.filter("leads").select(*KEY_COLUMNS)
    key_window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = (
        nest_rows(docs, *row_key())
        .withColumn("twin", F.row_number().over(key_window))
        .filter("twin = 1")
    )
    return deduplicated.join(
        canonical_keys.hint("merge"), KEY_COLUMNS, "left_semi"
    ).select("row.*")


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the unsigned SimHash of each text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, (word_counts - shingle_words + 1).clip(1), 0
    )
    rows, positions = members(shingle_counts)
    first_words = offsets[rows] + positions
    ends = words.offsets[np.minimum(first_words + shingle_words, offsets[rows + 1])] - 1
    shingles = iter_byte_ranges(words.data, words.offsets[first_words], ends)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(rows)
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    votes = [
        np.bincount(rows * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(votes) > shingle_counts[:, None], axis=1, bitorder="little"
        )
        .view("<u8")
        .ravel()
    )


def _group(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    tree_size: int,
    broadcast_bytes: int,
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and group the fingerprints into connected components.

    Returns two DataFrames: one with each row's fingerprint, and one with each distinct fingerprint's first row key,
    component id, and ``leads`` flag, which marks the canonical row of the component.
    """
    if shingle_words < 1 or tree_size < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"Sizes must be positive, and the distance between 0 and {BITS - 1}"
        )

    def hash_batch(texts: pa.Array) -> dict:
        return {"fingerprint": fingerprints(texts, shingle_words).view(np.int64)}

    doc_fingerprints = materialize(
        select_keyed_text(docs).select(
            *KEY_COLUMNS, "doc_id", map_text(lambda: hash_batch, "fingerprint long")
        )
    )
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    roots = connected_components(
        _find_near_duplicate_edges(
            distinct.select("fingerprint"), radius, tree_size, broadcast_bytes
        )
    )
    with_roots = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_roots.join(
        aggregate_for_join(with_roots, ["root"], F.min("first").alias("leader")), "root"
    )
    return doc_fingerprints, groups.selectExpr(
        "fingerprint",
        "first._id",
        "first._variant",
        "leader.doc_id AS component_id",
        "first = leader AS leads",
    )


def _assign_candidate_groups(
    distinct: DataFrame, radius: int, max_group_size: int
) -> DataFrame:
    """Return a row per fingerprint and candidate ``group``. Any two fingerprints within the radius share a group."""
    num_blocks, masks, finalized = radius + 1, [0], []
    pending = distinct.withColumn("mask_no", F.lit(0))
    while True:
        masks = [
            extended for mask in masks for extended in _extend_mask(mask, num_blocks)
        ]
        mask_indices = F.sequence(
            F.col("mask_no") * num_blocks, F.col("mask_no") * num_blocks + radius
        )
        bits = F.col("fingerprint").bitwiseAND(
            F.lit(np.array(masks, np.uint64).view(np.int64))[F.col("mask_no")]
        )
        entries = pending.select(
            "fingerprint", F.explode(mask_indices).alias("mask_no")
        )
        entries = entries.withColumn("group", F.xxhash64("mask_no", bits))
        oversized_groups = materialize(
            entries.groupBy("group").count().filter(F.col("count") > max_group_size)
        )
        if len(masks) * num_blocks > MAX_MEMBERSHIPS or not oversized_groups.count():
            return reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(entries.join(oversized_groups, "group", "left_anti"))
        pending = materialize(entries.join(oversized_groups, "group", "left_semi"))


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the mask's unset bits into ``num_blocks`` blocks and return one extended mask per block."""
    unset_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]


def _find_near_duplicate_edges(
    distinct: DataFrame, radius: int, tree_size: int, broadcast_bytes: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within the radius."""
    memberships = _assign_candidate_groups(
        distinct, radius, MAX_GROUP_TREES * tree_size
    )
    num_shards = max(
        math.ceil(2 * memberships.count() / tree_size),
        4 * shuffle_partitions(distinct.sparkSession),
    )
    entries = memberships.select(
        "fingerprint", F.pmod("group", num_shards).alias("shard")
    )

    part_counts = aggregate_for_join(
        entries, ["shard"], F.ceil(F.count("*") / tree_size).alias("parts")
    )
    salted = entries.join(part_counts, "shard").withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), "parts")
    )
    trees = materialize(
        salted.groupBy("shard", "part").applyInArrow(
            _build_tree_table, "shard long, part long, tree binary"
        )
    )

    target_trees = trees.toDF("shard", "searched_part", "searched")
    total_bytes = trees.agg(F.sum(F.octet_length("tree"))).first()[0] or 0
    target_trees = (
        F.broadcast(target_trees)
        if total_bytes <= broadcast_bytes
        else target_trees.hint("merge")
    )
    tree_pairs = (
        trees.join(target_trees, "shard")
        .filter("part <= searched_part")
        .select("tree", "searched")
    )
    return tree_pairs.mapInArrow(
        partial(_search_trees, radius=radius), "a long, b long"
    )


def _build_tree_table(entries: pa.Table) -> pa.Table:
    tree = build_tree(np.unique(entries["fingerprint"].to_numpy()).view(np.uint64))
    return (
        entries.select(["shard", "part"])
        .slice(0, 1)
        .append_column("tree", pa.array([tree]))
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Probe one tree with the fingerprints of another and yield a spanning forest of the matches."""
    for batch in batches:
        for source, target in zip(batch["tree"], batch["searched"]):
            probes = BKTree.load(source.as_py()).fingerprints
            tree = BKTree.load(target.as_py())
            nodes, node_ids = np.unique(
                np.append(probes, tree.fingerprints).view(np.int64), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for start in range(0, len(probes), PROBE_BATCH_SIZE):
                probe_indices, matches = tree.within(
                    probes[start : start + PROBE_BATCH_SIZE], radius
                )
                roots = update_local_roots(
                    roots,
                    node_ids[start + probe_indices],
                    node_ids[len(probes) + matches],
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})
