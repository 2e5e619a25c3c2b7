"""Duplicate detection for fixed-width windows across a corpus.

A ``WindowStrategy`` splits documents into *pieces*: runs of consecutive windows that share an anchor, a partition key
derived only from the window's content. Identical windows therefore land in the same bucket, where the strategy sorts
them. Pieces are shuffled in compressed blocks rather than as individual windows.

Buckets skewed by a hot passage are salted into slices of bounded size. Each slice is sorted like a regular bucket and
emits only its unresolved windows, as 128-bit digests, for cross-slice comparison. A hot window therefore contributes
one row per slice to that step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.llm.arrays import (
    StringBuffer,
    byte_lengths,
    changes,
    lengths_to_offsets,
    chunk_slices,
    find_runs,
    scramble,
    iter_byte_ranges,
)
from stayline.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    shuffle_partitions,
    aggregate_for_join,
)

# A piece averages about width / 2 windows, so each symbol is replicated in about three pieces.
OVERLAP = 3
# Maximum windows per piece. Needed because the anchor never changes in periodic text.
MAX_PIECE_WINDOWS = 1 << 14
# Caps the broadcast list of skewed buckets. Any bucket past the cap holds less than a millionth of the data.
MAX_SLICED_BUCKETS = 1_000_000

_LABEL_DTYPE = np.dtype(
    [("id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("size", "<i4")]
)
_BLOCK_SCHEMA = "bucket long, serial long, pieces long, size long, payload binary"
_MATCH_SCHEMA = f"{KEY_SCHEMA}, start long, end long, digest binary"


class Pieces(NamedTuple):
    """Runs of windows, each with its source row index, start position in that row, anchor and bytes."""

    rows: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    strings: StringBuffer


class SortedWindows(NamedTuple):
    """All windows from a set of pieces, sorted so that identical windows are adjacent.

    Stores each window's piece index, its position in the piece, whether it differs from the previous window, and its
    byte range.
    """

    pieces: np.ndarray
    places: np.ndarray
    is_new: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray


class WindowStrategy(Protocol):
    """Interface for splitting documents into pieces and sorting their windows."""

    width: int
    chunk_bytes: int
    bucket_bytes: int

    def cut(self, docs: pa.RecordBatch) -> Pieces: ...

    def sort(self, pieces: StringBuffer) -> SortedWindows: ...


def group_windows_into_pieces(
    rows: np.ndarray, positions: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group windows, given in text order, into pieces. Return each piece's first window index and window count."""
    return find_runs(
        rows,
        anchors,
        positions - np.arange(len(positions)),
        positions // MAX_PIECE_WINDOWS,
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, used to choose the number of buckets."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def find_repeated_spans(
    docs: DataFrame, method: WindowStrategy, total_bytes: int, *, keep_first: bool
) -> DataFrame:
    """Return the ``spans`` covered by duplicate windows for each row key, sorted by start. Spans may overlap.

    With ``keep_first``, a window is a duplicate if it also occurs in a row with a smaller id. Otherwise, it is a
    duplicate if it occurs at any other position in the corpus.
    """
    num_buckets = max(
        math.ceil(OVERLAP * total_bytes / method.bucket_bytes),
        4 * shuffle_partitions(docs.sparkSession),
    )
    to_blocks = partial(_split_into_blocks, method=method, buckets=num_buckets)
    skewed_buckets_df = (
        docs.mapInArrow(to_blocks, _BLOCK_SCHEMA)
        .groupBy("bucket")
        .agg(F.ceil(F.sum("size") / method.bucket_bytes).alias("slices"))
        .filter("slices > 2")
        .orderBy(F.desc("slices"), "bucket")
        .limit(min(num_buckets, MAX_SLICED_BUCKETS))
    )
    # Sort within partitions so that a retried task produces the same blocks and assigns them to the same slices.
    candidates_df = (
        docs.sortWithinPartitions(*KEY_COLUMNS)
        .mapInArrow(to_blocks, _BLOCK_SCHEMA)
        .join(F.broadcast(skewed_buckets_df), "bucket", "left")
        .withColumn("slice", F.pmod(F.xxhash64("serial"), "slices"))
        .groupBy("bucket", "slice")
        .applyInArrow(
            lambda table: _find_bucket_duplicates(table, method, keep_first),
            _MATCH_SCHEMA,
        )
    )
    # Spans already confirmed as duplicates have a null digest and always pass the filter.
    digest_window = Window.partitionBy(
        "digest", F.when(F.isnull("digest"), F.col("_variant"))
    )
    is_duplicate = (
        F.min("_id").over(digest_window) < F.col("_id")
        if keep_first
        else F.count("*").over(digest_window) > 1
    )
    duplicates_df = candidates_df.withColumn("elsewhere", is_duplicate).filter(
        "digest IS NULL OR elsewhere"
    )
    return aggregate_for_join(
        duplicates_df,
        KEY_COLUMNS,
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )


def merge_spans(spans: Iterable[dict] | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged: list[tuple[int, int]] = []
    for span in spans or ():
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def without(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove the given byte ranges from ``text``. The ranges must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def spans_to_arrow(spans: list[list[tuple[int, int]]]) -> pa.Array:
    return pa.array(
        spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], method: WindowStrategy, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split documents into blocks, each with a unique serial number."""
    serial = TaskContext.get().partitionId() << 32
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["text"]), method.chunk_bytes):
            rows, starts, anchors, strings = method.cut(batch[chunk])
            keys = [batch[name][chunk].to_numpy()[rows] for name in KEY_COLUMNS]
            labels = np.rec.fromarrays(
                [*keys, starts, np.diff(strings.offsets)], dtype=_LABEL_DTYPE
            ).view(np.ndarray)
            blocks = _serialize_blocks(
                labels,
                strings,
                (scramble(anchors) % buckets).astype(np.int64),
                method.bucket_bytes,
                serial,
            )
            serial += len(blocks)
            yield blocks


def _serialize_blocks(
    labels: np.ndarray,
    strings: StringBuffer,
    buckets: np.ndarray,
    bucket_bytes: int,
    first_serial: int,
) -> pa.RecordBatch:
    """Serialize pieces into compressed blocks, each holding at most about a quarter of ``bucket_bytes``.

    A block's payload contains the labels of pieces from a single bucket, followed by their bytes.
    """
    order = np.argsort(buckets, kind="stable")
    labels, buckets, (data, offsets) = (
        labels[order],
        buckets[order],
        strings.take(order),
    )
    block_starts, counts = find_runs(buckets, 4 * offsets[:-1] // bucket_bytes)
    codec = pa.Codec("zstd", 1)
    payloads = [
        codec.compress(
            labels[start:end].tobytes() + data[offsets[start] : offsets[end]].tobytes(),
            asbytes=True,
        )
        for start, end in zip(block_starts, block_starts + counts)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[block_starts],
            "serial": first_serial + np.arange(len(block_starts)),
            "pieces": counts,
            "size": offsets[block_starts + counts] - offsets[block_starts],
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_blocks(blocks: list[dict]) -> tuple[np.ndarray, StringBuffer]:
    codec, headers, bodies = pa.Codec("zstd"), [], []
    for block in blocks:
        header_size = block["pieces"] * _LABEL_DTYPE.itemsize
        decompressed = codec.decompress(
            block["payload"], header_size + block["size"], asbytes=True
        )
        headers.append(decompressed[:header_size])
        bodies.append(decompressed[header_size:])
    labels = np.frombuffer(b"".join(headers), _LABEL_DTYPE)
    return labels, StringBuffer(
        np.frombuffer(b"".join(bodies), np.uint8), lengths_to_offsets(labels["size"])
    )


def _find_bucket_duplicates(
    blocks: pa.Table, method: WindowStrategy, keep_first: bool
) -> pa.Table:
    """Return the duplicate spans in one bucket or slice. For a slice, also return digests for cross-slice matching."""
    labels, strings = _deserialize_blocks(blocks.to_pylist())
    windows = method.sort(strings)
    group_starts = np.flatnonzero(windows.is_new)
    group_sizes = np.diff(group_starts, append=len(windows.pieces))
    if keep_first:
        ids = labels["id"][windows.pieces]
        is_duplicate = ids > np.repeat(
            np.minimum.reduceat(ids, group_starts), group_sizes
        )
    else:
        is_duplicate = np.repeat(group_sizes > 1, group_sizes)

    def build_match_table(
        window_idx: np.ndarray, counts: np.ndarray | int, digests: pa.Array
    ) -> pa.Table:
        source_labels = labels[windows.pieces[window_idx]]
        starts = source_labels["start"] + windows.places[window_idx].astype(np.int64)
        columns = [
            source_labels["id"],
            source_labels["variant"],
            starts,
            starts + counts + method.width - 1,
            digests,
        ]
        return pa.table(columns, names=[*KEY_COLUMNS, "start", "end", "digest"])

    duplicate_idx = np.flatnonzero(is_duplicate)
    duplicate_idx = duplicate_idx[np.argsort(windows.byte_starts[duplicate_idx])]
    run_starts, counts = find_runs(
        windows.pieces[duplicate_idx],
        windows.places[duplicate_idx] - np.arange(len(duplicate_idx)),
    )
    confirmed_spans = build_match_table(
        duplicate_idx[run_starts], counts, pa.nulls(len(run_starts), pa.binary())
    )
    if not blocks["slice"][0].is_valid:
        return confirmed_spans

    candidate_idx = np.flatnonzero(~is_duplicate if keep_first else windows.is_new)
    source_labels = labels[windows.pieces[candidate_idx]]
    dedup_keys = (
        source_labels["id"],
        source_labels["variant"],
        source_labels["start"] + windows.places[candidate_idx],
    )
    order = np.lexsort(dedup_keys)
    candidate_idx = candidate_idx[
        order[changes(*(column[order] for column in dedup_keys))]
    ]
    digests = map(
        xxhash.xxh3_128_digest,
        iter_byte_ranges(
            strings.data,
            windows.byte_starts[candidate_idx],
            windows.byte_ends[candidate_idx],
        ),
    )
    return pa.concat_tables(
        [
            confirmed_spans,
            build_match_table(candidate_idx, 1, pa.array(list(digests), pa.binary())),
        ]
    )
