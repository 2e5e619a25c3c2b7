"""Exact substring deduplication using a suffix array built by prefix-free parsing.

1. Parse documents into phrases and count phrase frequencies across the corpus with Spark.
2. Prune suffixes whose window contains a phrase that occurs only once, since such a window cannot repeat.
3. Shard the remaining suffixes by the minimum rolling hash in their window, which co-locates identical windows.
4. In each shard, combine the suffix arrays of the dictionary and the parse to sort the corpus suffixes. Adjacent
   suffixes that match byte for byte over a full window are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import (
    StringBuffer,
    byte_lengths,
    members,
    chunk_slices,
    rolling_min,
    windows_equal,
    scramble,
)
from stayline.llm.corpus import (
    CHUNK_BYTES,
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_text,
    aggregate_for_join,
)
from stayline.llm.prefix_free import PrefixFreeParser
from stayline.llm.windows import (
    Pieces,
    SortedWindows,
    merge_spans,
    group_windows_into_pieces,
    find_repeated_spans,
    spans_to_arrow,
    total_text_bytes,
    without,
)
from stayline.runtime import materialize

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    trigger_bytes: int = 16,
    spacing: int = 48,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. All occurrences are removed,
    including overlapping ones and those within a single document. Ids are ignored, so duplicate rows count as copies
    like any others. Texts shorter than ``min_bytes``, including null and empty ones, have nothing removed. The other
    options only affect performance.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, end
    exclusive) and ``kept`` (the remaining bytes; binary, since a match may end inside a multi-byte character).
    """
    if min(min_bytes, trigger_bytes, spacing, shard_bytes) < 1:
        raise ValueError("Sizes and the spacing must be positive")
    method = _SuffixOrder(
        min_bytes, PrefixFreeParser(min(trigger_bytes, min_bytes), spacing), shard_bytes
    )
    keyed_df = select_keyed_text(docs)

    phrases_df = keyed_df.mapInArrow(
        method.count_phrases, f"{KEY_SCHEMA}, phrase long, count long"
    )
    repeated_df = materialize(
        phrases_df.groupBy("phrase")
        .agg(F.sum("count").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    shared_df = aggregate_for_join(
        phrases_df.join(repeated_df, "phrase", "left_semi"),
        KEY_COLUMNS,
        F.collect_set("phrase").alias("shared"),
    )

    # Both joins read all columns of ``keyed_df``, so Spark reuses a single shuffle of the texts.
    spans_df = find_repeated_spans(
        keyed_df.join(shared_df, KEY_COLUMNS, "left"),
        method,
        total_text_bytes(keyed_df),
        keep_first=False,
    )
    return keyed_df.join(spans_df, KEY_COLUMNS, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _SuffixOrder:
    width: int
    parser: PrefixFreeParser
    bucket_bytes: int
    chunk_bytes: int = 1 << 20

    def count_phrases(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each phrase in each row."""
        for batch in batches:
            for chunk in chunk_slices(byte_lengths(batch["text"]), self.chunk_bytes):
                texts = StringBuffer.of(batch["text"][chunk])
                rows, _, _, fingerprints = self._phrases(
                    texts, self.parser.hashes(texts.data)
                )
                phrases = pa.table(
                    batch[chunk]
                    .select(KEY_COLUMNS)
                    .take(rows)
                    .append_column("phrase", pa.array(fingerprints))
                )
                counts = phrases.group_by(
                    [*KEY_COLUMNS, "phrase"], use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.rename_columns({"count_all": "count"}).to_batches()

    def cut(self, docs: pa.RecordBatch) -> Pieces:
        """Split documents into pieces, skipping windows that contain a unique phrase."""
        texts = StringBuffer.of(docs["text"])
        hashes = self.parser.hashes(texts.data)
        _, starts, ends, fingerprints = self._phrases(texts, hashes)
        is_unique = ~np.isin(fingerprints, docs["shared"].flatten().to_numpy()) & (
            ends - starts <= self.width
        )

        # Exclude ranges of start offsets whose window contains a unique phrase or extends past the end of its text.
        excluded_starts = np.append(
            ends[is_unique] - self.width, texts.offsets[1:] - self.width + 1
        ).clip(0)
        excluded_ends = np.append(starts[is_unique] + 1, texts.offsets[1:])
        order = np.argsort(excluded_starts)
        gap_starts = np.append(0, np.maximum.accumulate(excluded_ends[order])[:-1])
        gap_idx, positions = members((excluded_starts[order] - gap_starts).clip(0))
        window_starts = gap_starts[gap_idx] + positions

        rows = np.searchsorted(texts.offsets, window_starts, "right") - 1
        anchors = rolling_min(hashes, self.width - self.parser.trigger_bytes + 1)[
            window_starts
        ]
        positions = window_starts - texts.offsets[rows]
        first_idx, counts = group_windows_into_pieces(rows, positions, anchors)
        strings = StringBuffer.cut(
            texts.data,
            window_starts[first_idx],
            window_starts[first_idx] + counts + self.width - 1,
        )
        return Pieces(
            rows[first_idx], positions[first_idx], anchors[first_idx], strings
        )

    def sort(self, pieces: StringBuffer) -> SortedWindows:
        """Sort a shard's windows in suffix order."""
        piece_idx, positions = members(np.diff(pieces.offsets) - self.width + 1)
        starts = pieces.offsets[piece_idx] + positions
        order = self.parser.sort_suffixes(pieces, starts)
        starts = starts[order]
        is_new = np.append(
            True, ~windows_equal(pieces.data, starts[:-1], starts[1:], self.width)
        )
        return SortedWindows(
            piece_idx[order], positions[order], is_new, starts, starts + self.width
        )

    def _phrases(
        self, texts: StringBuffer, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, start, end and fingerprint of each phrase delimited by two triggers.

        Fingerprint collisions cause extra suffixes to be sorted but do not affect the result.
        """
        triggers, rows = self.parser.triggers(texts, hashes)
        start_idx = np.flatnonzero(rows[:-1] == rows[1:])
        hash_sums = np.add.reduceat(hashes ^ (hashes >> 29), triggers)
        fingerprints = (
            hash_sums[start_idx] + scramble(hashes[triggers[start_idx + 1]])
        ).view(np.int64)
        return (
            rows[start_idx],
            triggers[start_idx],
            triggers[start_idx + 1] + self.parser.trigger_bytes,
            fingerprints,
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = byte_lengths(batch["text"]).astype(np.int64)
        for chunk in chunk_slices(sizes, CHUNK_BYTES):
            spans = [
                merge_spans(row_spans)
                for row_spans in batch["spans"][chunk].to_pylist()
            ]
            deduplicated = list(
                map(without, batch["text"][chunk].cast(pa.binary()).to_pylist(), spans)
            )
            columns = [
                batch["doc_id"][chunk],
                sizes[chunk],
                spans_to_arrow(spans),
                pa.array(deduplicated, pa.binary()),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])
