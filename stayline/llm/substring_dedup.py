"""Passage-level deduplication against earlier documents using super-k-mer partitioning.

A window is ``k`` consecutive words, and its *minimiser* is the word n-gram in it with the smallest hash.
Consecutive windows that share a minimiser form a super-k-mer, which is shuffled to the minimiser's bucket as one
packed string. Identical windows have the same minimiser, so sorting a bucket gives exact window counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stayline.llm.arrays import (
    StringBuffer,
    byte_lengths,
    changes,
    is_space,
    members,
    chunk_slices,
    rolling_hashes,
    rolling_min,
    windows_equal,
    scramble,
    split_words,
)
from stayline.llm.corpus import CHUNK_BYTES, KEY_COLUMNS, select_keyed_text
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

_RESULT_SCHEMA = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 50,
    minimiser_words: int = 3,
    bucket_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected on the original
    input. Repeats within a document are kept, and rows that share an id, including duplicate rows, are not
    deduplicated against each other. Null ids sort last. Texts shorter than a window, including null and empty ones,
    have nothing removed. The other options only affect performance.

    Returns one row per input row with ``doc_id``, ``n_words``, ``spans`` (the maximal removed word ranges, end
    exclusive) and ``text`` (with those words and their trailing whitespace removed, otherwise unchanged).
    """
    if min(window_words, minimiser_words, bucket_bytes) < 1:
        raise ValueError("Sizes must be positive")
    method = SuperKmers(window_words, min(minimiser_words, window_words), bucket_bytes)
    keyed_df = select_keyed_text(docs)
    spans_df = find_repeated_spans(
        keyed_df, method, total_text_bytes(keyed_df), keep_first=True
    )
    return keyed_df.join(spans_df, KEY_COLUMNS, "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class SuperKmers:
    width: int
    minimiser_words: int
    bucket_bytes: int
    chunk_bytes: int = CHUNK_BYTES

    def cut(self, docs: pa.RecordBatch) -> Pieces:
        """Split documents into super-k-mers, with each word followed by a single space."""
        words, offsets = split_words(docs["text"])
        vocabulary, codes = words.distinct()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        ngram_hashes = scramble(
            rolling_hashes(word_hashes[codes], self.minimiser_words)
        )

        rows, positions = members((np.diff(offsets) - self.width + 1).clip(0))
        window_starts = offsets[rows] + positions
        minimisers = rolling_min(ngram_hashes, self.width - self.minimiser_words + 1)[
            window_starts
        ]
        first_idx, counts = group_windows_into_pieces(rows, positions, minimisers)
        starts = words.offsets[window_starts[first_idx]]
        ends = words.offsets[window_starts[first_idx] + counts + self.width - 1]
        return Pieces(
            rows[first_idx],
            positions[first_idx],
            minimisers[first_idx],
            StringBuffer.cut(words.data, starts, ends),
        )

    def sort(self, pieces: StringBuffer) -> SortedWindows:
        """Sort a bucket's windows by hash, falling back to a word-by-word sort on a hash collision."""
        words = StringBuffer(
            pieces.data, np.append(0, np.flatnonzero(is_space(pieces.data)) + 1)
        )
        vocabulary, codes = words.distinct()
        offsets = np.searchsorted(words.offsets, pieces.offsets)
        piece_idx, positions = members(np.diff(offsets) - self.width + 1)
        window_starts = offsets[piece_idx] + positions

        hashes = rolling_hashes(
            scramble(np.arange(len(vocabulary)))[codes], self.width
        )[window_starts]
        order = np.argsort(hashes)
        is_new = changes(hashes[order])
        tie_idx = np.flatnonzero(~is_new)
        if not windows_equal(
            codes,
            window_starts[order[tie_idx - 1]],
            window_starts[order[tie_idx]],
            self.width,
        ).all():
            for word_offset in range(self.width):
                order = order[
                    np.argsort(codes[window_starts[order] + word_offset], kind="stable")
                ]
            is_new[1:] = ~windows_equal(
                codes, window_starts[order[:-1]], window_starts[order[1:]], self.width
            )
        starts = words.offsets[window_starts[order]]
        ends = words.offsets[window_starts[order] + self.width]
        return SortedWindows(piece_idx[order], positions[order], is_new, starts, ends)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch["text"]), CHUNK_BYTES):
            texts = batch["text"][chunk].cast(pa.binary())
            spans = [
                merge_spans(row_spans)
                for row_spans in batch["spans"][chunk].to_pylist()
            ]
            deduplicated = pa.array(
                list(map(_remove_word_spans, texts.to_pylist(), spans)), pa.binary()
            ).view(pa.string())
            columns = [
                batch["doc_id"][chunk],
                np.diff(split_words(texts)[1]),
                spans_to_arrow(spans),
                deduplicated,
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "spans", "text"])


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    space_mask = is_space(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(
        np.flatnonzero(space_mask[:-1] & ~space_mask[1:]), len(text)
    )
    return without(text, word_starts[spans].tolist())
