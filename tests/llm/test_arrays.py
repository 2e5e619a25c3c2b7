"""Test the vectorised array helpers against pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm.arrays import (
    chunk_slices,
    rolling_hashes,
    rolling_min,
    scramble,
    split_words,
)


@settings(deadline=None)
@given(st.lists(st.text("ab é \t\n\x0b\x0c\r\x1c", max_size=12), max_size=6))
def test_split_words_splits_on_ascii_whitespace(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    flat_words = words.to_arrow().to_pylist()
    actual = [flat_words[start:end] for start, end in zip(offsets, offsets[1:])]
    assert actual == [[word + b" " for word in text.encode().split()] for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 13))
def test_rolling_values_depend_only_on_window_contents(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert rolling_min(np.array(values, int), width).tolist() == list(map(min, windows))
    hashes = rolling_hashes(scramble(np.array(values, int)), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunk_slices_respects_limit_and_isolates_oversized_items():
    assert [
        (chunk.start, chunk.stop)
        for chunk in chunk_slices(np.array([4, 6, 1, 50, 0, 3]), 10)
    ] == [(0, 2), (2, 3), (3, 4), (4, 6)]
