"""Vectorised steps on byte strings and integers, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

SPACE = ord(" ")


class StringBuffer(NamedTuple):
    """Byte strings laid end to end; string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> StringBuffer:
        """The bytes of an Arrow string or binary array without nulls."""
        values = texts.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> StringBuffer:
        """Copies of ranges of ``data``, which may overlap."""
        return cls(
            np.frombuffer(b"".join(iter_byte_ranges(data, starts, ends)), np.uint8),
            lengths_to_offsets(ends - starts),
        )

    def take(self, indices: np.ndarray) -> StringBuffer:
        return StringBuffer.cut(
            self.data, self.offsets[indices], self.offsets[indices + 1]
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct strings, and each string's place among them."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: the space, and tab to carriage return."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[StringBuffer, np.ndarray]:
    """The words of all texts, each followed by one space, and the offsets of the texts among the words."""
    empty = pa.scalar(b"", pa.large_binary())
    gap = pa.scalar(b" ", pa.large_binary())
    data, offsets = StringBuffer.of(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, gap)
    )
    kept = ~is_space(data)
    ends = np.flatnonzero(kept[:-1] & ~kept[1:]) + 1
    kept[ends] = True
    data = data.copy()
    data[ends] = SPACE
    data = data[kept]
    return StringBuffer(
        data, np.append(0, np.flatnonzero(data == SPACE) + 1)
    ), np.searchsorted(ends, offsets)


def iter_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Ranges of ``data``, one by one."""
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where things of the given lengths start when laid end to end, and where the last one ends."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def members(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given lengths, each member's group and its place in it."""
    groups = np.repeat(np.arange(len(lengths)), lengths)
    return groups, np.arange(len(groups)) - lengths_to_offsets(lengths)[groups]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to ``limit`` at most; anything larger gets a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in some column; the first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run of equal rows."""
    firsts = np.flatnonzero(changes(*columns))
    return firsts, np.diff(firsts, append=len(columns[0]))


def scramble(values: np.ndarray) -> np.ndarray:
    """Integers as well-spread 64-bit hashes, by the SplitMix64 output function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash, modulo 2**64, of every ``width`` consecutive scrambled symbols."""
    base = 0xD1342543DE82EF95
    hashes = symbols
    covered = 1
    for digit in bin(width)[3:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(base, covered, 2**64)) + hashes[covered:]
        )
        covered *= 2
        if digit == "1":
            hashes = hashes[:-1] * np.uint64(base) + symbols[covered:]
            covered += 1
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def windows_equal(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Whether the ``width`` symbols from each start in ``left`` equal those from its partner in ``right``."""
    windows = sliding_window_view(symbols, width)
    same = np.empty(len(left), bool)
    step = max(1, (1 << 19) // (width * symbols.itemsize))
    for first in range(0, len(left), step):
        part = slice(first, first + step)
        same[part] = (windows[left[part]] == windows[right[part]]).all(axis=1)
    return same
