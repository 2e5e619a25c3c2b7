"""Suffix sorting by prefix-free parsing (Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, 2019).

A *trigger* is a short string whose rolling hash is small. A *phrase* spans from one trigger to the end of the next,
or to a string boundary. No phrase suffix that is longer than a trigger is a proper prefix of another, so two
suffixes of the text compare by their phrase suffixes, with ties broken by the rest of the parse. Only the
distinct phrases and the parse are suffix-sorted, and in repetitive text both are far smaller than the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stayline.llm.arrays import StringBuffer, changes, members, rolling_hashes, scramble


@dataclass(frozen=True)
class PrefixFreeParser:
    """A parser that hashes windows of ``trigger_bytes`` bytes; on average one in ``spacing`` is a trigger."""

    trigger_bytes: int
    spacing: int

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the rolling hash at every position."""
        return rolling_hashes(scramble(np.arange(256))[data], self.trigger_bytes)

    def triggers(
        self, strings: StringBuffer, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and string index of each trigger that does not cross a string boundary."""
        positions = np.flatnonzero(hashes <= np.uint64((2**64 - 1) // self.spacing))
        string_indices = np.searchsorted(strings.offsets, positions, "right") - 1
        in_bounds = (
            positions + self.trigger_bytes <= strings.offsets[string_indices + 1]
        )
        return positions[in_bounds], string_indices[in_bounds]

    def sort_suffixes(self, strings: StringBuffer, positions: np.ndarray) -> np.ndarray:
        """Argsort the suffixes at ``positions``. Strings must be non-empty; a suffix ends where its string ends."""
        starts = np.union1d(
            self.triggers(strings, self.hashes(strings.data))[0], strings.offsets[:-1]
        )
        parse_offsets = np.searchsorted(starts, strings.offsets)
        last_phrases = parse_offsets[1:] - 1
        ends = np.append(starts[1:], 0) + self.trigger_bytes
        ends[last_phrases] = strings.offsets[1:]

        phrases, parse = StringBuffer.cut(strings.data, starts, ends).distinct()
        dictionary = StringBuffer.of(phrases)
        dictionary_ranks = suffix_ranks(dictionary.data, dictionary.offsets)
        entry_offsets = dictionary.offsets[parse]
        next_suffix_ranks = np.append(
            suffix_ranks(dictionary_ranks[entry_offsets], parse_offsets)[1:], 0
        )
        next_suffix_ranks[last_phrases] = 0

        phrase_indices = np.searchsorted(starts, positions, "right") - 1
        keys = (
            dictionary_ranks[
                positions + (entry_offsets - starts)[phrase_indices]
            ].astype(np.int64)
            << 32
        )
        return np.argsort(keys | next_suffix_ranks[phrase_indices])


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the 1-based inverse suffix array of several sequences by prefix doubling. Equal suffixes share a rank."""
    lengths = np.diff(offsets)
    remaining = (np.repeat(lengths, lengths) - members(lengths)[1]).astype(np.int32)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    depth = min(62 // symbol_bits, len(symbols))
    keys = np.zeros(len(symbols), np.int64)
    codes = symbols.astype(np.int32) + 1
    for step in range(depth):
        keys <<= symbol_bits
        keys[: len(keys) - step] |= codes[step:] * (
            remaining[: len(keys) - step] > step
        )

    # Re-sort only the suffixes that are still tied, within the suffix array slots they already occupy.
    ranks = np.empty(len(symbols), np.int32)
    tied = slots = np.arange(len(symbols), dtype=np.int32)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = changes(keys[order])
        ranks[tied] = np.maximum.accumulate(np.where(is_group_start, slots, 0)) + 1
        unresolved = ~(is_group_start & np.append(is_group_start[1:], True)) & (
            remaining[tied] >= depth
        )
        tied, slots = tied[unresolved], slots[unresolved]
        keys = ranks[tied].astype(np.int64) << 32 | ranks.take(
            tied + depth, mode="clip"
        ) * (remaining[tied] > depth)
        depth *= 2
    return ranks
