"""Forward-backward algorithm over all segmentations of words into pieces from a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import sentencepiece

from stayline.llm.arrays import StringBuffer


class Edges(NamedTuple):
    """A batch of lattice edges: equal-length pieces at the same offset in different words, with their start nodes."""

    words: np.ndarray
    nodes: np.ndarray
    pieces: np.ndarray
    length: int


def read_pieces(model_path: str) -> list[bytes]:
    """Read a SentencePiece vocabulary as bytes, replacing the word marker with a space and adding all single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = {model.id_to_piece(i).replace("▁", " ").encode() for i in regular_ids}
    return sorted(pieces | {bytes([byte]) for byte in range(256)})


class PieceTrie(NamedTuple):
    """A byte trie of pieces. ``steps[i]`` is the transition into node ``i + 1``, encoded as ``256 * parent + byte``."""

    steps: np.ndarray
    piece_of_node: np.ndarray
    size: int

    @classmethod
    def of(cls, pieces: list[bytes]) -> PieceTrie:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        piece_of_node = np.full(len(node_ids), -1, np.int32)
        piece_of_node[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        return cls(
            np.array([node_ids[p[:-1]] * 256 + p[-1] for p in prefixes[1:]]),
            piece_of_node,
            len(pieces),
        )


class Segmenter:
    """Runs the forward and backward algorithms, vectorized over a batch of word lattices.

    A word of ``n`` bytes has ``n + 1`` nodes, and an edge for every piece that occurs in it.
    """

    def __init__(self, trie: PieceTrie) -> None:
        self.trie = trie
        self.next_node = np.zeros(
            256 * len(trie.piece_of_node), np.min_scalar_type(len(trie.steps))
        )
        self.next_node[trie.steps] = np.arange(1, len(trie.steps) + 1)

    def likelihoods(self, words: StringBuffer, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's likelihood, summed over its segmentations, for each column of piece probabilities."""
        shape = probabilities.shape[1:]
        forward = _forward(
            words,
            self._edges(words),
            lambda edges: probabilities.take(edges.pieces, axis=0),
            shape,
        )
        return forward[_node_offsets(words)[1:] - 1]

    def expected_counts(
        self,
        words: StringBuffer,
        columns: np.ndarray,
        weights: np.ndarray,
        probabilities: np.ndarray,
    ) -> np.ndarray:
        """Return the weighted expected count of each piece, using each word's own column of probabilities."""

        def edge_probability(edges: Edges) -> np.ndarray:
            return probabilities[edges.pieces, columns[edges.words]]

        lattice = list(self._edges(words))
        last_nodes = _node_offsets(words)[1:] - 1
        forward = _forward(words, lattice, edge_probability, ())
        backward = np.zeros_like(forward)
        counts = np.zeros(probabilities.size)
        backward[last_nodes] = weights / forward[last_nodes]
        for edges in reversed(lattice):
            edge_backward = (
                edge_probability(edges) * backward[edges.nodes + edges.length]
            )
            backward[edges.nodes] += edge_backward
            flat_indices = edges.pieces * probabilities.shape[1] + columns[edges.words]
            np.add.at(counts, flat_indices, forward[edges.nodes] * edge_backward)
        return counts.reshape(probabilities.shape)

    def _edges(self, words: StringBuffer) -> Iterator[Edges]:
        """Yield all lattice edges in ascending order of start offset."""
        lengths = np.diff(words.offsets)
        for offset in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > offset)
            starts = words.offsets[active] + offset
            remaining = lengths[active] - offset
            states = np.zeros(len(active), np.int64)
            length = 0
            while len(active):
                states = self.next_node[
                    states * 256 + words.data[starts + length]
                ].astype(np.int64)
                length += 1
                pieces = self.trie.piece_of_node[states]
                matched = np.flatnonzero(pieces >= 0)
                yield Edges(
                    active[matched],
                    starts[matched] + active[matched],
                    pieces[matched],
                    length,
                )
                keep = np.flatnonzero((states > 0) & (remaining > length))
                active = active[keep]
                starts = starts[keep]
                remaining = remaining[keep]
                states = states[keep]


def _node_offsets(words: StringBuffer) -> np.ndarray:
    return words.offsets + np.arange(len(words.offsets))


def _forward(
    words: StringBuffer,
    lattice: Iterable[Edges],
    probability: Callable[[Edges], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute each node's forward probability: the sum over all paths from the start of its word."""
    node_offsets = _node_offsets(words)
    forward = np.zeros((node_offsets[-1], *shape))
    forward[node_offsets[:-1]] = 1
    for edges in lattice:
        ends = edges.nodes + edges.length
        forward[ends] = forward.take(ends, axis=0) + forward.take(
            edges.nodes, axis=0
        ) * probability(edges)
    return forward
