"""A Burkhard-Keller tree over 64-bit fingerprints, built and searched breadth-first."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITS = 64
_NODE = np.dtype([("fingerprint", "<u8"), ("parent", "<i4"), ("distance", "u1")])


class BKTree(NamedTuple):
    """Node 0 is the root, and ``children[node, d]`` is the child at Hamming distance ``d``, or 0 if there is none."""

    fingerprints: np.ndarray
    children: np.ndarray

    @classmethod
    def load(cls, serialized: bytes) -> BKTree:
        nodes = np.frombuffer(serialized, _NODE)
        children = np.zeros((len(nodes), BITS + 1), np.int32)
        children[nodes["parent"], nodes["distance"]] = np.arange(len(nodes))
        return cls(nodes["fingerprint"].copy(), children)

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs within Hamming distance ``radius``.

        By the triangle inequality, a query at distance ``d`` from a node follows only edges within ``radius`` of ``d``.
        """
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int32)
        matches = [(query_ids[:0], nodes[:0])]
        while len(query_ids):
            distances = np.bitwise_count(queries[query_ids] ^ self.fingerprints[nodes])
            is_match = distances <= radius
            matches.append((query_ids[is_match], nodes[is_match]))
            edges = distances[:, None] + np.arange(-radius, radius + 1)
            # Map out-of-range distances to 0, which never has a child.
            child_nodes = self.children[
                nodes[:, None], edges * ((edges > 0) & (edges <= BITS))
            ]
            rows, columns = np.nonzero(child_nodes)
            query_ids = query_ids[rows]
            nodes = child_nodes[rows, columns]
        return tuple(map(np.concatenate, zip(*matches)))


def build_tree(fingerprints: np.ndarray) -> bytes:
    """Build a tree from distinct fingerprints and serialize it at 13 bytes per node."""
    nodes = np.zeros(len(fingerprints), _NODE)
    nodes["fingerprint"] = fingerprints
    pending = np.arange(1, len(nodes))
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        distances = np.bitwise_count(fingerprints[pending] ^ fingerprints[parents])
        nodes["parent"][pending], nodes["distance"][pending] = parents, distances
        # The first node for each (parent, distance) edge becomes the child; the rest go into its subtree.
        _, first_indices, edges = np.unique(
            parents * (BITS + 1) + distances, return_index=True, return_inverse=True
        )
        parents = pending[first_indices][edges]
        pending, parents = pending[parents != pending], parents[parents != pending]
    return nodes.tobytes()
