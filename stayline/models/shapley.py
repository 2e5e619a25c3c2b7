"""Exact Shapley (TreeSHAP) attributions for boosted trees, in log-odds.

An absent feature is marginalised by weighting each branch by its training row count (Lundberg et al.,
2020). A Shapley value is then the integral of a polynomial in t, the probability that each other feature is
present (Owen, 1972). Gauss-Legendre quadrature evaluates it exactly with a few points, in one traversal per tree.

Attributions are additive over leaves and depend on a row only through the branch taken at each split. Trees are
therefore decomposed into small subtrees, each with a precomputed lookup table covering every branch combination.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from stayline.functions.features import with_features
from stayline.functions.sql import with_expressions, lit, select_output_columns
from stayline.models.boosting import Trees
from stayline.models.trees import TreeEnsemble, row_function

ATTRIBUTION_COLUMNS = ("base_value", "attributions", "margin")

# Maximum number of distinct splits per subtree, unless a single path has more.
_MAX_SUBTREE_SPLITS = 9
# Lookup tables are sent to every task. Once they reach this size, the remaining trees are traversed for each row.
_MAX_TABLE_BYTES = 32 << 20


class Node(NamedTuple):
    """A tree node: either a leaf with its log-odds or a split on a feature."""

    rows: int
    log_odds: float
    split: int = -1
    feature: int = -1
    children: tuple[Node, ...] = ()


class _AttributionTable(NamedTuple):
    """A subtree's attributions per feature, indexed by branch bitmask. The first split is the most significant bit."""

    splits: list[int]
    shares: dict[int, np.ndarray]


def attributions(df: DataFrame, ensemble: TreeEnsemble) -> DataFrame:
    """Add the first member's ``base_value``, its map of ``attributions`` by feature, and their sum, ``margin``."""
    encoding = ensemble.encoding
    model = ensemble.members[0]
    feature_names = [
        column.name for column in (*encoding.numeric, *encoding.categorical)
    ]
    roots = build_linked_trees(model)
    depth = model.splits.shape[1].bit_length() - 2
    tables, remaining_trees = _build_attribution_tables(roots, depth)

    def compute_shap_values(values: np.ndarray) -> np.ndarray:
        branch_bits = model.binning.branches(
            model.binning.digits(model.binning.codes(values))
        )
        shap_values = np.zeros(values.shape[::-1])
        branches = np.unpackbits(branch_bits, axis=1, count=len(values)).view(bool)
        for table in tables:
            bitmasks = np.zeros(len(values), np.uint16)
            for split in table.splits:
                bitmasks += bitmasks
                bitmasks += branches[split]
            indices = bitmasks.astype(np.intp)
            for feature, lookup in table.shares.items():
                shap_values[feature] += lookup.take(indices)
        for tree in remaining_trees:
            _accumulate_attributions(
                dict(enumerate(shap_values)), tree, dict(enumerate(branches)), depth
            )
        return shap_values.T

    base_value = lit(model.prior + sum(map(_expected_value, roots)))
    attributed_df = with_expressions(
        with_features(df).withColumn(
            "_shares", row_function(compute_shap_values, encoding.indexed())
        ),
        base_value=base_value,
        attributions=f"map_from_arrays({lit(feature_names)}, _shares)",
        margin=f"aggregate(_shares, {base_value}, (total, share) -> total + share)",
    )
    return select_output_columns(attributed_df, df, *ATTRIBUTION_COLUMNS)


def build_linked_trees(model: Trees) -> list[Node]:
    """Convert the array-encoded trees to linked nodes and return the root of each."""

    def build_node(tree: int, node: int) -> Node:
        split = int(model.splits[tree, node])
        if split < 0:
            return Node(int(model.rows[tree, node]), float(model.log_odds[tree, node]))
        left = build_node(tree, 2 * node)
        right = build_node(tree, 2 * node + 1)
        return Node(
            left.rows + right.rows,
            0.0,
            split,
            int(model.binning.features[split]),
            (left, right),
        )

    return [build_node(tree, 1) for tree in range(len(model.splits))]


def _expected_value(node: Node) -> float:
    return node.log_odds + sum(
        child.rows / node.rows * _expected_value(child) for child in node.children
    )


def _collect_splits(node: Node) -> dict[int, int]:
    """Map each distinct split at or below ``node`` to its feature."""
    return (
        {node.split: node.feature}
        | _collect_splits(node.children[0])
        | _collect_splits(node.children[1])
        if node.children
        else {}
    )


def _decompose_tree(node: Node, max_splits: int) -> Iterator[Node]:
    """Yield trees that sum to the tree at ``node``. Each keeps one subtree, with zero-valued leaves off the path to it."""
    if len(_collect_splits(node)) <= max(max_splits, 1):
        yield node
        return
    left, right = node.children
    yield from (
        node._replace(children=(subtree, Node(right.rows, 0.0)))
        for subtree in _decompose_tree(left, max_splits - 1)
    )
    yield from (
        node._replace(children=(Node(left.rows, 0.0), subtree))
        for subtree in _decompose_tree(right, max_splits - 1)
    )


def _build_attribution_tables(
    roots: Sequence[Node], depth: int
) -> tuple[list[_AttributionTable], Sequence[Node]]:
    """Precompute lookup tables until ``_MAX_TABLE_BYTES`` is reached; return them and the remaining trees."""
    tables, total_bytes = [], 0
    for tree_idx, root in enumerate(roots):
        if total_bytes >= _MAX_TABLE_BYTES:
            return tables, roots[tree_idx:]
        for subtree in _decompose_tree(root, _MAX_SUBTREE_SPLITS):
            splits = _collect_splits(subtree)
            bitmasks = np.arange(1 << len(splits))
            branches = {
                split: bitmasks >> bit & 1 == 1
                for bit, split in enumerate(reversed(splits))
            }
            shap_values = {
                feature: np.zeros(len(bitmasks)) for feature in splits.values()
            }
            _accumulate_attributions(shap_values, subtree, branches, depth)
            tables.append(_AttributionTable(list(splits), shap_values))
            total_bytes += sum(lookup.nbytes for lookup in shap_values.values())
    return tables, []


def _accumulate_attributions(
    shap_values: dict[int, np.ndarray],
    root: Node,
    branches: Mapping[int, np.ndarray],
    depth: int,
) -> None:
    """Add one tree's attributions to ``shap_values`` in place. ``branches`` flags the rows that go right at each split."""
    points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
    t, weights = (points[:, None] + 1) / 2, weights[:, None] / 2

    def traverse(
        node: Node, reach_prob: np.ndarray, path_state: dict[int, tuple]
    ) -> np.ndarray:
        """Return the expected log-odds below ``node``, weighted by ``reach_prob``. ``path_state`` tracks the path's features."""
        if not node.children:
            return node.log_odds * reach_prob
        goes_right = branches[node.split]
        prev_on_path, prev_cover_ratio, prev_prob, prev_effect = path_state.get(
            node.feature, (True, 1.0, 1.0, 0.0)
        )
        total = 0.0
        for child, takes_branch in zip(node.children, (~goes_right, goes_right)):
            on_path = prev_on_path & takes_branch
            cover_ratio = prev_cover_ratio * child.rows / node.rows
            prob = cover_ratio + t * (on_path - cover_ratio)
            effect = (on_path - cover_ratio) / prob
            child_state = {
                **path_state,
                node.feature: (on_path, cover_ratio, prob, effect),
            }
            child_value = traverse(child, reach_prob * prob / prev_prob, child_state)
            shap_values[node.feature] += (
                weights * child_value * (effect - prev_effect)
            ).sum(axis=0)
            total = total + child_value
        return total

    traverse(root, np.ones_like(t), {})
