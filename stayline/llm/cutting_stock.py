"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

A *pattern* is a way to fill one sequence with whole pieces. The linear program chooses how often to use each pattern
so that demand is met with the fewest sequences. It is solved by the revised simplex method, with a knapsack pricing
subproblem over the dual prices generating new patterns. A piece may also be left *unpacked*, to be concatenated with
others and split at sequence boundaries; that costs its fraction of a sequence plus ``cut_cost``.

There is one constraint per length, so time and memory depend on the capacity and not on the number of pieces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

# Relative and absolute tolerances: pricing stops when a round saves fewer sequences than the two combined.
LEAST_SHARE_SAVED, LEAST_SAVED = 1e-4, 0.25
ROUNDING_PASSES = 3
_EPSILON = 1e-7
_MAX_PENDING_PIVOTS = 48


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, cut_cost: float
) -> tuple[Counter, Counter]:
    """Return integer counts per pattern (a tuple of lengths) and the count of unpacked pieces per length.

    The LP solution is rounded down, then up where enough pieces remain, and the residual problem is solved again.
    Together the two results cover the histogram exactly.
    """
    pattern_counts, remaining = Counter(), +Counter(histogram)
    for _ in range(ROUNDING_PASSES):
        relaxed = sorted(
            solve_relaxation(remaining, capacity, cut_cost).items(),
            key=lambda entry: -(entry[1] % 1),
        )
        rounded_down = [(pattern, int(amount)) for pattern, amount in relaxed]
        for pattern, requested in rounded_down + [
            (pattern, 1) for pattern, _ in relaxed
        ]:
            required = Counter(pattern)
            allocated = min(
                requested,
                *(remaining[length] // copies for length, copies in required.items()),
            )
            pattern_counts[pattern] += allocated
            remaining.subtract(
                {length: allocated * copies for length, copies in required.items()}
            )
        remaining = +remaining
    return +pattern_counts, remaining


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int, cut_cost: float
) -> dict[Pattern, float]:
    """Solve the LP relaxation until pricing converges within tolerance, and return fractional pattern counts."""
    if not histogram:
        return {}
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths], float)
    unpacked_costs = lengths / capacity + cut_cost
    basis = _SimplexBasis(demand, unpacked_costs)
    cost = math.inf

    def try_add_patterns(patterns: Iterable[list[int]]) -> None:
        for rows in patterns:
            basis.offer(rows, 1.0, tuple(sorted(lengths[rows].tolist(), reverse=True)))

    # Warm start: pair each length with the longest one that fits in the remaining capacity.
    paired_rows = np.searchsorted(lengths, capacity - lengths, "right") - 1
    try_add_patterns(
        [row, paired_rows[row]]
        for row in reversed(range(len(lengths)))
        if paired_rows[row] >= 0
    )
    while basis.prices @ demand < cost * (1 - LEAST_SHARE_SAVED) - LEAST_SAVED:
        cost = basis.prices @ demand
        try_add_patterns(price_short_patterns(lengths, basis.prices, capacity))
        try_add_patterns(price_patterns(lengths, basis.prices, capacity))
        for row in np.flatnonzero(basis.prices > unpacked_costs):
            basis.offer([row], unpacked_costs[row], None)
    return {
        pattern: amount
        for pattern, amount in zip(basis.columns, basis.amounts)
        if pattern and amount > _EPSILON
    }


def price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> list[list[int]]:
    """Return the highest-value pattern containing each length, longest length first, as row indices.

    ``lengths`` must be ascending. A single unbounded knapsack finds the optimum for every remaining capacity, which
    gives all of these patterns at once.
    """
    values = np.zeros(capacity + 1)
    choices = [-1] * (capacity + 1)
    for remaining, num_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right")
    ):
        options = prices[:num_fitting] + values[remaining - lengths[:num_fitting]]
        if num_fitting and (best := options.max()) > 0:
            values[remaining], choices[remaining] = best, int(
                np.flatnonzero(options >= best - 1e-12)[-1]
            )
    patterns, sizes = [], lengths.tolist()
    for row in reversed(range(len(sizes))):
        rows, remaining = [row], capacity - sizes[row]
        while choices[remaining] >= 0:
            rows.append(choices[remaining])
            remaining -= sizes[rows[-1]]
        patterns.append(rows)
    return patterns


def price_short_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """Like ``price_patterns``, but lazily yield patterns of up to three pieces using the current dual prices.

    The columns from one full knapsack all depend on the same few lengths, so one pivot makes the rest stale. Two
    levels of the recursion are cheap enough to recompute after every pivot.
    """
    for row in reversed(range(len(lengths))):
        remaining = capacity - lengths[row]
        price_by_length = np.zeros(capacity + 1)
        price_by_length[lengths] = prices
        prefix_max = np.maximum.accumulate(price_by_length[: remaining + 1])
        split = int(np.argmax(prefix_max + prefix_max[::-1]))
        chosen = (
            int(np.argmax(price_by_length[: limit + 1]))
            for limit in (split, remaining - split)
        )
        yield [
            row,
            *np.searchsorted(lengths, [length for length in chosen if length]).tolist(),
        ]


class _SimplexBasis:
    """A feasible basis, initially with every piece unpacked. Updates to its inverse are applied in batches."""

    def __init__(self, demand: np.ndarray, unpacked_costs: np.ndarray) -> None:
        size = len(demand)
        self.columns: list[Pattern | None] = [None] * size
        # Perturb the demand to avoid ties in the ratio test, which could cause cycling.
        self.amounts = demand + np.random.default_rng(0).uniform(1e-6, 1e-5, size)
        self.prices = unpacked_costs.copy()
        self.transposed_inverse = np.eye(size)
        self.pivot_rows, self.directions = np.zeros((2, _MAX_PENDING_PIVOTS, size))
        self.pending = 0

    def offer(self, rows: list[int], cost: float, column: Pattern | None) -> None:
        """Pivot a column into the basis if its reduced cost is negative."""
        gain = self.prices[rows].sum() - cost
        if gain <= _EPSILON:
            return
        rows, copies = np.unique(rows, return_counts=True)
        pivot_rows = self.pivot_rows[: self.pending]
        directions = self.directions[: self.pending]
        direction = (
            copies @ self.transposed_inverse[rows]
            - (pivot_rows[:, rows] @ copies) @ directions
        )
        limiting = np.flatnonzero(direction > _EPSILON)
        leaving = limiting[np.argmin(self.amounts[limiting] / direction[limiting])]
        step = self.amounts[leaving] / direction[leaving]
        pivot_row = (
            self.transposed_inverse[:, leaving] - directions[:, leaving] @ pivot_rows
        ) / direction[leaving]

        self.amounts = (self.amounts - step * direction).clip(0)
        self.amounts[leaving], self.columns[leaving] = step, column
        self.prices -= gain * pivot_row
        direction[leaving] -= 1
        self.pivot_rows[self.pending], self.directions[self.pending] = (
            pivot_row,
            direction,
        )
        self.pending += 1
        if self.pending == _MAX_PENDING_PIVOTS:
            self.transposed_inverse -= self.pivot_rows.T @ self.directions
            self.pending = 0
