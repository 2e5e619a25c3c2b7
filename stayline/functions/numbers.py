"""Numeric SQL expressions that handle nulls, NaN, zero denominators and numeric strings."""

from __future__ import annotations

from collections.abc import Sequence

from stayline.functions.sql import lit

# Optional sign, ASCII digits with an optional decimal point, optional exponent. Spark's own cast is more
# lenient: it also accepts 'NaN', 'inf', '310d' and hexadecimal.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"


def full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches a regular expression."""
    anchored = rf"\A{pattern}\z"
    return f"({text} RLIKE {lit(anchored)})"


def decimal_number(text: str, *, padded: bool = False) -> str:
    """Parse a decimal string as a double, or null if invalid. ``padded`` allows surrounding whitespace."""
    pattern = rf"\s*+{DECIMAL_PATTERN}\s*+" if padded else DECIMAL_PATTERN
    return f"if({full_match(text, pattern)}, try_cast({text} AS double), NULL)"


def integer_number(text: str) -> str:
    """Parse an optionally signed digit string as a 32-bit integer, or null if invalid."""
    return f"if({full_match(text, INTEGER_PATTERN)}, try_cast({text} AS int), NULL)"


def finite(value: str, default: float | None = None) -> str:
    """Cast ``value`` to double, replacing null, NaN and infinity with ``default``."""
    return f"if(abs(double({value})) < double('inf'), double({value}), {lit(default)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp ``value`` to the range ``[low, high]``."""
    return f"least(greatest({value}, {low}), {high})"


def ceil_percent(count: str, percent: str | int) -> str:
    """Return an integer percentage of a count, rounded up in integer arithmetic so that 10% of 30 is 3, not 4."""
    return f"((({count}) * {percent} + 99) div 100)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def logit(probability: str, epsilon: float = 1e-6) -> str:
    """Convert a probability to log-odds after clamping it to ``[epsilon, 1 - epsilon]``."""
    clamped = clamp(probability, lit(epsilon), lit(1 - epsilon))
    return f"ln({clamped} / (1D - {clamped}))"


def bucket_index(value: str, edges: Sequence[float], comparison: str = ">=") -> str:
    """Count the ascending ``edges`` that a value reaches (``>=``) or exceeds (``>``), using binary search."""

    def build_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({value} {comparison} {lit(edges[mid])}, {build_search(mid + 1, high)}, {build_search(low, mid)})"

    return build_search(0, len(edges))
