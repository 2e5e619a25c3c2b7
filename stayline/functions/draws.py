"""Deterministic random draws computed by hashing a row's key.

Unlike ``rand(seed)``, they do not depend on partitioning or row order, so they are reproducible across task
retries and table rewrites. ``salt`` keeps the draws of different jobs independent of each other.
"""

from __future__ import annotations

import math
from itertools import accumulate

from stayline.functions.sql import lit

# Poisson(1) CDF at 0, 1, 2, ...; the truncated tail has probability below 1e-13.
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(16))
)


def shuffle_key(key: str, seed: int, salt: str) -> str:
    """Return a 64-bit hash for sorting rows in a reproducible pseudorandom order."""
    return f"xxhash64({lit(f'{salt}:{seed}')}, {key})"


def bits_to_uniform(bits: str) -> str:
    """Convert 64 random bits to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned({bits}, 11) * {lit(2.0**-53)})"


def uniform(key: str, seed: int, salt: str) -> str:
    """Draw a uniform value from [0, 1)."""
    return bits_to_uniform(shuffle_key(key, seed, salt))


def uniform_int(key: str, seed: int, salt: str, max_value: int) -> str:
    """Draw a uniform integer from 1 to ``max_value``, inclusive."""
    return f"(pmod({shuffle_key(key, seed, salt)}, {max_value}) + 1)"


def standard_normal(key: str, seed: int, salt: str) -> str:
    """Draw a standard normal value using the Box-Muller transform."""
    radius = uniform(key, seed, f"{salt}:radius")
    angle = uniform(key, seed, f"{salt}:angle")
    return f"(sqrt(-2 * ln(1 - {radius})) * cos(2 * pi() * {angle}))"


def poisson_count(uniform_column: str) -> str:
    """Convert a uniform draw to a Poisson(1) count, the row's weight in a bootstrap resample of a large table."""
    cases = " ".join(
        f"WHEN {uniform_column} < {lit(cdf)} THEN {count}"
        for count, cdf in enumerate(_POISSON_CDF)
    )
    return f"CASE {cases} ELSE {len(_POISSON_CDF)} END"
