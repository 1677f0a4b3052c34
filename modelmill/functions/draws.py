"""Deterministic random values derived from a seed and a row key.

Unlike ``rand(seed)``, they are stable across partitioning, row order and task retries. ``purpose`` salts
the hash, so different uses of the same seed and key are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

DEFAULT_SEED = 42
FRACTION_BITS = 52


def random_bits(purpose: str, seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(xxhash64(lit(f"{purpose}:{seed}")), *key)


def uniform(purpose: str, seed: int, *key: Column | str) -> Column:
    """A draw strictly between 0 and 1."""
    bits = shiftrightunsigned(random_bits(purpose, seed, *key), 64 - FRACTION_BITS)
    return (bits + 0.5) / float(2**FRACTION_BITS)


def random_exponential(purpose: str, seed: int, *key: Column | str) -> Column:
    """Sample from the exponential distribution with mean 1."""
    return -log(uniform(purpose, seed, *key))


def normal(purpose: str, seed: int, *key: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(2 * random_exponential(f"{purpose} radius", seed, *key))
    return radius * cos(2 * math.pi * uniform(f"{purpose} angle", seed, *key))
