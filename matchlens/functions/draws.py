"""Deterministic random values derived from a seed and the row key.

``rand`` and ``sample`` depend on row order and partitioning, so a retried task can produce different values.
Hashing the key gives the same value across retries and clusters.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens.functions.values import count_below, double_array


def random_bits(keys: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(keys: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Sample a double uniformly from [0, 1)."""
    return F.shiftrightunsigned(random_bits(keys, salt, seed), 11) / float(1 << 53)


def random_int(
    bound: int, keys: Sequence[str | Column], salt: str, seed: int
) -> Column:
    """Sample an integer from [0, bound)."""
    return F.pmod(random_bits(keys, salt, seed), F.lit(bound))


def poisson(mean: float, keys: Sequence[str | Column], salt: str, seed: int) -> Column:
    """Sample a Poisson count using inverse transform sampling."""
    half_width = math.ceil(8 * math.sqrt(mean)) + 10
    support = range(max(0, int(mean) - half_width), int(mean) + half_width)
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in support)
    cdf = double_array(accumulate(pmf))
    return support.start + count_below(
        cdf, uniform(keys, salt, seed), len(support), inclusive=True
    )
