"""Deterministic pseudorandom values generated by hashing a row's key.

Unlike ``rand()``, they do not depend on row order or partitioning, so they are reproducible
across task retries and reruns.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

_MAX_POISSON_DRAW = 12


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) per key, independent across salts and seeds."""
    key_hash = xxhash64(lit(f"{salt}/{seed}"), *key_cols)
    return shiftrightunsigned(key_hash, 11) / float(1 << 53)


def uniform_to_poisson(draw: Column) -> Column:
    """Convert a uniform draw to a Poisson count with mean 1 using the inverse CDF."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_DRAW)
    )
    first_threshold, *remaining_thresholds = accumulate(probabilities)
    count = when(draw < first_threshold, 0)
    for value, threshold in enumerate(remaining_thresholds, start=1):
        count = count.when(draw < threshold, value)
    return count.otherwise(_MAX_POISSON_DRAW)
