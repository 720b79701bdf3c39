"""Deterministic pseudo-random values derived from a seed and a row key.

Unlike `rand()`, the values don't depend on partitioning, file layout or task retries.
"""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cdrwatch.functions.sql import double_sql

NEGLIGIBLE_PROBABILITY = 1e-17


def _hash_sql(key: str, seed: int, salt: str) -> str:
    return f"xxhash64({int(seed)}L, '{salt}', {key})"


def random_index(key: str, size: int | str, seed: int, salt: str) -> Column:
    """Return a uniform random index in [0, `size`). Different salts give independent values."""
    return expr(f"pmod({_hash_sql(key, seed, salt)}, {size})")


def quasi_random_index(key: str, size: int | str, seed: int, salt: str) -> Column:
    """Map an integer key to an index in [0, `size`). Consecutive keys are spread evenly over all indexes."""
    offset = f"pmod({_hash_sql(f'{key} div {size}', seed, salt)}, {size})"
    return expr(f"(pmod({key}, {size}) + {offset}) % {size}")


def random_uniform(key: str, seed: int, salt: str) -> Column:
    """Return a uniform random value in [0, 1)."""
    return expr(
        f"shiftrightunsigned({_hash_sql(key, seed, salt)}, 11) / {double_sql(2**53)}"
    )


def poisson_quantile(uniform: str, mean: float) -> Column:
    """Convert a uniform random value to a Poisson count with the given mean, using the inverse CDF."""
    if mean <= 0:
        raise ValueError(f"The mean must be positive, not {mean}")
    branches, cumulative = [], 0.0
    for count in itertools.count():
        probability = math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        if count > mean and probability < NEGLIGIBLE_PROBABILITY:
            return expr(f"CASE {' '.join(branches)} ELSE {count} END")
        cumulative += probability
        branches.append(f"WHEN {uniform} < {double_sql(cumulative)} THEN {count}")
