"""Deterministic, hash-based random numbers and dataset splits.

Each value is a hash of the seed and the row's key. Unlike `rand()`, it doesn't depend on row order
or partitioning, so a task retried after an executor failure produces the same values.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)


def uniform(key_columns: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts give independent values."""
    # The hash skips nulls, so without the null flags (null, 'a') and ('a', null) would collide.
    null_flags = [isnull(name) for name in key_columns]
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_columns, *null_flags)
    return shiftrightunsigned(key_hash, 11) / float(2**53)


def split_random(
    key_columns: Sequence[str], weights: Mapping[str, float], seed: int
) -> Column:
    """Randomly assign each key to one named split, in proportion to the weights."""
    random_value = uniform(key_columns, seed, "split") * sum(weights.values())
    upper_bounds = zip(weights, accumulate(weights.values()))
    return coalesce(
        *[when(random_value < bound, name) for name, bound in upper_bounds],
        lit(list(weights)[-1]),
    )


def split_out_of_time(
    key_columns: Sequence[str],
    is_out_of_time: Column,
    seed: int,
    valid_fraction: float = 0.05,
) -> Column:
    """Assign out-of-time rows to `test`, and randomly split the earlier rows into `train` and `valid`."""
    in_time_split = split_random(
        key_columns, {"train": 1 - valid_fraction, "valid": valid_fraction}, seed
    )
    return when(is_out_of_time, "test").otherwise(in_time_split)
