"""Detect skewed keys, which have too many rows for a single task."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    from_json,
    lit,
    map_from_arrays,
    try_element_at,
)

from holdfast.functions.arithmetic import constant_array
from holdfast.functions.draws import uniform
from holdfast.session import get_shuffle_partitions

# Session config: a key with fewer rows than this is never salted.
MIN_SPLIT_ROWS_CONF = "spark.holdfast.minSplitRows"
_DEFAULT_MIN_SPLIT_ROWS = 20_000
_SAMPLES_PER_SALT = 32

HotKeys = dict[tuple[str | None, ...], int]


def hot_keys(df: DataFrame, key: Sequence[str], row_id: Sequence[str] = ()) -> HotKeys:
    """Return the keys with more than one task's share of the rows, mapped to their salt counts.

    Row counts are estimated from a small sample of the key columns. They only affect partitioning, never
    a job's results. Given a `row_id`, the sample is a filter on it, which Spark pushes down through earlier
    joins and deduplication to the scan. There are always fewer hot keys than shuffle partitions,
    and all of them are returned.
    """
    min_split_rows = int(
        df.sparkSession.conf.get(MIN_SPLIT_ROWS_CONF, str(_DEFAULT_MIN_SPLIT_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_SALT / min_split_rows)
    sample_df = (
        df.where(uniform(row_id, 0, "probe") < fraction)
        if row_id
        else df.sample(fraction=fraction, seed=0)
    )
    key_counts = (
        sample_df.select(_key_as_strings(key).alias("key")).rollup("key").count()
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    top_counts = (
        key_counts.where(col("count") > min_split_rows * fraction)
        .orderBy(desc("count"))
        .limit(num_partitions)
        .collect()
    )
    total = max((count for _, count in top_counts), default=0)
    rows_per_salt = max(min_split_rows * fraction, total / num_partitions)
    return {
        tuple(value): math.ceil(count / rows_per_salt)
        for value, count in top_counts
        if value and count > rows_per_salt
    }


def salt_count_for_key(key: Sequence[str], salt_counts: HotKeys) -> Column:
    """Return the salt count for each row's key, or 1 if it is not a hot key."""
    if not salt_counts:
        return lit(1)
    keys = from_json(lit(json.dumps(list(salt_counts))), "array<array<string>>")
    lookup = map_from_arrays(keys, constant_array(salt_counts.values()))
    return coalesce(try_element_at(lookup, _key_as_strings(key)), lit(1))


def _key_as_strings(key: Sequence[str]) -> Column:
    return array(*[col(name).cast("string") for name in key])
