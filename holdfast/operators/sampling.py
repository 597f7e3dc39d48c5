"""Exact-size random samples and splits. Results are deterministic for a seed, regardless of partitioning."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, struct, when

from holdfast.functions.draws import uniform
from holdfast.operators.sequences import OrderedGroups
from holdfast.sources.storage import materialize

TREATMENT, CONTROL = "treatment", "control"


def _with_random_rank(
    df: DataFrame, key: Sequence[str], strata: Sequence[str], seed: int, purpose: str
) -> DataFrame:
    """Add each row's 1-based random rank within its stratum (`_place`) and the stratum's row count (`_size`)."""
    return (
        OrderedGroups.in_ranges(df, strata, [uniform(key, seed, purpose), *key])
        .numbered("_place", "_size")
        .rows
    )


def sample_rows(
    df: DataFrame, key: Sequence[str], n: int, seed: int, population: int | None = None
) -> DataFrame:
    """Sample exactly `n` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest random values, prefiltering so that only likely candidates are sorted.
    Pass the row count as `population` if it is known.
    """
    population = df.count() if population is None else population
    margin = 8 * math.sqrt(n) + 32
    candidates_df = materialize(
        df.where(uniform(key, seed, "sample") * population < n + margin)
    )
    if candidates_df.count() < min(n, population):
        candidates_df = df
    return (
        _with_random_rank(candidates_df, key, [], seed, "sample")
        .where(col("_place") <= n)
        .select(df.columns)
    )


def split_stratified(
    df: DataFrame,
    key: Sequence[str],
    target: str,
    holdout_fraction: float,
    seed: int,
    holdout_name: str = "test",
) -> DataFrame:
    """Hold out a fraction of each class, rounded to the nearest row.

    Adds `split` (`train` or the value of `holdout_name`), `class_size` and `class_<holdout_name>`.
    """
    holdout_size = F.round(col("_size") * lit(Decimal(str(holdout_fraction)))).cast(
        "long"
    )
    split_cols = {
        "class_size": col("_size"),
        f"class_{holdout_name}": holdout_size,
        "split": when(col("_place") <= holdout_size, holdout_name).otherwise("train"),
    }
    return (
        _with_random_rank(df, key, [target], seed, holdout_name)
        .withColumns(split_cols)
        .drop("_place", "_size")
    )


def reapply_split(
    df: DataFrame,
    split_df: DataFrame,
    key: Sequence[str],
    target: str,
    seed: int,
    holdout_name: str = "test",
) -> DataFrame:
    """Add the `split` that `split_stratified` assigned in `split_df`, without shuffling `df`.

    The keys and seed must match the original split. Each class's holdout set is a prefix of its random order,
    so one cutoff per class determines the split of every row.
    """
    sort_key = struct(uniform(key, seed, holdout_name).alias("_draw"), *key)
    holdout_by_class = split_df.where(col("split") == holdout_name).groupBy(
        col(target).alias("_class")
    )
    cutoffs_df = materialize(holdout_by_class.agg(F.max(sort_key).alias("_last")))
    split = (
        when(sort_key <= col("_last"), holdout_name).otherwise("train").alias("split")
    )
    return df.join(
        broadcast(cutoffs_df), col(target).eqNullSafe(col("_class")), "left"
    ).select(*df.columns, split)


def stratified_folds(
    df: DataFrame, key: Sequence[str], target: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a 1-based `fold`. Within each class, fold sizes differ by at most one."""
    fold = ((col("_place") - 1) % num_folds + 1).cast("int")
    return (
        _with_random_rank(df, key, [target], seed, "fold")
        .withColumn("fold", fold)
        .drop("_place", "_size")
    )


def assign_arms(
    df: DataFrame,
    key: Sequence[str],
    strata: Sequence[str] = (),
    ratio: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Assign exactly `ratio` of each stratum, rounded down, to treatment. Null is a valid stratum value.

    Adds `test_group`, `stratum_size` and `stratum_treated`.
    """
    treatment_size = floor(col("_size") * lit(Decimal(str(ratio)))).cast("long")
    assignment_cols = {
        "stratum_size": col("_size"),
        "stratum_treated": treatment_size,
        "test_group": when(col("_place") <= treatment_size, TREATMENT).otherwise(
            CONTROL
        ),
    }
    return (
        _with_random_rank(df, key, strata, seed, "arm")
        .withColumns(assignment_cols)
        .drop("_place", "_size")
    )
