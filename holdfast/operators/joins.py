"""Skew-aware joins that salt hot keys to keep partitions balanced."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from holdfast.operators.skew import HotKeys, hot_keys, salt_count_for_key
from holdfast.session import run_concurrently


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
    joined_ids: Sequence[str] = (),
) -> DataFrame:
    """Left equi-join with skew handling. Null keys never match, and the left column is kept on a name conflict.

    Rows with a hot key are salted by row id, and matching rows on the other side are replicated for each
    salt. Null keys on the left are salted the same way. Pass `right_id` if the right side can have many
    rows per key, and `joined_ids` if earlier joins have produced multiple rows per `left_id`. Without hot
    keys this is a regular join.
    """
    conflicting_columns = (set(left.columns) & set(right.columns)) - set(on)
    right = right.where(reduce(and_, [isnotnull(name) for name in on]))
    left_hot_keys, right_hot_keys = {}, {}
    if not will_be_broadcast(right):
        skew_checks = [
            lambda: hot_keys(left, on, left_id),
            lambda: hot_keys(right, on, right_id) if right_id else {},
        ]
        left_hot_keys, right_hot_keys = run_concurrently(left.sparkSession, skew_checks)
    if not (left_hot_keys or right_hot_keys):
        return left.join(right.drop(*conflicting_columns), list(on), "left")

    left_salt_count = salt_count_for_key(on, left_hot_keys)
    right_salt_count = salt_count_for_key(on, right_hot_keys)
    left = left.select(
        "*",
        salt_from_id([*left_id, *joined_ids], left_salt_count).alias("_left"),
        explode_salts(right_salt_count).alias("_right"),
    )
    right = right.select(
        "*",
        explode_salts(left_salt_count).alias("_left"),
        salt_from_id(right_id or on, right_salt_count).alias("_right"),
    )
    # A key that is hot on the right always has a match for some salt, so unmatched left replicas can be dropped.
    return (
        left.join(
            right.drop(*conflicting_columns).withColumn("_matched", lit(True)),
            [*on, "_left", "_right"],
            "left",
        )
        .where(col("_matched") | (right_salt_count == 1))
        .drop("_left", "_right", "_matched")
    )


def with_match_flag(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a boolean column for whether each row's join key exists in `right`. Hot keys are salted as in `left_join`."""
    joined = left_join(
        left, right.select(*on).distinct().withColumn(name, lit(True)), on, left_id
    )
    return joined.selectExpr(
        *[f"`{column}`" for column in left.columns], f"`{name}` IS NOT NULL AS `{name}`"
    )


def left_semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose join key exists in `right`."""
    return (
        with_match_flag(left, right, on, left_id, "_found")
        .where("_found")
        .drop("_found")
    )


def left_anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose join key does not exist in `right`."""
    return (
        with_match_flag(left, right, on, left_id, "_found")
        .where("NOT _found")
        .drop("_found")
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, as shown by `explain("cost")`, is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def salt_from_id(row_id: Sequence[str], salt_count: Column) -> Column:
    """Return a salt in [0, `salt_count`). It is a hash of the row id, so it is deterministic across task retries."""
    return pmod(xxhash64(*row_id), salt_count).cast("int")


def with_salt(
    df: DataFrame,
    key: Sequence[str],
    skewed_keys: HotKeys,
    row_id: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a salt column whose values start at 1 for rows of `skewed_keys` and are 0 for all other keys."""
    salt_count = salt_count_for_key(key, skewed_keys)
    return df.withColumn(
        name, when(salt_count > 1, salt_from_id(row_id, salt_count) + 1).otherwise(0)
    )


def explode_salts(salt_count: Column) -> Column:
    """Replicate the row once for each salt in [0, `salt_count`)."""
    return explode(sequence(lit(0), salt_count.cast("int") - 1))


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Join each group's single summary row onto its rows. If `by` is empty, add the summary as literal columns."""
    if by:
        return left_join(df, summary, by, row_id)
    values = summary.first() or [None] * len(summary.columns)
    return df.withColumns(
        {
            c.name: lit(value).cast(c.dataType)
            for c, value in zip(summary.schema, values)
        }
    )
