import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, spark_partition_id

from holdfast.operators.lookback import (
    change_flag,
    lag,
    pct_change,
    period_delta,
    rolling_sum,
    run_start_flag,
)
from holdfast.operators.sequences import OrderedGroups
from holdfast.operators.skew import hot_keys
from tests.support import assert_same_rows, to_tuples


def generate_random_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    keys = ["hot"] * 8 + [None] * 3 + list("abcde")
    values = [None] * 6 + list(range(4))
    return [(rng.choice(keys), step, rng.choice(values)) for step in range(count)]


def brute_force_expected_rows(rows: list[tuple]) -> list[tuple]:
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [value for _, _, value in group]
        for i, row in enumerate(group):
            prefix, suffix, rolling_window, non_null = (
                [value for value in frame if value is not None]
                for frame in (
                    values[: i + 1],
                    values[i:],
                    values[max(0, i - 4) : i + 1],
                    values,
                )
            )
            sums = (sum(prefix), sum(non_null), i + 1, len(group))
            fills = (prefix[-1] if prefix else None, suffix[0] if suffix else None)
            lookbacks = (
                values[i - 3] if i >= 3 else -1,
                sum(rolling_window) if rolling_window else None,
            )
            expected.append(
                (*row, *sums, *fills, *lookbacks, max(non_null, default=None))
            )
    return expected


# With 14 rows, most ranges are shorter than the lookback window.
@pytest.mark.parametrize(
    ("session", "count", "start"),
    [
        ("spark", 60, OrderedGroups.of),
        ("strained", 14, OrderedGroups.of),
        ("strained", 300, OrderedGroups.of),
        ("strained", 300, OrderedGroups.in_ranges),
    ],
)
def test_window_operations_match_brute_force(request, session, count, start):
    rows = generate_random_rows(count)
    df = request.getfixturevalue(session).createDataFrame(
        rows, "key string, step int, value int"
    )
    assert bool(hot_keys(df, ["key"])) == (session == "strained")
    result = (
        start(df, ["key"], ["step"])
        .running_sums({"running": "value"}, totals={"running": "total"})
        .numbered("position", "size")
        .forward_fill(before="value")
        .backward_fill(after="value")
        .look_back(third_last=lag("value", 3, -1), recent=rolling_sum("value", 5))
        .summarized(highest=F.max("value"))
    )
    assert_same_rows(result.rows, brute_force_expected_rows(rows))


def test_hot_key_is_spread_across_partitions(strained):
    df = strained.range(4000).withColumn("key", lit("hot"))
    numbered_df = OrderedGroups.of(df, ["key"], ["id"]).numbered("position").rows
    assert numbered_df.where(col("position") != col("id") + 1).isEmpty()
    partition_sizes = numbered_df.groupBy(spark_partition_id()).agg(
        count_if(col("position") > 0)
    )
    assert max(size for _, size in partition_sizes.collect()) < 800


def test_lookbacks_handle_nulls_and_zeros(spark):
    rows = list(zip(range(5), ["A", "A", "M", None, "Q"], [1.0, None, 2.0, 0.0, 1.0]))
    df = spark.createDataFrame(rows, "step int, mode string, value double").withColumn(
        "key", lit(1)
    )
    lookbacks = {
        "changed": change_flag("mode"),
        "starts": run_start_flag("mode"),
        "delta": period_delta("value"),
        "growth": pct_change("known"),
    }
    result_df = (
        OrderedGroups.of(df, ["key"], ["step"])
        .forward_fill(known="value")
        .look_back(**lookbacks)
        .rows
    )
    assert list(zip(*to_tuples(result_df.orderBy("step").select(*lookbacks)))) == [
        (0, 0, 1, 1, 0),
        (1, 0, 1, 1, 1),
        (0.0, None, 0.0, -2.0, 1.0),
        (None, 0.0, 1.0, -1.0, None),
    ]
