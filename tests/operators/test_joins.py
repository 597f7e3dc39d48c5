from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from holdfast.operators.joins import left_join
from holdfast.operators.ranking import (
    keep_first_per_key,
    top_k_overall,
    top_k_per_group,
)
from holdfast.operators.skew import MIN_SPLIT_ROWS_CONF, hot_keys
from tests.support import assert_same_rows, to_tuples


def test_salting_either_side_preserves_join_result(strained):
    left_rows = list(
        enumerate(
            ["left"] * 40
            + ["both"] * 40
            + ["alone"] * 40
            + [None] * 40
            + ["right", "cold", "none"]
        )
    )
    right_rows = list(
        enumerate(
            ["right"] * 30
            + ["both"] * 30
            + [None] * 30
            + ["left", "left", "cold", "unwanted"]
        )
    )
    joined_df = left_join(
        strained.createDataFrame(left_rows, "a int, key string").withColumn(
            "clash", lit("kept")
        ),
        strained.createDataFrame(right_rows, "b int, key string").withColumn(
            "clash", lit("dropped")
        ),
        ["key"],
        ["a"],
        ["b"],
    )
    matches_by_key = {
        key: [b for b, right_key in right_rows if key and right_key == key] or [None]
        for _, key in left_rows
    }
    assert_same_rows(
        joined_df,
        [(key, a, "kept", b) for a, key in left_rows for b in matches_by_key[key]],
    )


def test_hot_key_is_spread_across_partitions(strained):
    left_df = strained.range(8000).withColumn("key", lit(1) + col("id") * 0)
    right_df = strained.range(3).selectExpr("id AS key", "id AS partner")
    partition_sizes = (
        left_join(left_df, right_df, ["key"], ["id"])
        .groupBy(spark_partition_id())
        .agg(count("partner"))
    )
    assert sum(size for _, size in to_tuples(partition_sizes)) == 8000
    assert max(size for _, size in to_tuples(partition_sizes)) < 4000


def test_broadcast_join_skips_salting(spark, capsys):
    left_df = spark.range(200_000).withColumn("key", col("id") % 2)
    for right_count, is_salted in ((2, False), (10**8, True)):
        left_join(
            left_df,
            spark.range(right_count).selectExpr("id AS key", "id AS partner"),
            ["key"],
            ["id"],
        ).explain()
        assert ("explode" in capsys.readouterr().out) == is_salted


def test_only_keys_exceeding_per_task_row_share_are_hot(spark):
    df = spark.range(600_000).withColumn("key", when(col("id") >= 200_000, col("id")))
    assert (
        list(hot_keys(df, ["key"])) == list(hot_keys(df, ["key"], ["id"])) == [(None,)]
    )
    assert hot_keys(df, ["id"]) == hot_keys(df.limit(0), ["key"]) == {}


def test_rankings_break_ties_and_apply_limit_before_shuffle(spark, capsys):
    rows = [(None, "d", None), (None, "c", 2), ("g", "b", 2), ("g", "a", 1)]
    df = spark.createDataFrame(rows, "k string, name string, n int")
    assert [row[::2] for row in to_tuples(top_k_overall(df, "n", "name", 4))] == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
        (4, "d"),
    ]
    assert_same_rows(
        keep_first_per_key(df, ["k"], ["name"]), [(None, "c", 2), ("g", "a", 1)]
    )
    for ranked_df in (
        keep_first_per_key(df, ["k"], ["name"]),
        top_k_per_group(df, ["k"], ["name"], 2),
    ):
        ranked_df.explain()
        assert any(
            "WindowGroupLimit" in line and "Partial" in line
            for line in capsys.readouterr().out.splitlines()
        )


def test_hundreds_of_hot_keys_are_all_split(spark):
    session = spark.newSession()
    session.conf.set(MIN_SPLIT_ROWS_CONF, "4")
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    splits_by_key = hot_keys(
        session.range(30_000, numPartitions=2).selectExpr("id % 300 AS key"), ["key"]
    )
    assert splits_by_key == {(str(key),): 4 for key in range(300)}
