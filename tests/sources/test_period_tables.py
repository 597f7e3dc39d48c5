"""Tests for period tables. Failures are injected to interrupt a commit at specific points."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from holdfast.sources import period_tables
from holdfast.sources.period_tables import PeriodStore
from tests.support import (
    assert_same_rows,
    find_changed_partitions,
    list_partition_files,
)


def rows(spark, id_range, value_expr):
    return spark.range(*id_range, numPartitions=1).selectExpr(
        "id", f"{value_expr} AS value", "concat('0', id div 10) AS decade"
    )


def highest(df):
    return df.groupBy("id").agg(
        F.max("value").alias("value"), F.max("decade").alias("decade")
    )


def open_period_table(spark, base_dir, name="table"):
    return PeriodStore(spark, str(base_dir)).table(name, ["id"], "decade")


def test_merge_prunes_partitions_and_rewrites_only_changed_ones(spark, tmp_path):
    table = open_period_table(spark, tmp_path)
    table.store.commit(table.merging(rows(spark, (0, 40), 5), highest))
    assert (
        len(table.read().inputFiles()) == 4
        and len(table.read(["01", "09"]).inputFiles()) == 1
    )
    for expected_partitions in (["table/decade=03", "table/decade=04"], []):
        files_before = list_partition_files(tmp_path)
        table.store.commit(
            table.merging(rows(spark, (15, 42), "if(id < 38, 1, 6)"), highest)
        )
        assert find_changed_partitions(files_before, tmp_path) == expected_partitions
    assert_same_rows(
        table.read(),
        [(key, 5 if key < 38 else 6, f"0{key // 10}") for key in range(42)],
    )


def test_batch_key_range_is_pushed_down_to_scan(spark, tmp_path, capsys):
    table = open_period_table(spark, tmp_path)
    table.store.commit(table.appending(rows(spark, (0, 20), 0)))
    pruned_df = table.near(rows(spark, (17, 25), 0))
    pruned_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(id,17)" in capsys.readouterr().out
        and len(pruned_df.inputFiles()) == 1
    )
    assert_same_rows(pruned_df.select("id"), [(17,), (18,), (19,)])


def test_moved_key_is_removed_from_old_partition_even_if_it_becomes_empty(
    spark, tmp_path
):
    table = open_period_table(spark, tmp_path)
    table.store.commit(table.merging(rows(spark, (0, 0), 0), highest))
    for decade in ("00", "07"):
        moved_df = rows(spark, (0, 1), 0).withColumns(
            {"id": lit(None).cast("long"), "decade": lit(decade)}
        )
        table.store.commit(table.merging(moved_df, highest, keys_move=True))
    assert_same_rows(table.read(), [(None, 0, "07")])


def test_append_preserves_existing_files_and_drops_duplicates(spark, tmp_path):
    table = open_period_table(spark, tmp_path)
    table.store.commit(table.appending(rows(spark, (0, 12), 0)))
    files_before = list_partition_files(tmp_path)
    table.store.commit(
        table.appending(rows(spark, (5, 14), 0).union(rows(spark, (13, 14), 0)))
    )
    assert files_before < list_partition_files(tmp_path) and find_changed_partitions(
        files_before, tmp_path
    ) == ["table/decade=01"]
    assert_same_rows(table.read().select("id"), [(key,) for key in range(14)])


def test_early_commit_failure_leaves_all_tables_unchanged(spark, tmp_path):
    first_table = open_period_table(spark, tmp_path, "first")
    second_table = first_table.store.table("second", ["id"], "decade")
    first_table.store.commit(
        *(
            table.replacing(None, rows(spark, (0, 1), 0))
            for table in (first_table, second_table)
        )
    )
    failing_df = rows(spark, (1, 9), "if(id < 8, 1, raise_error('stopped'))")
    with pytest.raises(PySparkException):
        first_table.store.commit(
            first_table.replacing(None, rows(spark, (1, 2), 1)),
            second_table.replacing(None, failing_df),
        )
    for name in ("first", "second"):
        assert_same_rows(
            open_period_table(spark, tmp_path, name).read(), [(0, 0, "00")]
        )


def test_interrupted_commit_recovers_from_emptied_partition_and_truncated_journal(
    spark, tmp_path, monkeypatch
):
    def fail_during_overwrite(staged_df, path, _):
        staged_df.drop("decade").limit(0).write.parquet(
            f"{path}/decade=00", mode="overwrite"
        )
        (tmp_path / "_journal" / "1.json").write_text('{"entry": 3, "sch')
        raise ConnectionError

    table = open_period_table(spark, tmp_path)
    table.store.commit(table.merging(rows(spark, (0, 2), 0), highest))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(period_tables, "overwrite_partitions", fail_during_overwrite)
        table.store.commit(table.merging(rows(spark, (1, 3), 1), highest))
    assert_same_rows(
        open_period_table(spark, tmp_path).read().drop("decade"),
        [(0, 0), (1, 1), (2, 1)],
    )


def test_large_partitions_write_retained_rows_once_and_recover_from_partial_move(
    strained, tmp_path, monkeypatch
):
    def count_and_overwrite(
        staged_df, *args, original_overwrite=period_tables.overwrite_partitions
    ):
        rewritten_counts.append(staged_df.count())
        original_overwrite(staged_df, *args)

    def fail_after_first_move(_, source_dir, table_dir):
        first_file = next(Path(source_dir).glob("decade=00/*.parquet"))
        first_file.rename(Path(table_dir) / "decade=00" / first_file.name)
        raise ConnectionError

    table = open_period_table(strained, tmp_path)
    rewritten_counts = []
    table.store.commit(table.replacing(None, rows(strained, (0, 40), 0)))
    files_before = list_partition_files(tmp_path)
    old_df = rows(strained, (9, 12), 0).union(rows(strained, (25, 26), 0))
    monkeypatch.setattr(period_tables, "overwrite_partitions", count_and_overwrite)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(period_tables, "move_partition_files", fail_after_first_move)
        table.store.commit(table.replacing(old_df, rows(strained, (9, 12), 1)))
    expected = [
        (key, int(9 <= key < 12), f"0{key // 10}") for key in range(40) if key != 25
    ]
    assert_same_rows(open_period_table(strained, tmp_path).read(), expected)
    assert rewritten_counts == [3] and find_changed_partitions(
        files_before, tmp_path
    ) == [f"table/decade=0{n}" for n in range(3)]
