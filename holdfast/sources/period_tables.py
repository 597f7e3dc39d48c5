"""Incremental updates to period-partitioned Parquet tables using Spark's dynamic partition overwrite.

Tables use the standard Hive-style layout, such as `features/month=2022-10`, so any tool can read them. A change only
touches partitions with modified rows. Spark overwrites partitions one at a time, so a failure could leave a partition
missing or two tables inconsistent. New data is therefore staged first and recorded in a write-ahead journal, and any
pending commit is replayed the next time the store is opened. Concurrent writers to one store are not supported.

Unchanged rows in large partitions are written only once, without a shuffle: they are staged as final data files and
moved into place after the partitions have been overwritten with the new rows.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, struct
from pyspark.sql.types import StructType

from holdfast.operators.copies import deduplicate_by_key
from holdfast.operators.joins import will_be_broadcast
from holdfast.session import run_concurrently, session_settings
from holdfast.sources.sinks import overwrite_partitions, write_parquet
from holdfast.sources.storage import (
    exists,
    materialize,
    move_partition_files,
    read_json_document,
    write_json_document,
)

# Appended rows go to a subpartition of their period, keyed by the number of the commit that added them.
_BATCH = "batch"
# Opening a file costs more than writing a small one, so stop AQE from coalescing many small partitions into one task.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


class PeriodStore:
    """A directory of tables that are committed together. Opening the store completes any interrupted commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._journal = max(
            map(self._read_journal, (0, 1)), key=lambda journal: journal["entry"]
        )
        self._publish()

    @property
    def is_empty(self) -> bool:
        """Whether nothing has been committed yet. The first commit must include every table, even empty ones."""
        return not self._journal["schemas"]

    def table(self, name: str, key: Sequence[str], period: str) -> "PeriodTable":
        """Return a table with the null-safe unique `key`, partitioned by the string column `period`."""
        return PeriodTable(self, name, key, period)

    def schema(self, name: str) -> StructType:
        """Return the schema of a stored table."""
        return StructType.fromJson(self._journal["schemas"][name])

    def commit(self, *changes: "Change") -> None:
        """Apply all changes, or none of them if the job fails before they are recorded in the journal."""
        if self.is_empty:
            run_concurrently(
                self.spark, [partial(self._create, change) for change in changes]
            )
            self._record(
                schemas={
                    change.table.name: change.added.schema.jsonValue()
                    for change in changes
                }
            )
        elif pending := dict(
            filter(
                None,
                run_concurrently(
                    self.spark, [partial(self._stage, c) for c in changes]
                ),
            )
        ):
            self._record(pending=pending)
            self._publish()

    def _create(self, change: "Change") -> None:
        df = (
            change.added.withColumn(_BATCH, lit(0))
            if change.is_append
            else change.added
        )
        with session_settings(df.sparkSession, _PARALLEL_WRITE_CONF):
            write_parquet(
                df.hint("rebalance", change.table.period),
                change.table.path,
                change.partitioning,
            )

    def _stage(self, change: "Change") -> tuple[str, dict] | None:
        if not change.periods:
            return None
        name = change.table.name
        df = change.added
        writes = []
        existing_df = None if change.is_append else change.table.read(change.periods)
        stage_separately = not (change.is_append or will_be_broadcast(existing_df))
        if stage_separately:
            unchanged_df = change.kept(existing_df)
            writes.append(
                partial(
                    write_parquet,
                    unchanged_df,
                    f"{self.folder}/_staged/_kept/{name}",
                    change.partitioning,
                )
            )
        elif change.is_append:
            df = df.withColumn(_BATCH, lit(self._journal["entry"]))
        else:
            df = df.unionByName(change.kept(existing_df))
        run_concurrently(
            self.spark,
            [*writes, partial(write_parquet, df, f"{self.folder}/_staged/{name}")],
        )
        return name, {
            "partitioning": change.partitioning,
            "periods": change.periods,
            "keeps_files": stage_separately,
        }

    def _publish(self) -> None:
        def publish_table(
            name: str, partitioning: Sequence[str], periods: Sequence[str]
        ) -> None:
            staged_df = self.spark.read.parquet(f"{self.folder}/_staged/{name}")
            period = partitioning[0]
            overwrite_partitions(
                staged_df.hint("rebalance", period),
                f"{self.folder}/{name}",
                partitioning,
            )
            for empty_period in set(periods).difference(
                periods
                if _BATCH in partitioning
                else collect_distinct_periods(staged_df, period)
            ):
                write_parquet(
                    staged_df.drop(period).limit(0),
                    f"{self.folder}/{name}/{period}={empty_period}",
                )

        if pending := self._journal["pending"]:
            writes = [
                partial(publish_table, name, c["partitioning"], c["periods"])
                for name, c in pending.items()
            ]
            with session_settings(self.spark, _PARALLEL_WRITE_CONF):
                run_concurrently(self.spark, writes)
            # Update the journal before moving files: replaying the overwrite would delete any files already moved.
            self._record(
                pending={},
                moving=[
                    name
                    for name, change in pending.items()
                    if change.get("keeps_files")
                ],
            )
        if pending_moves := self._journal.get("moving"):
            for name in pending_moves:
                move_partition_files(
                    self.spark,
                    f"{self.folder}/_staged/_kept/{name}",
                    f"{self.folder}/{name}",
                )
            self._record(moving=[])

    def _record(self, **updates: dict) -> None:
        """Write a journal entry, alternating between two files so a partial write leaves the previous entry intact."""
        journal = self._journal | updates | {"entry": self._journal["entry"] + 1}
        write_json_document(
            self.spark, f"{self.folder}/_journal/{journal['entry'] % 2}.json", journal
        )
        self._journal = journal

    def _read_journal(self, slot: int) -> dict:
        try:
            return read_json_document(self.spark, f"{self.folder}/_journal/{slot}.json")
        except (FileNotFoundError, ValueError):
            return {"entry": 0, "schemas": {}, "pending": {}}


@dataclass(frozen=True)
class PeriodTable:
    """A table in a `PeriodStore`. Its methods only build changes; `PeriodStore.commit` applies them.

    Appends must not be mixed with other kinds of change on the same table.
    """

    store: PeriodStore
    name: str
    key: Sequence[str]
    period: str

    @property
    def path(self) -> str:
        """The table's root directory."""
        return f"{self.store.folder}/{self.name}"

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given periods without listing the other partition directories."""
        spark = self.store.spark
        schema = self.store.schema(self.name)
        paths = (
            [self.path]
            if periods is None
            else [f"{self.path}/{self.period}={period}" for period in periods]
        )
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[path for path in paths if exists(spark, path)]
        ).selectExpr(schema.names)

    def near(self, rows: DataFrame, in_any_period: bool = False) -> DataFrame:
        """Read candidate matches for `rows`, pruned by key range and, unless `in_any_period` is set, by partition.

        For keys that increase over time, such as IDs and timestamps, the range filter lets Parquet skip older files.
        """
        key_ranges = [
            struct(F.min(name).cast("string"), F.max(name).cast("string"))
            for name in self.key
        ]
        periods, *key_ranges = rows.agg(collect_set(self.period), *key_ranges).first()
        candidates_df = self.read(None if in_any_period else periods)
        for name, bounds in zip(self.key, key_ranges):
            low, high = (
                lit(bound).cast(rows.schema[name].dataType) for bound in bounds
            )
            candidates_df = candidates_df.where(
                col(name).between(low, high) | isnull(name)
            )
        return candidates_df

    def appending(self, records: DataFrame) -> "Change":
        """Build a change that appends deduplicated records with keys new to their period, without rewriting files."""
        new_df = materialize(deduplicate_by_key(records, self.key))
        if not self.store.is_empty:
            new_df = materialize(self.by_key(new_df, self.near(new_df), "left_anti"))
        return Change(self, new_df, is_append=True)

    def replacing(self, old_df: DataFrame | None, new_df: DataFrame) -> "Change":
        """Build a change that replaces the stored rows in `old_df` with `new_df`, skipping rows present in both."""
        if old_df is None:
            return Change(self, new_df)
        signed_df = new_df.withColumn("_sign", lit(1)).unionByName(
            old_df.withColumn("_sign", lit(-1))
        )
        diff_df = materialize(
            signed_df.groupBy(new_df.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .where("_sign != 0")
        )
        return Change(
            self,
            *(
                diff_df.where(condition).drop("_sign")
                for condition in ("_sign > 0", "_sign < 0")
            ),
        )

    def merging(
        self,
        rows: DataFrame,
        reduce: Callable[[DataFrame], DataFrame],
        keys_move: bool = False,
    ) -> "Change":
        """Build a change that upserts `rows`, combining them with the stored rows using `reduce`.

        `reduce` must return one row per key, including the period column, and accept its own output as input.
        Set `keys_move` if new rows can move a key to another period; all partitions are then searched for matches.
        """
        updates_df = materialize(reduce(rows))
        if self.store.is_empty:
            return Change(self, updates_df)
        matched_df = materialize(
            self.by_key(self.near(updates_df, keys_move), updates_df, "left_semi")
        )
        return self.replacing(matched_df, reduce(updates_df.unionByName(matched_df)))

    def by_key(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Filter `rows` with a `left_semi` or `left_anti` join against `other_df` on the table's key."""
        keys_df = other_df.select(struct(*self.key).alias("_key"))
        return rows.join(keys_df, struct(*self.key) == col("_key"), how)


@dataclass(frozen=True)
class Change:
    """The rows to insert into and delete from a table."""

    table: PeriodTable
    added: DataFrame
    removed: DataFrame | None = None
    is_append: bool = False

    @property
    def partitioning(self) -> list[str]:
        """The table's partition columns."""
        return [self.table.period, _BATCH] if self.is_append else [self.table.period]

    @property
    def differences(self) -> DataFrame:
        """The union of the inserted and deleted rows."""
        return (
            self.added if self.removed is None else self.added.unionByName(self.removed)
        )

    @cached_property
    def periods(self) -> list[str]:
        """The periods affected by this change."""
        return collect_distinct_periods(self.differences, self.table.period)

    def rows_after(self, periods: Collection[str]) -> DataFrame:
        """Return the rows that the given periods will contain after this change is committed."""
        added_df = self.added.where(col(self.table.period).isin(list(periods)))
        return (
            added_df
            if self.table.store.is_empty
            else added_df.unionByName(self.kept(self.table.read(periods)))
        )

    def kept(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows of `existing_df` that this change does not delete or replace."""
        return (
            existing_df
            if self.removed is None
            else self.table.by_key(existing_df, self.removed, "left_anti")
        )


def collect_distinct_periods(rows: DataFrame, period: Column | str) -> list[str]:
    """Collect the sorted distinct periods. The result size is bounded by the date range, not the row count."""
    return sorted(value for (value,) in rows.select(period).distinct().collect())
