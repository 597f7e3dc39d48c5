"""Skew-resistant ordered window operations.

A Spark window sorts all rows of a key in one task. `OrderedGroups` uses plain windows for small groups. Large
groups are range-partitioned by their sort order, the windows run within each range, and each range receives
carry-over state from the others: a subtotal, the last non-null value, or the last few rows. Only groups that span
a partition boundary need this state, so its size is bounded by the number of shuffle partitions, not by the data
volume. Both strategies produce the same results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from holdfast.functions.arithmetic import ColumnLike, as_column
from holdfast.operators.lookback import Lookback
from holdfast.operators.reshape import union_by_name
from holdfast.operators.skew import HotKeys, hot_keys, salt_count_for_key
from holdfast.session import get_shuffle_partitions
from holdfast.sources.storage import materialize

_GROUP, _RANGE = "_group", "_range"
_UNBOUNDED_PRECEDING = Window.unboundedPreceding
_UNBOUNDED_FOLLOWING = Window.unboundedFollowing

NamedColumns = Mapping[str, Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a key and sorted within each group, ascending with nulls first.

    The sort order must be unique within a key. Null is a valid key. Each transformation returns a new
    instance for chaining; `rows` returns the resulting DataFrame.
    """

    _parts: Sequence["_WholeGroups | _CutGroups"]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[ColumnLike],
        skewed_keys: HotKeys | None = None,
    ) -> Self:
        """Build from many, mostly small groups, range-partitioning only the `skewed_keys`.

        Detecting them evaluates `df`. If that is expensive, pass the hot keys of its source table.
        """
        skewed_keys = hot_keys(df, key) if skewed_keys is None else skewed_keys
        if not skewed_keys:
            return cls([_WholeGroups(df, key, order)])
        df = materialize(df)
        is_hot = salt_count_for_key(key, skewed_keys) > 1
        return cls(
            [
                _WholeGroups(df.where(~is_hot), key, order),
                _RangePartitionedGroups.cut(df.where(is_hot), key, order),
            ]
        )

    @classmethod
    def of_pieces(
        cls, df: DataFrame, key: Sequence[str], piece: str, order: Sequence[ColumnLike]
    ) -> Self:
        """Build from rows bucketed by key and the salt column `piece` from `with_salt`. Only hot keys are shuffled."""
        hot_df = df.where(col(piece) > 0)
        small_groups = _WholeGroups(df.where(col(piece) == 0), [*key, piece], order)
        return cls(
            [small_groups]
            if hot_df.isEmpty()
            else [small_groups, _RangePartitionedGroups.cut(hot_df, key, order)]
        )

    @classmethod
    def in_ranges(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[ColumnLike]
    ) -> Self:
        """Range-partition all groups. Use when groups grow with the data; an empty `key` orders the whole table."""
        return cls([_RangePartitionedGroups.cut(df, key, order)])

    @property
    def rows(self) -> DataFrame:
        """The resulting DataFrame, with every column added so far."""
        return union_by_name(self.parts)

    @property
    def parts(self) -> list[DataFrame]:
        """The result as separate DataFrames: unsplit groups first, if any, then range-partitioned groups."""
        return [part.df.drop(_GROUP, _RANGE) for part in self._parts]

    def derive(self, **columns: Column) -> Self:
        """Add columns computed from row-level expressions."""
        return self._then(lambda part: replace(part, df=part.df.withColumns(columns)))

    def drop(self, *columns: str) -> Self:
        """Drop columns that later steps don't need."""
        return self._then(lambda part: replace(part, df=part.df.drop(*columns)))

    def where(self, condition: Column) -> Self:
        """Filter rows. Later steps see only the rows that match."""
        return self._then(lambda part: replace(part, df=part.df.where(condition)))

    def look_back(self, **columns: Lookback) -> Self:
        """Add lags, changes and rolling sums."""
        return self._then(lambda part: part.look_back(columns))

    def running_sums(
        self, values: Mapping[str, ColumnLike], totals: Mapping[str, str] | None = None
    ) -> Self:
        """Add cumulative sums that include the current row, treating nulls as 0.

        `totals` maps a running sum's name to an additional output column that holds the group total.
        """
        terms = {name: coalesce(value, lit(0)) for name, value in values.items()}
        return self._then(lambda part: part.running_sums(terms, totals or {}))

    def numbered(self, row_number_col: str, size: str | None = None) -> Self:
        """Add each row's 1-based row number within its group and, optionally, the group size."""
        return self.running_sums(
            {row_number_col: lit(1)}, {row_number_col: size} if size else None
        )

    def forward_fill(self, **values: ColumnLike) -> Self:
        """Add columns with nulls replaced by the previous non-null value in the group."""
        return self._then(lambda part: part.fill(values, backward=False))

    def backward_fill(self, **values: ColumnLike) -> Self:
        """Add columns with nulls replaced by the next non-null value in the group."""
        return self._then(lambda part: part.fill(values, backward=True))

    def summarized(self, **aggregates: Column) -> Self:
        """Add group-level aggregates, such as `F.avg("x")`, to every row of the group."""
        return self._then(lambda part: part.summarize(aggregates))

    def _then(self, transform: Callable) -> Self:
        return replace(self, _parts=[transform(part) for part in self._parts])


@dataclass(frozen=True)
class _WholeGroups:
    """Groups that fit in one task and use plain Spark windows."""

    df: DataFrame
    key: Sequence[str]
    order: Sequence[ColumnLike]

    def look_back(self, columns: Mapping[str, Lookback]) -> Self:
        window = _ordered_window(self.key, self.order)
        return self._add(
            {name: column.over(window) for name, column in columns.items()}
        )

    def running_sums(self, terms: NamedColumns, totals: Mapping[str, str]) -> Self:
        window = _ordered_window(self.key, self.order)
        running_window = window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
        group_window = window.rowsBetween(_UNBOUNDED_PRECEDING, _UNBOUNDED_FOLLOWING)
        return self._add(
            {name: F.sum(term).over(running_window) for name, term in terms.items()}
            | {
                total: F.sum(terms[name]).over(group_window)
                for name, total in totals.items()
            }
        )

    def fill(self, values: Mapping[str, ColumnLike], backward: bool) -> Self:
        fill_window = _ordered_window(self.key, self.order, backward).rowsBetween(
            _UNBOUNDED_PRECEDING, 0
        )
        return self._add(
            {
                name: last(value, ignorenulls=True).over(fill_window)
                for name, value in values.items()
            }
        )

    def summarize(self, aggregates: NamedColumns) -> Self:
        group_window = Window.partitionBy(*self.key)
        return self._add(
            {name: value.over(group_window) for name, value in aggregates.items()}
        )

    def _add(self, columns: dict[str, Column]) -> Self:
        return replace(self, df=self.df.withColumns(columns))


@dataclass(frozen=True)
class _RangePartitionedGroups:
    """Range-partitioned groups. Windows run per range and are then corrected with state from the other ranges."""

    df: DataFrame
    order: Sequence[ColumnLike]
    has_task_per_range: bool = False

    @classmethod
    def cut(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[ColumnLike]
    ) -> Self:
        partition_cols = {
            _GROUP: struct(*key) if key else lit(0),
            _RANGE: spark_partition_id(),
        }
        # Spark recomputes the range boundaries for each job. Materialize to keep them stable in later passes.
        return cls(
            materialize(
                df.repartitionByRange(*key, *order).withColumns(partition_cols)
            ),
            order,
        )

    def look_back(self, columns: Mapping[str, Lookback]) -> Self:
        overlap_df = self._lead_in(
            max(1, *(column.reach for column in columns.values()))
        )
        padded = replace(
            self,
            df=union_by_name([self.df.withColumn("_own", lit(True)), overlap_df]),
            has_task_per_range=False,
        )
        result_df = padded._per_range().look_back(columns).df.where("_own").drop("_own")
        return replace(self, df=result_df, has_task_per_range=True)

    def running_sums(self, terms: NamedColumns, totals: Mapping[str, str]) -> Self:
        preceding_ranges = _cross_range_window(-1)
        all_ranges = _cross_range_window(_UNBOUNDED_FOLLOWING)
        offsets = {name: F.sum(name).over(preceding_ranges) for name in terms}
        offsets |= {
            total: F.sum(name).over(all_ranges) - col(name)
            for name, total in totals.items()
        }
        carry_df = self._hand_over(
            {name: F.sum(term) for name, term in terms.items()}, offsets
        )
        corrected_cols = {
            name: expr(f"`{name}` + coalesce(_others.`{name}`, 0)") for name in offsets
        }
        return self._correct(
            self._per_range().running_sums(terms, totals), carry_df, corrected_cols
        )

    def fill(self, values: Mapping[str, ColumnLike], backward: bool) -> Self:
        boundary_agg = min_by if backward else max_by
        sort_key = struct(*self.order)
        carry_df = self._hand_over(
            {
                name: boundary_agg(value, when(isnotnull(value), sort_key))
                for name, value in values.items()
            },
            {
                name: last(name, ignorenulls=True).over(
                    _cross_range_window(-1, backward)
                )
                for name in values
            },
        )
        corrected_cols = {name: coalesce(name, col("_others")[name]) for name in values}
        return self._correct(
            self._per_range().fill(values, backward), carry_df, corrected_cols
        )

    def summarize(self, aggregates: NamedColumns) -> Self:
        summary = when(F.min(_RANGE) < F.max(_RANGE), _named_struct(aggregates)).alias(
            "_others"
        )
        group_aggs = col("_others")
        corrected_cols = {
            name: when(group_aggs.isNull(), col(name)).otherwise(group_aggs[name])
            for name in aggregates
        }
        return self._correct(
            self._per_range().summarize(aggregates),
            self.df.groupBy(_GROUP).agg(summary),
            corrected_cols,
        )

    def _per_range(self) -> _WholeGroups:
        """Treat each (group, range) pair as its own group.

        Repartitions by range ID because hash partitioning would put several ranges in the same task.
        """
        df = self.df
        if not self.has_task_per_range:
            df = df.repartitionById(get_shuffle_partitions(df.sparkSession), _RANGE)
        return _WholeGroups(df, [_GROUP, _RANGE], self.order)

    def _hand_over(
        self, range_aggs: NamedColumns, carry_exprs: NamedColumns
    ) -> DataFrame:
        """Return the carry-over state for each group and range, which is null if the group has only one range."""
        summaries_df = self.df.groupBy(_GROUP, _RANGE).agg(
            *[value.alias(name) for name, value in range_aggs.items()]
        )
        spans_ranges = count("*").over(_cross_range_window(_UNBOUNDED_FOLLOWING)) > 1
        return summaries_df.select(
            _GROUP,
            _RANGE,
            when(spans_ranges, _named_struct(carry_exprs)).alias("_others"),
        )

    def _correct(
        self,
        per_range: _WholeGroups,
        carry_df: DataFrame,
        corrected_cols: dict[str, Column],
    ) -> Self:
        # Safe to broadcast: only a range's first and last group can span a boundary, so at most two rows per range.
        broadcast_df = broadcast(carry_df.where(isnotnull("_others")))
        joined_df = per_range.df.join(
            broadcast_df, carry_df.drop("_others").columns, "left"
        )
        return replace(
            self,
            df=joined_df.withColumns(corrected_cols).drop("_others"),
            has_task_per_range=True,
        )

    def _lead_in(self, reach: int) -> DataFrame:
        """Return the overlap rows for each range: copies of the preceding `reach` rows of the same group."""
        reverse_row_number = row_number().over(
            _ordered_window([_GROUP, _RANGE], self.order, backward=True)
        )
        tail_df = self.df.withColumn("_from_end", reverse_row_number).where(
            col("_from_end") <= reach
        )
        # A range can have fewer than `reach` rows, so one row may be copied into several later ranges.
        following_window = _ordered_window([_GROUP], self.order).rowsBetween(1, reach)
        later_ranges = array_except(
            collect_set(_RANGE).over(following_window), array(_RANGE)
        )
        overlap_df = tail_df.withColumn("_later", later_ranges).withColumn(
            _RANGE, explode("_later")
        )
        return materialize(overlap_df.drop("_from_end", "_later"))


def _named_struct(columns: NamedColumns) -> Column:
    return struct(*[value.alias(name) for name, value in columns.items()])


def _ordered_window(
    key: Sequence[str], order: Sequence[ColumnLike], backward: bool = False
) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(
        *[as_column(column).desc() if backward else column for column in order]
    )


def _cross_range_window(frame_end: int, backward: bool = False) -> WindowSpec:
    return _ordered_window([_GROUP], [_RANGE], backward).rowsBetween(
        _UNBOUNDED_PRECEDING, frame_end
    )
