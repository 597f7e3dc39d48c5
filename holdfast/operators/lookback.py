"""Window expressions over the current row and a bounded number of preceding rows, for `OrderedGroups.look_back`.

Offsets are in rows, not calendar periods, so missing or duplicate periods shift them.
"""

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, try_divide, when

from holdfast.functions.arithmetic import ColumnLike, as_column, flag


class Lookback(NamedTuple):
    """A window expression that reads at most `reach` preceding rows."""

    reach: int
    over: Callable[[WindowSpec], Column]


def lag(value: ColumnLike, offset: int = 1, default: Any = None) -> Lookback:
    """Return the value `offset` rows earlier, or `default` if there is no such row."""
    return Lookback(offset, lambda window: F.lag(value, offset, default).over(window))


def _compare_with_previous(
    value: ColumnLike, compare: Callable[[Column, Column], Column]
) -> Lookback:
    return Lookback(
        1, lambda window: compare(as_column(value), F.lag(value).over(window))
    )


def period_delta(value: ColumnLike) -> Lookback:
    """Return the difference from the previous row: null if the current value is null, else 0 if the previous is."""
    return _compare_with_previous(
        value, lambda current, previous: current - coalesce(previous, current)
    )


def pct_change(value: ColumnLike) -> Lookback:
    """Return the fractional change from the previous row, or null if the previous value is zero or either is null."""
    return _compare_with_previous(
        value, lambda current, previous: try_divide(current, previous) - 1
    )


def change_flag(value: ColumnLike) -> Lookback:
    """Return 1 if the previous value is non-null and the current value is different or null."""
    return _compare_with_previous(
        value,
        lambda current, previous: flag(
            previous.isNotNull() & ~previous.eqNullSafe(current)
        ),
    )


def run_start_flag(value: ColumnLike) -> Lookback:
    """Return 1 on the first row of each run of equal values. Each null counts as a separate run."""
    return _compare_with_previous(
        value, lambda current, previous: 1 - flag(current == previous)
    )


def rolling_sum(value: ColumnLike, window_size: int, min_rows: int = 1) -> Lookback:
    """Sum the last `window_size` rows, including the current one. Null with fewer than `min_rows` non-null values."""

    def sum_over(window: WindowSpec) -> Column:
        frame = window.rowsBetween(1 - window_size, 0)
        total = F.sum(value).over(frame)
        return (
            total
            if min_rows == 1
            else when(count(value).over(frame) >= min_rows, total)
        )

    return Lookback(window_size - 1, sum_over)
