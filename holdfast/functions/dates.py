"""Month keys, ages and calendar features, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    datediff,
    dayofmonth,
    lit,
    quarter,
    substring_index,
    weekday,
    when,
)

from holdfast.functions.arithmetic import ColumnLike, as_column, flag

DAYS_PER_YEAR = 365.25


def month_key(date_col: ColumnLike, offset: int = 0) -> Column:
    """Format a date as `yyyy-MM`, shifted by `offset` months."""
    date_col = add_months(date_col, offset) if offset else as_column(date_col)
    return substring_index(date_col.cast("string"), "-", 2)


def period_key(year: ColumnLike, month: ColumnLike) -> Column:
    """Format a year and a month number as `yyyy-MM`, or return null if either is null."""
    month = as_column(month)
    return concat(
        as_column(year), when(month.between(0, 9), "-0").otherwise("-"), month
    )


def month_index(date_col: ColumnLike) -> Column:
    """Return a sequential month number, so that gaps in a time series are preserved."""
    return F.year(date_col) * 12 + F.month(date_col)


def years_elapsed(start: ColumnLike, as_of: date) -> Column:
    """Return the fractional years from `start` to `as_of`, using the average year length."""
    return datediff(lit(as_of), start) / DAYS_PER_YEAR


def calendar_parts(timestamp: ColumnLike, as_of: date) -> dict[str, Column]:
    """Extract calendar features from a date or local timestamp. `days_since` is full days to the start of `as_of`."""
    timestamp = as_column(timestamp).cast("timestamp_ntz")
    date_col = timestamp.cast("date")
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "quarter": quarter(date_col),
        "day_of_week": weekday(date_col),
        "day_of_month": dayofmonth(date_col),
        "days_since": datediff(lit(as_of), date_col)
        - flag(timestamp > date_col.cast("timestamp_ntz")),
        "is_weekend": flag(weekday(date_col) >= 5),
        "is_month_end": flag(dayofmonth(date_col) > 25),
        "is_quarter_end": flag(F.month(date_col).isin(3, 6, 9, 12)),
    }
