"""Strict string parsers. Malformed values become null instead of failing the job."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, when

from holdfast.functions.arithmetic import ColumnLike, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_PATTERN = r"([01]\d|2[0-3])"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a plain decimal such as `-12.50`. Formats such as `$12`, `1,200` and `1e3` return null."""
    return _null_unless_matches(trim(text), r"[+-]?\d+(\.\d+)?").try_cast("double")


def parse_integer(text: ColumnLike) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return _null_unless_matches(trim(text), r"[+-]?\d+").try_cast("long")


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp, or a valid `yyyy-MM-dd` date as midnight."""
    return _null_unless_matches(
        trim(text), rf"{_DATE_PATTERN}( {_HOUR_PATTERN}:[0-5]\d:[0-5]\d)?"
    ).try_cast("timestamp_ntz")


def parse_request_date(text: ColumnLike) -> Column:
    """The date of a real time written like `2022-03-01-10.11.12.123456`."""
    timestamp_text = _null_unless_matches(
        as_column(text), rf"{_DATE_PATTERN}-{_HOUR_PATTERN}\.[0-5]\d\.[0-5]\d\.\d{{6}}"
    )
    return substring_index(timestamp_text, "-", 3).try_cast("date")


# Maps each type name allowed in a config to its Spark type and string parser.
CONVERSIONS: dict[str, tuple[str, Callable[[ColumnLike], Column]]] = {
    "str": ("string", as_column),
    "float": ("double", parse_decimal),
    "int": ("long", parse_integer),
    "bool": ("boolean", lambda text: trim(text).try_cast("boolean")),
    "date": ("date", lambda text: parse_timestamp(text).cast("date")),
    "datetime": ("timestamp_ntz", parse_timestamp),
}
