"""Arithmetic expressions that behave the same with ANSI mode on or off."""

import json
import math
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    covar_pop,
    from_json,
    greatest,
    least,
    lit,
    map_from_arrays,
    nullif,
    signum,
    stddev_pop,
    try_divide,
    try_element_at,
    var_samp,
    when,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def finite_or_null(value: ColumnLike) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, as_column(value))


def signed_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide two columns, returning signed infinity for nonzero / 0 and null for 0 / 0."""
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    return when(
        (divisor == 0) & (dividend != 0), signum(dividend) * math.inf
    ).otherwise(try_divide(dividend, divisor))


def integer_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the integer quotient, exact for counts of any size, or null if the denominator is zero."""
    return call_function(
        "div", as_column(numerator), nullif(as_column(denominator), lit(0))
    )


def percent(count: ColumnLike, total: ColumnLike) -> Column:
    """Return 100 * count / total, rounded half-even to two decimal places.

    Rounding uses integer arithmetic, because floating-point error can push an exact tie
    in either direction.
    """
    scaled = as_column(count).cast("long") * 10_000
    total = as_column(total)
    hundredths = integer_divide(scaled, total)
    rounds_up = 2 * (scaled - hundredths * total) + hundredths % 2 > total
    return (hundredths + flag(rounds_up)) / 100


def annualize_loss_rate(monthly_rate: ColumnLike) -> Column:
    """Compound a monthly loss rate over twelve months and return it as a percentage."""
    return 100 * (1 - F.pow(1 - as_column(monthly_rate), 12))


def constant_array(values: Iterable[Any]) -> Column:
    """Build an array literal. Strings and numbers go to the JVM in one call, whereas `lit` makes several per element."""
    values = list(values)
    value_types = {type(value) for value in values if value is not None} or {str}
    if value_types == {int}:
        element_type = (
            "int" if all(abs(value or 0) < 2**31 for value in values) else "long"
        )
    elif value_types in ({str}, {float}):
        element_type = "string" if value_types == {str} else "double"
    else:
        return lit(values)
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def decode(code: ColumnLike, labels: Mapping[Any, Any]) -> Column:
    """Map codes to labels using a small lookup table. Unknown codes map to null."""
    if not labels:
        return lit(None).cast("string")
    lookup = map_from_arrays(constant_array(labels), constant_array(labels.values()))
    return try_element_at(lookup, as_column(code))


def has_multiple_values(value: ColumnLike) -> Column:
    """Aggregate: whether a group has at least two distinct values. Rounding error makes variance unreliable for this."""
    return is_true(F.min(value) < F.max(value))


def variance(value: ColumnLike) -> Column:
    """Aggregate: the sample variance, exactly 0 for a constant group and null for fewer than two values."""
    return when(has_multiple_values(value), var_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def pearson_correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Aggregate: the Pearson correlation over rows where both values are non-null; null if either is constant."""
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        greatest(lit(-1.0), least(correlation, lit(1.0))),
    )
