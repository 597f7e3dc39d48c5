"""Tail probabilities and special functions, mostly backed by the Commons Math library that ships with Spark."""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    get,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    try_reflect,
    when,
)

from holdfast.functions.arithmetic import ColumnLike, as_column, constant_array

# Above this, the beta function's argument is so close to 1 that it loses precision, so a normal approximation is used.
_LARGE_DEGREES_OF_FREEDOM = 1_000_000
# Above this, three terms of the digamma function's asymptotic series are accurate to double precision.
_DIGAMMA_TABLE_SIZE = 64
_EULER_GAMMA = 0.5772156649015329


def _apply_special_function(qualified_name: str, *args: Column) -> Column:
    class_name, method_name = qualified_name.split(".")
    double_args = [arg.cast("double") for arg in args]
    result = try_reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method_name),
        *double_args,
    )
    return result.cast("double")


def normal_cdf(z: ColumnLike) -> Column:
    """Return the standard normal CDF at `z`."""
    return _apply_special_function("Erf.erfc", -as_column(z) / math.sqrt(2)) / 2


def chi_square_sf(statistic: ColumnLike, dof: ColumnLike) -> Column:
    """Return the chi-square survival function (upper-tail probability) with `dof` degrees of freedom."""
    return _apply_special_function(
        "Gamma.regularizedGammaQ", as_column(dof) / 2, as_column(statistic) / 2
    )


def t_two_sided_p_value(statistic: ColumnLike, dof: ColumnLike) -> Column:
    """Return the two-sided p-value of a Student's t statistic with `dof` degrees of freedom."""
    t, dof = as_column(statistic), as_column(dof)
    exact_p_value = _apply_special_function(
        "Beta.regularizedBeta", try_divide(dof, dof + t * t), dof / 2, lit(0.5)
    )
    z_score = sqrt((dof - 0.5) * log1p(try_divide(t * t, dof)))
    return when(dof > _LARGE_DEGREES_OF_FREEDOM, 2 * normal_cdf(-z_score)).otherwise(
        exact_p_value
    )


def t_pdf(statistic: ColumnLike, dof: ColumnLike) -> Column:
    """Return the Student's t density at the statistic, with `dof` degrees of freedom."""
    t, dof = as_column(statistic), as_column(dof)
    log_normalizer = (
        _apply_special_function("Beta.logBeta", dof / 2, lit(0.5)) + log(dof) / 2
    )
    return exp(-(dof + 1) / 2 * log1p(try_divide(t * t, dof)) - log_normalizer)


def digamma(count: ColumnLike) -> Column:
    """Return the digamma function of a positive integer."""
    count = as_column(count)
    lookup = constant_array(
        accumulate(
            (1 / n for n in range(1, _DIGAMMA_TABLE_SIZE)), initial=-_EULER_GAMMA
        )
    )
    inv_square = F.pow(count, -2)
    series = (
        log(count)
        - 0.5 / count
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    return when(
        count <= _DIGAMMA_TABLE_SIZE, get(lookup, count.cast("int") - 1)
    ).otherwise(series)
