"""Trend and seasonal forecasts for any number of monthly time series, fitted in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    covar_pop,
    explode,
    expr,
    get,
    max_by,
    posexplode,
    sort_array,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
)

from holdfast.functions.arithmetic import constant_array, has_multiple_values
from holdfast.functions.dates import month_index


def _fit(series: DataFrame, key: str) -> DataFrame:
    """Compute each series' last observation, least-squares trend and latest value per calendar month."""
    month = month_index("ds")
    last_value = max_by("y", "ds")
    slope = try_divide(covar_pop(month, "y"), var_pop(month))
    last_fitted_value = avg("y") + slope * (F.max(month) - avg(month))
    seasonal_values = [
        expr(f"max_by(y, ds) FILTER (WHERE month(ds) = {month_number})")
        for month_number in range(1, 13)
    ]
    return (
        series.dropna(subset=["ds", "y"])
        .groupBy(key)
        .agg(
            trunc(F.max("ds"), "month").alias("last_month"),
            last_value.alias("last_actual"),
            when(has_multiple_values("y"), last_fitted_value)
            .otherwise(last_value)
            .alias("level"),
            when(has_multiple_values("y"), slope).otherwise(0.0).alias("slope"),
            array(*seasonal_values).alias("seasons"),
        )
    )


def forecast_series(series: DataFrame, key: str, horizon: int = 24) -> DataFrame:
    """Forecast `horizon` months ahead, given one row per `key` and month `ds` with the value `y`.

    Each forecast starts after its series' last month. `trend` extrapolates a least-squares fit on calendar time, so
    gaps are accounted for. `seasonal` is the latest value for the same calendar month, falling back to the last value.
    """
    ds = add_months("last_month", col("step"))
    return (
        _fit(series, key)
        .withColumn("step", explode(constant_array(range(1, horizon + 1))))
        .select(
            key,
            "step",
            ds.alias("ds"),
            (col("level") + col("slope") * col("step")).alias("trend"),
            coalesce(get("seasons", F.month(ds) - 1), "last_actual").alias("seasonal"),
        )
    )


def forecast_summary(series: DataFrame, key: str, horizon: int = 24) -> DataFrame:
    """Return the trend forecast for the first month of each forecast quarter, with the change over the full horizon."""
    change = col("level") + col("slope") * horizon - col("last_actual")
    return (
        _fit(series, key)
        .select(
            "*",
            posexplode(constant_array(range(1, horizon + 1, 3))).alias(
                "position", "step"
            ),
        )
        .select(
            key,
            (col("position") + 1).alias("quarter"),
            add_months("last_month", col("step")).alias("ds"),
            (col("level") + col("slope") * col("step")).alias("forecast"),
            "last_actual",
            change.alias("change"),
            when(change > 0, "increase").otherwise("decrease").alias("direction"),
        )
    )


def forecast_records(
    forecast: DataFrame,
    key: str | list[str],
    methods: Sequence[str] = ("trend", "seasonal"),
) -> DataFrame:
    """Return one row per series, with an array of (date, value) structs per method, rounded to two decimals."""

    def collect_points(method: str) -> Column:
        point = struct(col("ds").alias("date"), bround(method, 2).alias("value"))
        return sort_array(collect_list(point)).alias(method)

    return forecast.groupBy(key).agg(*map(collect_points, methods))
