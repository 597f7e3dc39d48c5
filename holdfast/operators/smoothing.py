"""Additive Holt-Winters forecasts for any number of monthly series, with parameters tuned by rolling-origin backtests.

Input rows have a `key`, a date `ds` and a value `y`; multiple values in one month are averaged. Monthly series are
short enough to fit in one array, over which Spark evaluates the recurrence with `aggregate`. Each combination of
series, forecast origin and candidate model is a separate row.
"""

from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    covar_pop,
    get,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
    trunc,
    try_divide,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from holdfast.functions.arithmetic import constant_array
from holdfast.functions.dates import month_index
from holdfast.session import get_shuffle_partitions

_MONTHS_PER_YEAR = 12
# Errors that differ by at most this fraction of a series' largest absolute value are treated as tied.
_TIE_TOLERANCE = 1e-9


class SmoothingParams(NamedTuple):
    """Error-correction weights for the level (`alpha`), slope (`beta`) and seasonal component (`gamma`)."""

    alpha: float
    beta: float
    gamma: float


SETTINGS_GRID = tuple(
    map(SmoothingParams._make, product((0.2, 0.5, 0.8), (0.01, 0.1), (0.05, 0.2)))
)


def backtest_series(
    series: DataFrame,
    key: Sequence[str],
    grid: Sequence[SmoothingParams] = SETTINGS_GRID,
    months_ahead: int = 3,
) -> DataFrame:
    """Return the number of test `points`, mean absolute error and `is_chosen` flag per series and `candidate`.

    The candidates are one `smoothing` model per parameter set in the grid, followed by the `trend` and `seasonal`
    methods of `forecast_series` as baselines. After a series' first year, each observed month is a forecast origin at
    which all are refitted and forecast `months_ahead`. The best smoothing candidate is chosen; ties go to the first.
    """
    t, y = col("t"), col("y")
    time_window = Window.partitionBy(*key).orderBy(t)
    series_window = Window.partitionBy(*key)
    expanding_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    is_origin = t >= F.min(t).over(expanding_window) + _MONTHS_PER_YEAR
    slope = zeroifnull(
        try_divide(
            covar_pop(t, y).over(expanding_window), var_pop(t).over(expanding_window)
        )
    )
    origin_columns = {
        "ahead": when(
            is_origin,
            collect_list(struct(t, y)).over(time_window.rangeBetween(1, months_ahead)),
        ),
        "line_slope": slope,
        "line_level": avg(y).over(expanding_window)
        + slope * (t - avg(t).over(expanding_window)),
    }

    def sum_abs_errors(forecast: Callable[[Column], Column]) -> Column:
        return aggregate(
            "ahead",
            lit(0.0),
            lambda acc, point: acc + F.abs(point.y - forecast(point.t)),
        )

    def forecast_seasonal_naive(month: Column) -> Column:
        return coalesce(try_element_at(_same_month_points(month), lit(-1)).y, y)

    method = col("method")
    num_points = zeroifnull(array_size("ahead"))
    errors = (
        when(num_points == 0, 0.0)
        .when(
            method == "trend",
            sum_abs_errors(
                lambda month: col("line_level") + col("line_slope") * (month - t)
            ),
        )
        .when(method == "seasonal", sum_abs_errors(forecast_seasonal_naive))
        .otherwise(
            _apply_smoothing(
                lambda state: sum_abs_errors(
                    lambda month: _forecast_from_state(state, month)
                )
            )
        )
    )
    scores = (
        _with_expanding_history(series, key)
        .withColumns(origin_columns)
        .select("*", inline(_candidate_models(grid)))
        .groupBy(*key, "candidate", "method", *SmoothingParams._fields)
        .agg(
            F.sum(num_points).alias("points"),
            try_divide(F.sum(errors), F.sum(num_points)).alias("mae"),
            F.max(F.abs(y)).alias("scale"),
        )
    )
    min_mae = F.min(when(method == "smoothing", col("mae"))).over(series_window)
    best_candidate = F.min(when(col("is_best"), col("candidate"))).over(series_window)
    return (
        scores.withColumn(
            "is_best", F.abs(col("mae") - min_mae) <= _TIE_TOLERANCE * col("scale")
        )
        .withColumn("is_chosen", col("candidate") == coalesce(best_candidate, lit(1)))
        .drop("is_best", "scale")
    )


def smoothing_forecast(
    series: DataFrame, key: Sequence[str], params: DataFrame, horizon: int = 24
) -> DataFrame:
    """Return each series' `forecast` for every future `step` and month `ds`, using its row of `params`.

    `params` has the key columns, `alpha`, `beta` and `gamma`, like the chosen rows of `backtest_series`.
    """
    is_last = lead("t").over(Window.partitionBy(*key).orderBy("t")).isNull()
    full_history = (
        _with_expanding_history(series, key)
        .withColumn("is_last", is_last)
        .where("is_last")
    )
    series_params = params.select(
        struct(*key).alias("_series"), *SmoothingParams._fields
    )
    steps = constant_array(range(1, horizon + 1))
    forecasts = _apply_smoothing(
        lambda state: transform(
            steps, lambda step: _forecast_from_state(state, state.t + step)
        )
    )
    step = col("pos") + 1
    return (
        full_history.join(series_params, struct(*key) == col("_series"))
        .select(
            *key,
            "ds",
            *SmoothingParams._fields,
            posexplode(forecasts).alias("pos", "forecast")
        )
        .select(
            *key,
            step.alias("step"),
            add_months("ds", step).alias("ds"),
            "forecast",
            *SmoothingParams._fields
        )
    )


def _candidate_models(grid: Sequence[SmoothingParams]) -> Column:
    models = [
        *(("smoothing", params) for params in grid),
        ("trend", [None] * 3),
        ("seasonal", [None] * 3),
    ]

    def build_candidate(
        candidate_id: int, method: str, params: Sequence[float | None]
    ) -> Column:
        param_columns = [
            lit(value).cast("double").alias(name)
            for name, value in zip(SmoothingParams._fields, params)
        ]
        return struct(
            lit(candidate_id).alias("candidate"),
            lit(method).alias("method"),
            *param_columns
        )

    return array(
        *[
            build_candidate(candidate_id, *model)
            for candidate_id, model in enumerate(models, 1)
        ]
    )


def _with_expanding_history(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each observed month `t` with its history (`known`) and `first_slope`, the mean year-over-year change / 12."""
    time_window = Window.partitionBy(*key).orderBy("t")
    expanding_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    monthly = series.dropna(subset=["ds", "y"]).groupBy(
        *key, trunc("ds", "month").alias("ds")
    )
    return (
        monthly.agg(avg(col("y").cast("double")).alias("y"))
        # There are few rows but each is expensive to process, so stop Spark from coalescing the small partitions.
        .repartition(get_shuffle_partitions(series.sparkSession), *key)
        .withColumn("t", month_index("ds"))
        .withColumn(
            "change",
            col("y")
            - F.max("y").over(
                time_window.rangeBetween(-_MONTHS_PER_YEAR, -_MONTHS_PER_YEAR)
            ),
        )
        .withColumn("known", collect_list(struct("t", "y")).over(expanding_window))
        .withColumn(
            "first_slope",
            zeroifnull(avg("change").over(expanding_window)) / _MONTHS_PER_YEAR,
        )
    )


def _same_month_points(month: Column) -> Column:
    """Return the historical points in the same calendar month as `month`."""
    return F.filter("known", lambda point: (point.t - month) % _MONTHS_PER_YEAR == 0)


def _state_struct(
    month: Column, level: Column, slope: Column, seasonals: Column
) -> Column:
    return struct(
        month.alias("t"),
        level.alias("level"),
        slope.alias("slope"),
        seasonals.alias("seasons"),
    )


def _project_trend(state: Column, month: Column) -> Column:
    return state.level + (month - state.t) * state.slope


def _forecast_from_state(state: Column, month: Column) -> Column:
    return _project_trend(state, month) + get(
        state.seasons, pmod(month, _MONTHS_PER_YEAR)
    )


def _apply_smoothing(finish: Callable[[Column], Column]) -> Column:
    """Run Holt-Winters over the history and apply `finish` to the final state. Missing months only advance the level."""
    first = col("known")[0]
    slope = col("first_slope")

    def init_seasonal(month: Column) -> Column:
        detrended = transform(
            _same_month_points(month),
            lambda point: point.y - (first.y + slope * (point.t - first.t)),
        )
        return zeroifnull(get(detrended, 0))

    def update_state(state: Column, point: Column) -> Column:
        error = point.y - _forecast_from_state(state, point.t)
        index = pmod(point.t, _MONTHS_PER_YEAR)
        seasonal = get(state.seasons, index) + col("gamma") * error
        seasonals = concat(
            F.slice(state.seasons, 1, index),
            array(seasonal),
            F.slice(state.seasons, index + 2, _MONTHS_PER_YEAR),
        )
        level = _project_trend(state, point.t) + col("alpha") * error
        return _state_struct(
            point.t, level, state.slope + col("beta") * error, seasonals
        )

    initial_state = _state_struct(
        first.t - 1,
        first.y - slope,
        slope,
        transform(constant_array(range(_MONTHS_PER_YEAR)), init_seasonal),
    )
    return aggregate("known", initial_state, update_state, finish)
