import math
import random
from datetime import date
from statistics import fmean, linear_regression

import pytest

from holdfast.operators.forecast import forecast_records, forecast_series
from holdfast.operators.smoothing import (
    SETTINGS_GRID,
    backtest_series,
    smoothing_forecast,
)
from tests.support import assert_same_rows, to_tuples


def wave(month):
    return 100 + 2.5 * month + 30 * math.sin(month * math.pi / 6)


NOISE_RNG = random.Random(0)
SERIES = {
    "wave": {month: wave(month) + NOISE_RNG.gauss(0, 1) for month in range(48)},
    "gaps": {
        month: NOISE_RNG.uniform(-50, 50) for month in (2, 3, 7, 14, 15, 17, 26, 27, 40)
    },
    "line": {month: 0.1 * month for month in range(20)},
    "short": {month: float(month % 3) for month in range(5, 12)},
    None: {9: -4.0},
}


def month_start(month):
    return date(2020 + month // 12, month % 12 + 1, 1)


def table(session):
    rows = [
        (name, month_start(month).replace(day=9), y)
        for name, values in SERIES.items()
        for month, y in values.items()
    ]
    dirty_rows = [
        rows[0],
        ("gaps", month_start(5), None),
        ("gaps", None, 1.0),
        ("empty", month_start(0), None),
    ]
    return session.createDataFrame(
        rows + dirty_rows, "name string, ds date, y double"
    ).coalesce(2)


def reference_holt_winters(values, alpha, beta, gamma):
    """Fit additive Holt-Winters month by month and return a function mapping a future month to its forecast."""
    first_month, last_month = min(values), max(values)
    slope = (
        fmean(
            [
                values[month] - values[month - 12]
                for month in values
                if month - 12 in values
            ]
            or [0]
        )
        / 12
    )
    level, seasonals = values[first_month] - slope, [0.0] * 12
    for month in sorted(values, reverse=True):
        seasonals[month % 12] = (
            values[month] - values[first_month] - slope * (month - first_month)
        )
    for month in range(first_month, last_month + 1):
        error = (
            values[month] - level - slope - seasonals[month % 12]
            if month in values
            else 0
        )
        level += slope + alpha * error
        slope += beta * error
        seasonals[month % 12] += gamma * error
    return lambda month: level + (month - last_month) * slope + seasonals[month % 12]


def by_line(values):
    slope, intercept = linear_regression(list(values), list(values.values()))
    return lambda month: intercept + slope * month


def by_same_month(values):
    return lambda month: values[
        max(
            [
                observed_month
                for observed_month in values
                if (month - observed_month) % 12 == 0
            ]
            or values
        )
    ]


def reference_backtest(values):
    def iter_absolute_errors(fit):
        for origin in (month for month in values if month >= min(values) + 12):
            predict = fit({month: y for month, y in values.items() if month <= origin})
            yield from (
                abs(values[month] - predict(month))
                for month in values
                if origin < month <= origin + 3
            )

    candidates = [
        (
            "smoothing",
            *params,
            list(
                iter_absolute_errors(
                    lambda history: reference_holt_winters(history, *params)
                )
            ),
        )
        for params in SETTINGS_GRID
    ]
    for method, fit in {"trend": by_line, "seasonal": by_same_month}.items():
        candidates.append((method, None, None, None, list(iter_absolute_errors(fit))))
    maes = [fmean(errors) if errors else None for *_, errors in candidates]
    tie_tolerance = 1e-9 * max(map(abs, values.values()))
    best_index = next(
        i
        for i, mae in enumerate(maes)
        if mae is None or mae - min(maes[:12]) <= tie_tolerance
    )
    return [
        (i + 1, *row[:-1], len(row[-1]), maes[i], i == best_index)
        for i, row in enumerate(candidates)
    ]


@pytest.fixture(scope="module")
def backtest(strained):
    return strained.createDataFrame(
        backtest_series(table(strained), ["name"]).toArrow()
    )


@pytest.fixture(scope="module")
def forecast(strained, backtest):
    return strained.createDataFrame(
        smoothing_forecast(
            table(strained), ["name"], backtest.where("is_chosen"), horizon=14
        ).toArrow()
    )


def test_backtest_matches_reference_and_picks_first_candidate_on_ties(backtest):
    assert_same_rows(
        backtest,
        [
            (name, *row)
            for name, values in SERIES.items()
            for row in reference_backtest(values)
        ],
    )
    assert to_tuples(
        backtest.where("is_chosen AND name IN ('line', 'short')").select("candidate")
    ) == [(1,), (1,)]


def test_forecast_matches_reference_holt_winters(forecast):
    expected = []
    for name, values in SERIES.items():
        params, last_month = next(
            row[2:5] for row in reference_backtest(values) if row[-1]
        ), max(values)
        predict = reference_holt_winters(values, *params)
        expected += [
            (
                name,
                step,
                month_start(last_month + step),
                predict(last_month + step),
                *params,
            )
            for step in range(1, 15)
        ]
    assert_same_rows(forecast, expected)
    points = (
        forecast_records(forecast.where("name = 'gaps'"), ["name"], ["forecast"])
        .first()
        .forecast
    )
    assert points == [
        (ds, round(value, 2)) for name, _, ds, value, *_ in expected if name == "gaps"
    ]


def test_holt_winters_beats_linear_and_seasonal_naive_baselines_on_trending_seasonal_series(
    spark, forecast
):
    def compute_mae(df, forecast_col):
        points = to_tuples(df.where("name = 'wave'").select("step", forecast_col))
        return fmean(abs(y - wave(47 + step)) for step, y in points)

    baseline_df = forecast_series(table(spark), "name", horizon=14)
    assert 5 * compute_mae(forecast, "forecast") < min(
        compute_mae(baseline_df, "trend"), compute_mae(baseline_df, "seasonal")
    )
