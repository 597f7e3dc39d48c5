import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from holdfast.operators.forecast import (
    forecast_records,
    forecast_series,
    forecast_summary,
)
from holdfast.operators.metrics import classification_report, roc_auc
from holdfast.operators.sketches import sketch_columns
from holdfast.operators.summaries import histogram
from tests.support import pairwise_roc_auc, assert_same_rows, to_tuples


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(strained):
    df = strained.range(400).selectExpr(
        "id < 390 AS mixed",
        "id * 7 % 13 / 13 AS prob",
        "int(id % 3 = 0 AND mixed) AS target",
    )
    expected = pairwise_roc_auc(df.where("mixed").toPandas())
    assert_same_rows(
        roc_auc(df, "prob", "target", ["mixed"]), [(True, expected), (False, None)]
    )


def test_never_predicted_class_scores_zero(spark):
    report_df = classification_report(
        spark.createDataFrame([(0, 0), (0, 1)], "said int, target int"),
        "said",
        "target",
    )
    assert to_tuples(report_df.where("label = '1'")) == [
        ("1", 0, 0, 1, 1, 0.0, 0.0, 0.0, 0.5)
    ]


def test_histogram_of_constant_column_spans_unit_range(spark):
    df = spark.createDataFrame([(1, 7.0), (1, 7.0), (2, None)], "kind int, x double")
    assert_same_rows(
        histogram(df, col("x"), "kind", 2),
        [(1, 0, 6.5, 7.0, 0, 0.0), (1, 1, 7.0, 7.5, 2, 2.0)],
    )


def test_sketches_stay_within_error_bounds(spark):
    df = spark.range(200_000).selectExpr(
        "id", "string(id % 50) AS text", "double(NULL) AS empty"
    )
    stats_by_column = {
        name: stats
        for name, *stats in to_tuples(
            sketch_columns(df, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
        )
    }
    assert stats_by_column["id"][:2] == [200_000, pytest.approx(200_000, rel=0.03)]
    assert stats_by_column["id"][2:] == pytest.approx(
        [100_000, 180_000, 198_000], abs=400
    )
    assert stats_by_column["text"] == [200_000, 50, None, None, None]
    assert stats_by_column["empty"] == [0, 0, None, None, None]


def test_forecasts_handle_missing_months_and_constant_series(spark):
    points = [("rising", date(2020, 1, 1), 1.0), ("rising", date(2020, 11, 1), 11.0)]
    points += [("single", date(2021, 5, 1), 1.234)]
    points += [("flat", date(2020, month, 1), 0.1) for month in range(1, 8)]
    series_df = spark.createDataFrame(points, "name string, ds date, y double")
    forecast_df = forecast_series(series_df, "name", horizon=2)
    expected_rising = [
        ("rising", 1, date(2020, 12, 1), 12.0, 11.0),
        ("rising", 2, date(2021, 1, 1), 13.0, 1.0),
    ]
    assert_same_rows(forecast_df.where("name = 'rising'"), expected_rising)
    single_point_record = (
        forecast_records(forecast_df, "name").where("name = 'single'").first()
    )
    assert single_point_record.trend == [
        (date(2021, 6, 1), 1.23),
        (date(2021, 7, 1), 1.23),
    ]
    directions_df = (
        forecast_summary(series_df, "name")
        .select("name", "change", "direction")
        .distinct()
    )
    assert_same_rows(
        directions_df,
        [
            ("rising", 24.0, "increase"),
            ("single", 0.0, "decrease"),
            ("flat", 0.0, "decrease"),
        ],
    )
