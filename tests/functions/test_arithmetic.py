import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from holdfast.functions.arithmetic import (
    annualize_loss_rate,
    decode,
    finite_or_null,
    pearson_correlation,
    percent,
    signed_ratio,
    variance,
)
from holdfast.functions.bins import Bins
from holdfast.functions.draws import split_random, uniform
from tests.support import evaluate_expression, to_tuples


def test_percent_rounds_half_to_even(spark):
    pairs = [(n, total) for total in (32, 160, 800, 20_000, 7) for n in range(8)] + [
        (10**14 + 1, 3 * 10**14)
    ]
    expected = [float(round(Fraction(100 * n, total), 2)) for n, total in pairs]
    results = evaluate_expression(
        spark,
        percent("x.n", "x.total"),
        [*pairs, (0, 0)],
        "struct<n: long, total: long>",
    )
    assert results == [*expected, None]


def test_division_by_zero_returns_signed_infinity(spark):
    quotient = signed_ratio("x.a", "x.b")
    pairs = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (1.0, 4.0)]
    assert evaluate_expression(
        spark, quotient, pairs, "struct<a: double, b: double>"
    ) == [math.inf, -math.inf, None, None, 0.25]
    assert evaluate_expression(
        spark, finite_or_null("x"), [math.inf, -math.inf, math.nan, 1.0], "double"
    ) == [None, None, None, 1.0]


def test_annual_rate_compounds(spark):
    assert evaluate_expression(spark, annualize_loss_rate("x"), [0.01], "double") == [
        pytest.approx(11.3615, abs=1e-4)
    ]


def test_decode_preserves_labels_and_returns_null_for_unknown_codes(spark):
    labels = {"A ": 'quote " and \\', "é": "line\nbreak"}
    assert evaluate_expression(spark, decode("x", labels), ["A ", "A", "é", None]) == [
        labels["A "],
        None,
        labels["é"],
        None,
    ]
    assert evaluate_expression(
        spark, decode("x", {1: 0.1, 2**40: None}), [1, 2**40, 3], "long"
    ) == [0.1, None, None]


def test_constant_column_has_zero_variance_and_null_correlation(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("x", lit(0.1))
    stats_df = df.agg(
        variance("x"),
        pearson_correlation("x", "id"),
        pearson_correlation("id", -col("id")),
    )
    assert to_tuples(stats_df) == [(0.0, None, pytest.approx(-1))]


def test_bins_are_closed_on_the_right(spark):
    values = [-1, 0, 30, 31, 60, 61, None]
    assert evaluate_expression(
        spark, Bins([0, 30, 60], "ab").label("x"), values, "int"
    ) == [None, None, "a", "b", "b", None, None]
    assert evaluate_expression(
        spark, Bins([0, 30, 60], "ab", True, "?").label("x"), values, "int"
    ) == list("?aabb??")
    with pytest.raises(ValueError):
        Bins([0, 0, 1], "ab")


def test_random_split_matches_weights_and_uniform_distinguishes_null_positions(spark):
    split = split_random(["id"], {"train": 75, "valid": 12.5, "test": 12.5}, seed=1)
    split_sizes = dict(spark.range(40_000).groupBy(split).count().collect())
    assert split_sizes == pytest.approx(
        {"train": 30_000, "valid": 5_000, "test": 5_000}, abs=400
    )
    keys_df = spark.createDataFrame([("a", None), (None, "a")], "p string, q string")
    assert keys_df.select(uniform(["p", "q"], 1, "test")).distinct().count() == 2
