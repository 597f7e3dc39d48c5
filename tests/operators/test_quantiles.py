import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.operators.quantiles import (
    DECILES,
    approximate_deciles,
    decile_table,
    exact_quantiles,
    cumulative_counts_with_values,
    exact_medians,
    percentile_rank,
    value_counts,
)
from tests.support import assert_same_rows


def table(session, values):
    return session.createDataFrame(
        [(i, x, i % 2) for i, x in enumerate(values)], "id int, x double, target int"
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.none() | st.integers(-5, 5).map(float) | st.floats(-1e6, 1e6), max_size=60
    )
)
def test_quantiles_interpolate_like_numpy(strained, values):
    non_null_values = [value for value in values if value is not None]
    expected = (
        np.quantile(non_null_values, list(map(float, DECILES))).tolist()
        if non_null_values
        else [None] * 11
    )
    assert exact_quantiles(table(strained, values), "x", DECILES) == pytest.approx(
        expected, abs=1e-6
    )


def test_medians_of_multiple_columns(strained):
    df = strained.createDataFrame(
        [(1, None, 5.0), (2, None, None), (9, None, 6.0)], "a int, b double, c double"
    )
    assert exact_medians(df, df.columns) == {"a": 2.0, "b": None, "c": 5.5}


@pytest.mark.parametrize("margin", [0.01, 0.0], ids=["bracketed", "missed"])
def test_medians_are_exact_regardless_of_sketch_bounds(spark, margin):
    df = spark.range(50_000).selectExpr("id", "id * id AS square", "id % 3 AS tied")
    assert exact_medians(df, df.columns, margin) == {
        "id": 24_999.5,
        "square": (24_999**2 + 25_000**2) / 2,
        "tied": 1.0,
    }


def test_percentile_rank_handles_ties_and_unseen_values(strained):
    population_counts = value_counts(table(strained, [1.0, 1.0, 2.0, None]), "x")
    df = table(strained, [1.0, 2.0, None, 0.0, 1.5, 9.0])
    ranked_df = percentile_rank(
        df,
        "x",
        "rank",
        ["id"],
        cumulative_counts_with_values(population_counts, df, "x"),
    )
    assert_same_rows(
        ranked_df.select("id", "rank"),
        enumerate([0.5, 1.0, None, 0.5 / 3, 2.5 / 3, 1.0]),
    )


def test_duplicate_decile_edges_are_merged(strained):
    deciles_df = decile_table(
        table(strained, [1.0] * 6 + [2.0, 3.0, 4.0, 5.0, None]), "x", "target"
    )
    assert_same_rows(
        deciles_df,
        [
            ("D1", 1.0, 1.4, 3, 3, 50.0),
            ("D2", 1.4, 2.3, 0, 1, 0.0),
            ("D3", 2.3, 3.2, 1, 0, 100.0),
            ("D4", 3.2, 4.1, 0, 1, 0.0),
            ("D5", 4.1, 5.0, 1, 0, 100.0),
            ("NoScore", None, None, 0, 1, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("score", "only_bin"), [(0.3, ("D1", 0.3, 0.3)), (None, ("NoScore", None, None))]
)
def test_constant_score_produces_single_bin(spark, score, only_bin):
    assert_same_rows(
        decile_table(table(spark, [score] * 2), "x", "target"),
        [(*only_bin, 1, 1, 50.0)],
    )


def test_approximate_deciles_stay_within_rank_error(spark):
    rng = random.Random(1)
    scores = [max(0.2, rng.random()) for _ in range(20_000)] + [None]
    result = approximate_deciles(table(spark, scores), "x").toPandas()
    assert result.decile.isna().tolist() == result.x.isna().tolist()
    result = result.dropna()
    fraction_below = (result.x.rank(method="min") - 1) / len(result)
    assert fraction_below.between(
        (result.decile - 1) / 10 - 0.002, result.decile / 10 + 0.002
    ).all()


def test_medians_within_sketch_bounds_skip_unpivot(spark, monkeypatch):
    monkeypatch.delattr("holdfast.operators.quantiles.melt")
    df = spark.range(60_001).selectExpr(
        "id", "if(id < 100, double('nan'), id) AS gaps", "int(NULL) AS empty"
    )
    assert exact_medians(df, df.columns, margin=0.02) == {
        "id": 30_000,
        "gaps": 30_100,
        "empty": None,
    }
    assert exact_medians(df.where("id < 0"), ["id"]) == {"id": None}


def test_medians_are_exact_with_unrepresentative_sample(spark, monkeypatch):
    monkeypatch.setattr("holdfast.operators.quantiles._PROBED_ROWS", 3)
    df = spark.range(1000).selectExpr(
        "id", "if(id = 7, 2.5, NULL) AS rare", "if(id < 9, double('-inf'), -id) AS low"
    )
    assert exact_medians(df, df.columns) == {"id": 499.5, "rare": 2.5, "low": -508.5}
