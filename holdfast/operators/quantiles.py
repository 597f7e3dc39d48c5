"""Exact quantiles, ranks and deciles that scale to large datasets.

Spark's built-in `percentile` collects all of a group's distinct values in one task. This module counts rows per
value, computes *cumulative counts* over range partitions, and reads the quantiles from those counts.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    try_divide,
    when,
)

from holdfast.functions.arithmetic import (
    ColumnLike,
    as_column,
    finite_or_null,
    flag,
    percent,
)
from holdfast.operators.joins import join_group_summary, left_join
from holdfast.operators.reshape import melt
from holdfast.operators.sequences import OrderedGroups
from holdfast.session import tune_for_wide_rows
from holdfast.sources.storage import materialize

HALF = Fraction(1, 2)
DECILES = [Fraction(k, 10) for k in range(11)]
NO_SCORE = "NoScore"

# At this sample size, the standard error of the sample median's relative rank is about 0.003.
_PROBED_ROWS = 25_000


def value_counts(
    df: DataFrame, value: ColumnLike, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Return the count `n` (0 for null) and any extra aggregates for each group and `value`."""
    value = as_column(value)
    agg_exprs = [agg.alias(name) for name, agg in extra_aggs.items()]
    return df.groupBy(*by, value.alias("value")).agg(
        count(value).alias("n"), *agg_exprs
    )


def with_cumulative_counts(
    counts_df: DataFrame, by: Sequence[str] = (), weights: Sequence[str] = ("n",)
) -> DataFrame:
    """Add `w_upto` (inclusive cumulative sum in `value` order) and `w_total` for each weight column w."""
    cumulative_cols = {f"{weight}_upto": weight for weight in weights}
    total_cols = {f"{weight}_upto": f"{weight}_total" for weight in weights}
    return (
        OrderedGroups.in_ranges(counts_df, by, ["value"])
        .running_sums(cumulative_cols, total_cols)
        .rows
    )


def quantile(fraction: Fraction, weight: str = "n") -> Column:
    """Aggregate cumulative counts into a quantile, interpolated at the exact position (count - 1) * fraction."""
    scaled_pos = f"({weight}_total - 1) * {fraction.numerator}"
    denominator = fraction.denominator
    lower = f"min(value) FILTER (WHERE {weight} > 0 AND {weight}_upto * {denominator} > {scaled_pos})"
    upper = f"min(value) FILTER (WHERE {weight} > 0 AND ({weight}_upto - 1) * {denominator} >= {scaled_pos})"
    return expr(
        f"{lower} + (double({upper}) - {lower}) * (max({scaled_pos} % {denominator}) / {denominator})"
    )


def exact_quantiles(
    df: DataFrame, value: ColumnLike, fractions: Sequence[Fraction]
) -> list[float | None]:
    """Return the quantiles of a column's non-null values, or all None if there are no such values."""
    return list(
        with_cumulative_counts(value_counts(df, value))
        .agg(*map(quantile, fractions))
        .first()
    )


def exact_medians(
    df: DataFrame, columns: Sequence[str], margin: float = 0.01
) -> dict[str, float | None]:
    """Return the exact median of each column.

    Each median is first bounded by the 0.5 +/- `margin` quantiles of a bounded-size sample. All rows are then
    counted, with out-of-bounds values mapped to infinities to minimize the shuffle. If a median falls outside its
    bounds, that column is recomputed without them, so the sample affects performance but never the result.
    """
    if not columns:
        return {}
    tune_for_wide_rows(df.sparkSession)
    numeric_df = df.selectExpr(
        *[f"double(`{name}`) AS `{name}`" for name in dict.fromkeys(columns)]
    )
    sample = numeric_df.sample(
        fraction=_PROBED_ROWS / max(df.count(), _PROBED_ROWS), seed=0
    ).toArrow()
    median_bounds = {
        name: _estimate_median_bounds(sample[name].drop_null().to_numpy(), margin)
        for name in columns
    }

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            histograms = [
                _clipped_value_counts(batch[name].drop_null().to_numpy(), *bounds)
                for name, bounds in median_bounds.items()
            ]
            names = np.repeat(
                list(median_bounds), [len(values) for values, _ in histograms]
            )
            yield pa.record_batch(
                [names, *map(np.concatenate, zip(*histograms))],
                ["column_name", "value", "n"],
            )

    counts_df = numeric_df.mapInArrow(
        count_values, "column_name string, value double, n long"
    )
    medians = _medians_from_counts(
        counts_df.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    )
    if fallback_cols := [
        name for name, median in medians.items() if not math.isfinite(median or 0)
    ]:
        medians |= _medians_from_counts(
            value_counts(melt(df, fallback_cols, "double"), "value", ["column_name"])
        )
    return {name: medians.get(name) for name in columns}


def _estimate_median_bounds(sample: np.ndarray, margin: float) -> list[float]:
    valid_values = sample[~np.isnan(sample)]
    if not len(valid_values):
        return [-math.inf, math.inf]
    return np.quantile(
        valid_values, [0.5 - margin, 0.5 + margin], method="inverted_cdf"
    ).tolist()


def _clipped_value_counts(
    values: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Count distinct values, mapping those outside [low, high] to infinities. NaN sorts highest, as in Spark."""
    n_below = np.count_nonzero(values < low)
    in_bounds, counts = np.unique(
        values[(values >= low) & (values <= high)], return_counts=True
    )
    return np.hstack([-math.inf, in_bounds, math.inf]), np.hstack(
        [n_below, counts, len(values) - n_below - counts.sum()]
    )


def _medians_from_counts(counts_df: DataFrame) -> dict[str, float | None]:
    return dict(
        with_cumulative_counts(counts_df, ["column_name"])
        .groupBy("column_name")
        .agg(quantile(HALF))
        .collect()
    )


def cumulative_counts_with_values(
    population_counts: DataFrame, df: DataFrame, column: str
) -> DataFrame:
    """Accumulate a population's `value_counts`, adding a zero-count row for each value found only in `column`."""
    zero_counts = df.select(col(column).alias("value"), lit(0).alias("n"))
    return with_cumulative_counts(
        population_counts.select("value", "n")
        .unionByName(zero_counts)
        .groupBy("value")
        .agg(F.sum("n").alias("n"))
    )


def percentile_rank(
    df: DataFrame,
    column: str,
    output_col: str,
    row_id: Sequence[str],
    cumulative_df: DataFrame,
) -> DataFrame:
    """Add each value's rank in a population divided by the population size.

    `cumulative_df` must hold cumulative counts for every value in `column`. Ranks are 1-based and ties get their
    average rank. A value absent from the population ranks halfway between its neighbours.
    """
    mean_rank = least(col("n_upto") - (col("n") - 1) / 2, col("n_total"))
    ranks_df = cumulative_df.select(
        col("value").alias(column), try_divide(mean_rank, "n_total").alias(output_col)
    )
    return left_join(df, ranks_df, [column], row_id).select(*df.columns, output_col)


def decile_edges(df: DataFrame, score: str) -> list[float]:
    """Return the sorted, distinct exact decile edges of a score, including its minimum and maximum."""
    return sorted(
        {edge for edge in exact_quantiles(df, score, DECILES) if edge is not None}
    )


def decile_label(score: ColumnLike, edges: Sequence[float]) -> Column:
    """Label scores `D1` (lowest), `D2` and so on using right-closed bins. Null scores get `NoScore`."""
    return _name(_bin_number(as_column(score), [lit(edge) for edge in edges[1:]]))


def decile_table(
    scored_df: DataFrame,
    score: str,
    target: str,
    by: Sequence[str] = (),
    ceiling: float | None = None,
) -> DataFrame:
    """Return the edges, event counts and event rate of each non-empty decile, binning per non-null group.

    Tied scores share a bin and duplicate edges are dropped, so there may be fewer than ten bins. The top
    bin's upper edge is raised to `ceiling`, if that is higher.
    """
    event_count = count_if(col(target) == 1)
    non_event_count = count_if(col(target) == 0)
    cumulative_df = with_cumulative_counts(
        value_counts(
            scored_df, score, by, events=event_count, non_events=non_event_count
        ),
        by,
    )
    if by:
        cumulative_df = materialize(cumulative_df)
    edges_df = cumulative_df.groupBy(*by).agg(
        array_distinct(array(*map(quantile, DECILES))).alias("edges")
    )
    bin_number = _bin_number(
        col("value"), [get("edges", k) for k in range(1, len(DECILES))]
    )
    bins_df = (
        join_group_summary(cumulative_df, edges_df, by, ["value"])
        .groupBy(*by, "edges", bin_number.alias("number"))
        .agg(F.sum("events").alias("events"), F.sum("non_events").alias("non_events"))
    )
    top_edge = greatest(array_max("edges"), lit(ceiling).cast("double"))
    is_top_bin = col("number") >= size("edges") - 1
    return bins_df.select(
        *by,
        _name(col("number")).alias("decile"),
        get("edges", col("number") - 1).alias("lower_edge"),
        when(is_top_bin, top_edge)
        .otherwise(get("edges", "number"))
        .alias("upper_edge"),
        "events",
        "non_events",
        percent("events", col("events") + col("non_events")).alias("event_rate"),
    )


def approximate_deciles(
    df: DataFrame, score: str, relative_error: float = 0.0005
) -> DataFrame:
    """Add `decile`, from 1 to 10, using nine edges estimated in one pass without a sort."""
    edges = df.approxQuantile(
        score, [float(fraction) for fraction in DECILES[1:-1]], relative_error
    )
    return df.withColumn(
        "decile", _bin_number(col(score), [lit(edge) for edge in edges])
    )


def _bin_number(score: Column, upper_edges: Sequence[Column]) -> Column:
    return when(
        score.isNotNull(), sum((flag(edge < score) for edge in upper_edges), lit(1))
    )


def _name(bin_number: Column) -> Column:
    return coalesce(concat(lit("D"), bin_number), lit(NO_SCORE))
