"""Counts, proportions, histograms and correlations. Each pre-aggregates its rows before shuffling."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    regr_count,
    sequence,
    struct,
    try_divide,
    when,
)

from holdfast.functions.arithmetic import (
    pearson_correlation,
    percent,
    has_multiple_values,
)
from holdfast.operators.joins import left_join
from holdfast.operators.ranking import top_k_per_group
from holdfast.operators.reshape import melt, union_by_name
from holdfast.sources.storage import materialize

_PAIRS_PER_BATCH = 6


def crosstab(
    df: DataFrame, by: str, row: str, column: str, weight: str | None = None
) -> DataFrame:
    """Return a long-format contingency table per value of `by`, with the count `n` and its `percent` of the row total.

    Every combination of a table's row and column values has a cell, with 0 if they never occur together.
    Nulls are excluded. `weight` names a column of counts, for pre-aggregated input.
    """
    count_expr = F.sum(weight) if weight else count("*")
    cells = materialize(df.groupBy(by, row, column).agg(count_expr.alias("n")).dropna())
    row_totals = cells.groupBy(by, row).agg(F.sum("n").alias("row_total"))
    n = coalesce("n", lit(0))
    return (
        row_totals.join(cells.select(by, column).distinct(), by)
        .join(cells, [by, row, column], "left")
        .select(by, row, column, n.alias("n"), percent(n, "row_total").alias("percent"))
    )


def aggregate_by_dimensions(
    df: DataFrame, dimensions: Mapping[str, Column], **measures: Column
) -> DataFrame:
    """Aggregate by several dimensions in one pass, returning one row per `dimension` and non-null `segment`."""
    aliases = {name: f"_{name}" for name in dimensions}
    grouped = (
        df.withColumns({aliases[name]: value for name, value in dimensions.items()})
        .groupingSets([[alias] for alias in aliases.values()], *aliases.values())
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return grouped.select(
        coalesce(
            *[when(isnotnull(alias), name) for name, alias in aliases.items()]
        ).alias("dimension"),
        coalesce(*[col(alias).cast("string") for alias in aliases.values()]).alias(
            "segment"
        ),
        *measures,
    ).where(isnotnull("segment"))


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and percentage of all rows for each value of each column, including null."""
    counts = (
        melt(df, columns, "string")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    return counts.withColumn("percent", percent("n", lit(df.count())))


def top_categories(counts: DataFrame, by: str, category: str, k: int) -> DataFrame:
    """Return each group's top `k` categories and their `share` of the group, given counts `n` per group and category."""
    counts = materialize(counts)
    totals = counts.groupBy(by).agg(F.sum("n").alias("total"))
    top_k = top_k_per_group(counts, [by], [desc("n"), category], k)
    return top_k.join(totals, by).select(
        by, "rank", category, "n", try_divide("n", "total").alias("share")
    )


def histogram(df: DataFrame, value: Column, by: str, bins: int) -> DataFrame:
    """Return counts and densities for equal-width bins over each group's range, including empty bins.

    The maximum falls in the last bin. A group with a single value gets a range of width 1 around it.
    """
    counts = materialize(df.groupBy(by, value.alias("value")).count().dropna())
    padding = when(has_multiple_values("value"), 0.0).otherwise(0.5)
    ranges = counts.groupBy(by).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
        F.sum("count").alias("total"),
    )
    low = col("low")
    span = col("high") - col("low")
    bin_index = least(
        floor(try_divide(col("value") - low, span) * bins), lit(bins - 1)
    ).cast("int")
    bin_counts = (
        left_join(counts, ranges, [by], ["value"])
        .groupBy(by, bin_index.alias("bin"))
        .agg(F.sum("count").alias("n"))
    )
    n, width = coalesce("n", lit(0)), span / bins
    return (
        ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .join(bin_counts, [by, "bin"], "left")
        .select(
            by,
            "bin",
            (low + col("bin") * width).alias("lower_edge"),
            (low + (col("bin") + 1) * width).alias("upper_edge"),
            n.alias("n"),
            try_divide(n, col("total") * width).alias("density"),
        )
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the Pearson correlation of each column pair `x` and `y`, over the `n` rows where both are non-null.

    The upper triangle of the matrix is aggregated and then mirrored. Pairs are aggregated as columns, in batches small
    enough for their generated code to be compiled. Each batch reads only its own columns from a materialized table.
    """
    values = materialize(
        df.select(*by, *[col(name).cast("double") for name in columns])
    )
    pairs = list(combinations_with_replacement(columns, 2))

    def aggregate_pair(x: str, y: str) -> Column:
        names = [
            struct(lit(a).alias("x"), lit(b).alias("y"))
            for a, b in dict.fromkeys([(x, y), (y, x)])
        ]
        measures = regr_count(x, y).alias("n"), pearson_correlation(x, y).alias(
            "correlation"
        )
        return struct(array(*names).alias("names"), *measures)

    batches = [
        pairs[start : start + _PAIRS_PER_BATCH]
        for start in range(0, len(pairs), _PAIRS_PER_BATCH)
    ]
    upper_triangle = union_by_name(
        values.groupBy(*by).agg(array(*starmap(aggregate_pair, batch)).alias("cells"))
        for batch in batches
    )
    return upper_triangle.select(*by, inline("cells")).select(
        *by, inline("names"), "n", "correlation"
    )
