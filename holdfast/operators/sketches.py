"""Approximate statistics for many columns in a single scan. Only small HLL and KLL sketches are shuffled."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, spark_partition_id

from holdfast.functions.arithmetic import constant_array
from holdfast.operators.reshape import numeric_columns

# These sizes give a standard error under 1% for distinct counts and about 0.0005 for quantile ranks.
_HLL_PRECISION_BITS = 14
_QUANTILE_SKETCH_SIZE = 2048
_MERGE_TASKS = 256


def sketch_columns(df: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Return the exact `non_null` count, `distinct_estimate` and named quantiles for each `column_name`.

    Quantiles are null for non-numeric columns. The map tasks' sketches are merged in two stages, so that
    no single task receives them all.
    """
    numeric_cols = numeric_columns(df)
    sketch_exprs, merge_exprs, stack_rows = [], [], []
    for i, name in enumerate(df.columns):
        hash_expr = f"nvl2(`{name}`, xxhash64(`{name}`), NULL)"
        sketch_exprs += [
            f"count(`{name}`) AS n{i}",
            f"hll_sketch_agg({hash_expr}, {_HLL_PRECISION_BITS}) AS d{i}",
        ]
        merge_exprs += [f"sum(n{i}) AS n{i}", f"hll_union_agg(d{i}) AS d{i}"]
        quantile_exprs = ["double(NULL)"] * len(quantiles)
        if name in numeric_cols:
            sketch_exprs.append(
                f"kll_sketch_agg_double(double(`{name}`), {_QUANTILE_SKETCH_SIZE}) AS q{i}"
            )
            merge_exprs.append(
                f"kll_merge_agg_double(q{i}, {_QUANTILE_SKETCH_SIZE}) AS q{i}"
            )
            quantile_exprs = [
                f"if(n{i} > 0, kll_sketch_get_quantile_double(q{i}, {q}D), NULL)"
                for q in quantiles.values()
            ]
        stack_rows.append(
            ", ".join(
                [
                    str(i),
                    f"coalesce(n{i}, 0)",
                    f"hll_sketch_estimate(d{i})",
                    *quantile_exprs,
                ]
            )
        )
    stat_cols = ["non_null", "distinct_estimate", *quantiles]
    return (
        df.withColumn("_merger", spark_partition_id() % _MERGE_TASKS)
        .groupBy("_merger")
        .agg(*map(expr, sketch_exprs))
        .selectExpr(merge_exprs)
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (position, {', '.join(stat_cols)})"
        )
        .select(
            get(constant_array(df.columns), "position").alias("column_name"), *stat_cols
        )
    )
