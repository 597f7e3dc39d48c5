"""Top-k selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from holdfast.functions.arithmetic import ColumnLike


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnLike], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    For `k` up to 1,000, Spark applies the limit in each map task before the shuffle, so a hot key sends
    at most `k` rows per task to its reducer.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def top_k_overall(df: DataFrame, metric: str, tiebreaker: str, k: int) -> DataFrame:
    """Return the `k` rows with the highest `metric`, nulls last, with a 1-based `rank`."""
    order = [isnull(metric), -col(metric), col(tiebreaker)]
    entry = struct(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    top_k_df = (
        df.orderBy(*order)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_k_df.select(posexplode("entries.row")).select(
        (col("pos") + 1).alias("rank"), "col.*"
    )


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order`. Null keys compare equal.

    Hot keys are limited before the shuffle, as in `top_k_per_group`.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .where(col("_position") == 1)
        .drop("_position")
    )
