"""k-NN estimate of the mutual information between numeric features and a class label, without binning (Ross, 2014).

A sample's *radius* is the distance to its k-th nearest neighbour in the same class. The fewer samples of other classes
lie within it, the more informative the feature. All steps operate on range-partitioned counts of each feature's
distinct values, so no single task processes a whole feature or every row of a frequent value. The radius is derived
from the k same-class values on either side, and the number of samples within it is the difference of two running sums.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from holdfast.functions.arithmetic import constant_array, decode, finite_or_null
from holdfast.functions.distributions import digamma
from holdfast.operators.lookback import lag
from holdfast.operators.quantiles import value_counts
from holdfast.operators.reshape import melt, union_by_name
from holdfast.operators.sequences import OrderedGroups
from holdfast.sources.storage import materialize

_FEATURE_LABEL_VALUE_KEY = ["feature", "label", "value"]


def knn_mutual_information(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    k: int = 3,
    max_classes: int = 1_000,
) -> DataFrame:
    """Return the sample count (`cases`) and the k-NN estimate of `mutual_info`, in nats, for each `feature`.

    Missing values are treated as 0. Samples with a null label or in a singleton class are excluded. In a class of at
    most `k` samples, the radius is the distance to the farthest same-class sample. Ties need no jitter: a sample's
    neighbours are all samples with the same value or strictly within its radius, including itself. Negative estimates
    are clipped to 0.
    """
    labelled = df.select(*columns, col(target).cast("string").alias("label")).where(
        isnotnull("label")
    )
    class_sizes = dict(
        labelled.groupBy("label")
        .count()
        .where("count > 1")
        .limit(max_classes + 1)
        .collect()
    )
    if len(class_sizes) > max_classes:
        raise ValueError(f"{target} has more than {max_classes} classes")
    features = df.sparkSession.range(1).select(
        explode(constant_array(columns)).alias("feature")
    )
    num_samples = sum(class_sizes.values())
    terms = features.withColumn("term", lit(0.0))
    if len(class_sizes) > 1:
        melted = melt(
            labelled.where(col("label").isin(*class_sizes)),
            columns,
            "double",
            ["label"],
        )
        melted = melted.withColumnRenamed("column_name", "feature")
        counts = value_counts(
            melted, coalesce(finite_or_null("value"), lit(0.0)), ["feature", "label"]
        )
        neighbour_counts = _count_neighbours_in_radius(
            _with_knn_radii(counts, features, class_sizes, k)
        )
        pointwise_mi = (
            digamma(lit(num_samples))
            - digamma("within")
            + (digamma("classmates") - digamma(decode("label", class_sizes)))
        )
        terms = terms.union(
            neighbour_counts.select("feature", pointwise_mi * col("n") / num_samples)
        )
    mutual_info = greatest(F.sum("term"), lit(0.0)).alias("mutual_info")
    return terms.groupBy("feature").agg(
        lit(num_samples).cast("long").alias("cases"), mutual_info
    )


def _with_knn_radii(
    counts: DataFrame, features: DataFrame, class_sizes: Mapping[str, int], k: int
) -> DataFrame:
    """Return each class's values with their count `n`, `radius` and same-class neighbour count (`classmates`).

    Each value is processed `k` rows later, so that lags cover the neighbours on both sides. To allow this, each class
    is padded with `k` trailing zero-count rows.
    """
    padding = features.withColumn("label", explode(constant_array(class_sizes)))
    padding = padding.withColumn("end", explode(constant_array(range(k))))
    padded = union_by_name(
        [counts, padding.withColumns({"value": lit(math.inf), "n": lit(0)})]
    )
    lags = {
        f"step_{offset}": lag(struct("value", "n"), offset)
        for offset in range(1, 2 * k + 1)
    }
    lagged = (
        OrderedGroups.in_ranges(padded, ["feature", "label"], ["value", "end"])
        .look_back(**lags)
        .rows
    )

    neighbours = [struct("value", "n"), *map(col, lags)]
    centre = neighbours.pop(k)
    distance_counts = [
        (lit(0.0), centre.n - 1),
        *(
            (F.abs(neighbour.value - centre.value), neighbour.n)
            for neighbour in neighbours
        ),
    ]
    effective_k = least(lit(k), decode("label", class_sizes) - 1)
    candidate_radii = [
        when(
            sum(
                when(other_distance <= distance, n).otherwise(0)
                for other_distance, n in distance_counts
            )
            >= col("wanted"),
            distance,
        )
        for distance, _ in distance_counts
    ]
    count_in_radius = sum(
        when(distance < col("radius"), n).otherwise(0)
        for distance, n in distance_counts[1:]
    )
    return (
        lagged.where(centre.n > 0)
        .withColumn("wanted", effective_k)
        .withColumn("radius", least(*candidate_radii))
        .select(
            "feature",
            "label",
            f"step_{k}.*",
            "radius",
            (centre.n + count_in_radius).alias("classmates"),
        )
    )


def _count_neighbours_in_radius(values: DataFrame) -> DataFrame:
    """Add `within`, the neighbour count over all classes: samples below the upper bound minus those up to the lower."""

    @arrow_udf("low double, high double")
    def compute_bounds(value: pa.Array, radius: pa.Array) -> pa.Array:
        value = value.to_numpy()
        radius = radius.to_numpy()
        return pa.StructArray.from_arrays(
            [
                -exclusive_upper_bounds(-value, radius),
                exclusive_upper_bounds(value, radius),
            ],
            ["low", "high"],
        )

    # At equal positions, upper bounds sort before values and lower bounds after them, so both bounds are exclusive.
    sweep_events = values.withColumn(
        "bounds", compute_bounds("value", "radius")
    ).selectExpr(
        *_FEATURE_LABEL_VALUE_KEY,
        "n",
        "classmates",
        "stack(3, bounds.high, -1, value, 0, bounds.low, 1) AS (position, side)",
    )
    sample_count = when(col("side") == 0, col("n"))
    return (
        OrderedGroups.in_ranges(
            materialize(sweep_events),
            ["feature"],
            ["position", "side", "label", "value"],
        )
        .running_sums({"passed": sample_count})
        .rows.groupBy(*_FEATURE_LABEL_VALUE_KEY, "n", "classmates")
        .agg(F.sum(-col("side") * col("passed")).alias("within"))
    )


def exclusive_upper_bounds(values: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For each value, return the smallest larger double whose floating-point difference from it is at least the radius.

    Computing `value + radius` would introduce rounding error exactly at the neighbour that defines the radius. Instead,
    this runs a binary search over the doubles, mapped to order-preserving integers.
    """

    def flip_negative_bits(bits: np.ndarray) -> np.ndarray:
        return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)

    low, high = (
        flip_negative_bits(bound.view(np.int64))
        for bound in (values + 0.0, np.full(len(values), np.inf))
    )
    for _ in range(64):
        middle = (low | high) - ((low ^ high) >> 1)
        is_outside_radius = (
            flip_negative_bits(middle).view(np.float64) - values >= radii
        )
        low = np.where(is_outside_radius, low, middle)
        high = np.where(is_outside_radius, middle, high)
    return flip_negative_bits(high).view(np.float64)
