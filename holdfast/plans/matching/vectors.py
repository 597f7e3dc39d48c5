"""Nearest-neighbour search over a table of precomputed embeddings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    size,
    try_divide,
)

from holdfast.operators.cell_index import (
    CellIndex,
    limit_duplicate_vectors,
    find_approximate_neighbors,
)
from holdfast.operators.neighbours import (
    METRICS,
    top_k_matches,
    is_valid_vector,
    exact_knn,
)
from holdfast.operators.reshape import union_by_name
from holdfast.session import run_concurrently
from holdfast.sources.storage import materialize, resolve_output_dir, working_scope
from holdfast.sources.tables import Inputs, read_table


def _read_valid_vectors(
    spark: SparkSession, inputs: Inputs, dimensions: int
) -> DataFrame:
    valid_df = read_table(spark, inputs, "embeddings").where(
        is_valid_vector("embedding", dimensions)
    )
    return valid_df.withColumnsRenamed({"vec_id": "id", "embedding": "vector"})


def nearest_vectors_exact(
    spark: SparkSession, inputs: Inputs, k: int = 20, dimensions: int = 64
) -> DataFrame:
    """Return the exact `k` nearest neighbours of each label's centroid, under both distance metrics."""
    corpus = _read_valid_vectors(spark, inputs, dimensions)
    mean_vector = expr(
        f"array({', '.join(f'avg(vector[{i}])' for i in range(dimensions))})"
    ).alias("vector")
    centroids = materialize(
        corpus.where(isnotnull("label"))
        .groupBy(col("label").alias("id"))
        .agg(mean_vector)
    )

    def search(metric: str) -> DataFrame:
        return exact_knn(centroids, corpus, k, metric).withColumn("metric", lit(metric))

    nearest = union_by_name(
        run_concurrently(spark, [partial(search, metric) for metric in METRICS])
    )
    return nearest.selectExpr(
        "query_id AS label", "metric", "rank", "neighbor_id AS vec_id", "distance"
    )


def nearest_vectors_approx(
    spark: SparkSession,
    inputs: Inputs,
    k: int = 5,
    dimensions: int = 64,
    min_recall: float = 0.95,
) -> DataFrame:
    """Return `k` approximate nearest neighbours of every vector, with a recall of at least `min_recall`."""
    nearest = find_approximate_neighbors(
        _read_valid_vectors(spark, inputs, dimensions), k, min_recall
    )
    return nearest.withColumnRenamed("query_id", "vec_id")


def nearest_vectors_indexed(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    k: int = 20,
    dimensions: int = 64,
) -> DataFrame:
    """Save an index of all vectors, and query it for the exact `k` nearest to each vector with an id divisible by 100.

    Self-matches are included. If there are no valid vectors, nothing is saved and the result is empty.
    """
    corpus = _read_valid_vectors(spark, inputs, dimensions)
    if corpus.isEmpty():
        return corpus.selectExpr(
            "id AS vec_id", "1 AS rank", "id AS neighbor_id", "0D AS distance"
        )
    with working_scope(spark):
        index = CellIndex.build(
            limit_duplicate_vectors(corpus, k).select("id", "vector"), k
        )
        index = index.save(
            f"{resolve_output_dir(spark, output, 'vectors')}/vector_index"
        )
    return index.nearest(corpus.where("id % 100 = 0")).withColumnRenamed(
        "query_id", "vec_id"
    )


def search_vector_index(
    spark: SparkSession, inputs: Inputs, index: str, min_recall: float = 1.0
) -> DataFrame:
    """Find each input vector's neighbours in the index saved in the directory `index`, without refitting.

    The search is exact when `min_recall` is 1; lower values trade recall for speed.
    """
    saved_index = CellIndex.load(spark, index)
    nearest = saved_index.nearest(
        _read_valid_vectors(spark, inputs, saved_index.regions.shape[1]), min_recall
    )
    return nearest.withColumnRenamed("query_id", "vec_id")


def nearest_vectors_recall(
    spark: SparkSession,
    inputs: Inputs,
    k: int = 5,
    dimensions: int = 64,
    min_recall: float = 0.95,
) -> DataFrame:
    """Measure the approximate search's recall and distance ratio against brute force, for ids divisible by 100."""
    corpus = _read_valid_vectors(spark, inputs, dimensions)
    exact = exact_knn(corpus.where("id % 100 = 0"), corpus, k + 1).where(
        "neighbor_id != query_id"
    )
    aggs = collect_list("neighbor_id"), F.sum("distance")
    ground_truth = (
        top_k_matches(exact, k)
        .groupBy("query_id")
        .agg(*aggs)
        .toDF("vec_id", "true_ids", "least")
    )
    approx = (
        find_approximate_neighbors(corpus, k, min_recall)
        .groupBy("query_id")
        .agg(*aggs)
        .toDF("vec_id", "ids", "total")
    )
    return ground_truth.join(approx, "vec_id").select(
        "vec_id",
        (size(array_intersect("ids", "true_ids")) / size("true_ids")).alias("recall"),
        coalesce(try_divide("total", "least"), lit(1.0)).alias("distance_ratio"),
    )
