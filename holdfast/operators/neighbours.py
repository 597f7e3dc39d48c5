"""Exact nearest-neighbour joins of dense vectors.

Inputs have the columns `id` and `vector`. Results have `query_id`, `rank`, `neighbor_id` and `distance`, with
ties broken by the lower id. Tasks compare blocks of vectors by matrix multiplication and emit only the top k
matches per query, so the cross join is never materialized.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import DoubleType, StructType

from holdfast.functions.arithmetic import finite_or_null
from holdfast.operators.distances import as_matrix, nearest_rows
from holdfast.operators.joins import explode_salts, salt_from_id
from holdfast.operators.ranking import top_k_per_group
from holdfast.sources.storage import materialize

METRICS = ("l2", "cosine")

# Maximum number of 8-byte elements in a broadcast query block or in one side of a tile.
MAX_BLOCK_ELEMENTS = 1 << 22


def is_valid_vector(vector: str, dimensions: int) -> Column:
    """Return whether a vector has exactly `dimensions` elements, all of them finite."""
    return (array_size(vector) == dimensions) & forall(
        vector, lambda element: finite_or_null(element).isNotNull()
    )


def exact_knn(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    metric: str = "l2",
    max_block_elements: int = MAX_BLOCK_ELEMENTS,
) -> DataFrame:
    """Find the `k` nearest corpus vectors for each query by Euclidean or cosine distance.

    If the queries fit in one block, they are broadcast and the corpus is scanned once without a shuffle.
    Otherwise both sides are shuffled into tiles. With `cosine`, zero vectors are excluded.
    """
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; use one of {METRICS}")
    is_eligible = (
        exists("vector", lambda element: element != 0)
        if metric == "cosine"
        else lit(True)
    )
    queries, corpus = (
        df.where(is_eligible).select("id", "vector") for df in (queries, corpus)
    )
    # Ids can be long strings, so give queries numeric surrogate keys. Block size then depends only on the vectors.
    indexed_queries = materialize(
        queries.withColumn("query_id", monotonically_increasing_id())
    )
    queries = indexed_queries.selectExpr("query_id AS id", "vector")
    num_queries, dimensions = queries.agg(
        count("*"), F.max(array_size("vector"))
    ).first()
    rows_per_block = max(1, max_block_elements // (dimensions or 1))
    if num_queries <= rows_per_block:
        candidates = _scan_corpus(queries, corpus, k, metric)
    else:
        num_query_blocks, num_corpus_blocks = (
            max(1, math.ceil(size / rows_per_block))
            for size in (num_queries, corpus.count())
        )
        candidates = _search_tiles(
            queries, corpus, k, metric, lit(num_query_blocks), lit(num_corpus_blocks)
        )
    return restore_query_ids(top_k_matches(candidates, k), indexed_queries)


def top_k_matches(candidates: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest candidates for each `query_id`, with their `rank`."""
    return top_k_per_group(candidates, ["query_id"], ["distance", "neighbor_id"], k)


def restore_query_ids(matches: DataFrame, indexed_queries: DataFrame) -> DataFrame:
    """Replace the surrogate key in `query_id` with each query's original `id`."""
    id_mapping = indexed_queries.select("query_id", "id")
    return matches.join(id_mapping, "query_id").selectExpr(
        "id AS query_id", "rank", "neighbor_id", "distance"
    )


def _scan_corpus(
    queries: DataFrame, corpus: DataFrame, k: int, metric: str
) -> DataFrame:
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = []
        for batch in batches:
            matches = pa.concat_tables(
                [
                    *top_matches,
                    _search_block(broadcast_queries.value, pa.table(batch), k, metric),
                ]
            )
            matches = matches.sort_by(
                [
                    (name, "ascending")
                    for name in ("query_id", "distance", "neighbor_id")
                ]
            )
            query_ids = matches["query_id"].to_numpy()
            top_matches = [
                matches.filter(
                    np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) < k
                )
            ]
        for matches in top_matches:
            yield from matches.to_batches()

    return corpus.mapInArrow(search_partition, _matches_schema(queries, corpus))


def _search_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    metric: str,
    num_query_blocks: Column,
    num_corpus_blocks: Column,
) -> DataFrame:
    """Hash-partition both sides into blocks and search each tile (a pair of one query block and one corpus block)."""
    query_tiles = queries.select(
        "*",
        salt_from_id(["id"], num_query_blocks).alias("row"),
        explode_salts(num_corpus_blocks).alias("column"),
    )
    corpus_tiles = corpus.select(
        "*",
        explode_salts(num_query_blocks).alias("row"),
        salt_from_id(["id"], num_corpus_blocks).alias("column"),
    )

    def search_tile(query_tile: pa.Table, corpus_tile: pa.Table) -> pa.Table:
        return _search_block(query_tile, corpus_tile, k, metric)

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left, right = (
        tiles.toDF(*tiles.columns).groupBy("row", "column")
        for tiles in (query_tiles, corpus_tiles)
    )
    return left.cogroup(right).applyInArrow(
        search_tile, _matches_schema(queries, corpus)
    )


def _matches_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    id_schema = (
        StructType()
        .add("query_id", queries.schema["id"].dataType)
        .add("neighbor_id", corpus.schema["id"].dataType)
    )
    return id_schema.add("distance", DoubleType())


def _search_block(queries: pa.Table, corpus: pa.Table, k: int, metric: str) -> pa.Table:
    corpus = corpus.sort_by("id")
    query_indices = np.empty(0, int)
    corpus_indices = np.empty(0, int)
    squared_distances = np.empty(0)
    if len(queries) and len(corpus):
        matrices = [as_matrix(table["vector"]) for table in (queries, corpus)]
        if metric == "cosine":
            matrices = [
                matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                for matrix in matrices
            ]
        query_indices, corpus_indices, squared_distances = nearest_rows(*matrices, k)
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    distances = (
        squared_distances / 2 if metric == "cosine" else np.sqrt(squared_distances)
    )
    return pa.table(
        {
            "query_id": queries["id"].take(query_indices),
            "neighbor_id": corpus["id"].take(corpus_indices),
            "distance": distances,
        }
    )
