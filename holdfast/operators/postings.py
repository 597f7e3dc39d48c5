"""Exact nearest-neighbour search over sparse vectors, by joining query terms with an inverted index.

Inputs have an `id` and `terms`, an array of distinct zero-based `term` indices with positive `weight`s. The corpus is
hash-partitioned into shards, each with one posting list per term, so frequent terms never become hot keys. Only the
lists for query terms are shuffled, and each shard emits only its top k, so candidate pairs are never materialized.

The squared distance is |q|^2 + |v|^2 - 2 * dot(q, v), so vectors are ranked by the *cost* |v|^2 - 2 * dot(q, v).
A posting list's `peak` weight bounds its term's contribution to the dot product. Lists are read in descending order of
that bound, and a vector is scored only if the unread lists could still put it in the current top k (MaxScore; Turtle
and Flood, 1995).
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_remove,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from holdfast.operators.joins import explode_salts, salt_from_id
from holdfast.operators.neighbours import top_k_matches, restore_query_ids
from holdfast.sources.storage import materialize

# Sentinel term added to every vector with weight 0. Its posting list is sorted by ascending norm, because the
# smallest-norm vectors are the nearest when no term is shared with the query.
ALL_VECTORS_TERM = -1
_POSTING_FIELDS = ("ids", "weights", "squares")


class PostingList(NamedTuple):
    """A term's postings in one shard, sorted by id, with term weights, squared norms and the maximum weight."""

    ids: np.ndarray
    weights: np.ndarray
    squares: np.ndarray
    peak: float


def nonzero_terms(vector: str) -> Column:
    """Convert a dense vector to the sparse `terms` representation."""
    nonzero_indices = array_compact(
        transform(vector, lambda weight, term: when(weight != 0, term))
    )
    return arrays_zip(
        nonzero_indices.alias("term"), array_remove(vector, 0).alias("weight")
    ).alias("terms")


def build_posting_lists(corpus: DataFrame, rows_per_shard: int = 32_768) -> DataFrame:
    """Build an inverted index with one `PostingList` row per `shard` and `term`. Persist it for repeated searches."""
    num_shards = max(1, math.ceil(corpus.count() / rows_per_shard))
    terms = concat(
        "terms", expr(f"array(named_struct('term', {ALL_VECTORS_TERM}, 'weight', 0F))")
    )
    shard = salt_from_id(["id"], lit(num_shards)).alias("shard")
    postings = corpus.select(
        "id", shard, _squared_norm().alias("square"), terms.alias("terms")
    )
    sort_key = when(col("term") == ALL_VECTORS_TERM, col("square")).alias("position")
    entries = sort_array(collect_list(struct(sort_key, "id", "weight", "square")))
    return (
        postings.select("id", "shard", "square", inline("terms"))
        .groupBy("shard", "term")
        .agg(entries.alias("entries"), F.max("weight").alias("peak"))
        .select(
            "shard",
            "term",
            *[col("entries")[name[:-1]].alias(name) for name in _POSTING_FIELDS],
            "peak",
        )
        .sortWithinPartitions("term")
    )


def search_posting_lists(
    queries: DataFrame, posting_lists: DataFrame, k: int, terms_per_block: int = 1 << 18
) -> DataFrame:
    """Return the exact `k` nearest neighbours by Euclidean distance as `query_id`, `rank`, `neighbor_id`, `distance`.

    Ties are broken by the lower id. Queries are replicated to every shard in blocks of about `terms_per_block` terms.
    """
    indexed_queries = materialize(
        queries.select("id", "terms", monotonically_increasing_id().alias("query_id"))
    )
    num_blocks = math.ceil(
        (indexed_queries.agg(F.sum(size("terms") + 1)).first()[0] or 1)
        / terms_per_block
    )
    num_shards = (posting_lists.agg(F.max("shard")).first()[0] or 0) + 1
    query_blocks = indexed_queries.drop("id").withColumns(
        {
            "block": salt_from_id(["query_id"], lit(num_blocks)),
            "square": _squared_norm(),
        }
    )
    query_terms = query_blocks.select(
        "block", explode(array_append("terms.term", ALL_VECTORS_TERM)).alias("term")
    ).distinct()
    truncated_fields = {
        name: expr(f"if(term = {ALL_VECTORS_TERM}, slice({name}, 1, {k}), {name})")
        for name in _POSTING_FIELDS
    }

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        postings_by_term = {
            term.as_py(): PostingList(
                *(np.asarray(field.values) for field in fields), max_weight.as_py()
            )
            for term, max_weight, *fields in zip(
                *shard.select(["term", "peak", *_POSTING_FIELDS]).columns
            )
        }
        query_ids = []
        neighbour_ids = []
        squared_distances = []
        for query in block.to_pylist() if postings_by_term else []:
            ids, costs = score_shard_candidates(
                {entry["term"]: entry["weight"] for entry in query["terms"]},
                postings_by_term,
                k,
            )
            query_ids += [query["query_id"]] * len(ids[:k])
            neighbour_ids += ids[:k].tolist()
            squared_distances += (query["square"] + costs[:k]).tolist()
        id_arrays = pa.array(query_ids, pa.int64()), pa.array(
            neighbour_ids, shard["ids"].type.value_type
        )
        return pa.table(
            [*id_arrays, np.sqrt(np.maximum(squared_distances, 0.0))],
            ["query_id", "neighbor_id", "distance"],
        )

    replicated_queries = query_blocks.withColumn(
        "shard", explode_salts(lit(num_shards))
    )
    matched_postings = posting_lists.withColumns(truncated_fields).join(
        materialize(query_terms), "term"
    )
    tiles = replicated_queries.groupBy("block", "shard").cogroup(
        matched_postings.groupBy("block", "shard")
    )
    id_type = posting_lists.schema["ids"].dataType.elementType.simpleString()
    candidates = tiles.applyInArrow(
        search_tile, f"query_id long, neighbor_id {id_type}, distance double"
    )
    return restore_query_ids(top_k_matches(candidates, k), indexed_queries)


def score_shard_candidates(
    query: Mapping[int, float], posting_lists: Mapping[int, PostingList], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and costs, by ascending cost, of all vectors scored to determine a shard's exact top `k`."""
    # Sum the products in the same order in every shard, so that identical vectors get identical costs.
    terms = [
        (np.float64(query[term]), posting_lists[term])
        for term in sorted(query, key=query.get)
        if term in posting_lists
    ]

    def compute_costs(ids: np.ndarray, squared_norms: np.ndarray) -> np.ndarray:
        dot_products = np.zeros(len(ids))
        for weight, postings in terms:
            indices = postings.ids.searchsorted(ids).clip(max=len(postings.ids) - 1)
            dot_products += (
                weight * postings.weights[indices] * (postings.ids[indices] == ids)
            )
        return squared_norms - 2 * dot_products

    terms_by_bound = sorted(terms, key=lambda term: -term[0] * term[1].peak)
    remaining_bounds = np.cumsum(
        [
            0.0,
            *(weight * postings.peak for weight, postings in reversed(terms_by_bound)),
        ]
    )[::-1]
    sentinel_postings = posting_lists[ALL_VECTORS_TERM]
    ids, costs, num_read = (
        sentinel_postings.ids,
        compute_costs(sentinel_postings.ids, sentinel_postings.squares),
        0,
    )
    while num_read < len(terms):
        kth_cost = np.sort(costs)[:k][-1]
        threshold = kth_cost + 1e-12 * (abs(kth_cost) + remaining_bounds[0])
        if sentinel_postings.squares[0] - 2 * remaining_bounds[num_read] > threshold:
            break
        candidates = []
        for weight, postings in terms_by_bound[num_read : 2 * num_read + 1]:
            num_read += 1
            is_candidate = (
                postings.squares
                - 2 * (weight * postings.weights + remaining_bounds[num_read])
                <= threshold
            )
            candidates.append(
                (postings.ids[is_candidate], postings.squares[is_candidate])
            )
        candidate_ids, squared_norms = map(np.concatenate, zip(*candidates))
        candidate_ids, first_indices = np.unique(candidate_ids, return_index=True)
        is_new = ~np.isin(candidate_ids, ids)
        ids, costs = np.append(ids, candidate_ids[is_new]), np.append(
            costs,
            compute_costs(candidate_ids[is_new], squared_norms[first_indices][is_new]),
        )
    order = np.lexsort((ids, costs))
    return ids[order], costs[order]


def _squared_norm() -> Column:
    """Return the squared L2 norm. Weights are summed in sorted order, so rounding does not depend on term order."""
    weights = sort_array(col("terms.weight").cast("array<double>"))
    return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight * weight)
