import math

import numpy as np
import pyarrow as pa
import pytest

from holdfast.operators import cell_index
from holdfast.operators.cell_index import CellIndex, find_approximate_neighbors
from holdfast.operators.neighbours import MAX_BLOCK_ELEMENTS, is_valid_vector, exact_knn
from tests.support import assert_same_rows, evaluate_expression, to_tuples


def table(session, vectors):
    return session.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, vector array<double>"
    )


def make_corpus_with_duplicates(count, dimensions):
    vectors = np.random.default_rng(0).normal(size=(count, dimensions))
    vectors[::3], vectors[1] = vectors[0], 0
    return vectors


def test_only_complete_finite_vectors_are_valid(spark):
    vectors = [[1.0, 2.0], [1.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0], None]
    assert [
        bool(is_valid)
        for is_valid in evaluate_expression(
            spark, is_valid_vector("x", 2), vectors, "array<float>"
        )
    ] == [True] + [False] * 5


@pytest.mark.parametrize("metric", ["l2", "cosine"])
@pytest.mark.parametrize(
    "block_numbers", [MAX_BLOCK_ELEMENTS, 24], ids=["broadcast", "tiled"]
)
def test_exact_search_matches_brute_force(spark, metric, block_numbers):
    corpus = make_corpus_with_duplicates(60, 4)
    queries = np.vstack([corpus[:3], np.random.default_rng(1).normal(size=(12, 4))])
    expected = []
    for i, query in enumerate(queries):
        if metric == "l2":
            candidates = [
                (math.dist(query, vector), j) for j, vector in enumerate(corpus)
            ]
        else:
            norm_products = [
                math.hypot(*query) * math.hypot(*vector) for vector in corpus
            ]
            candidates = [
                (1 - float(query @ corpus[j]) / norm_product, j)
                for j, norm_product in enumerate(norm_products)
                if norm_product
            ]
        expected += [
            (i, rank, j, distance)
            for rank, (distance, j) in enumerate(sorted(candidates)[:7], 1)
        ]
    assert_same_rows(
        exact_knn(
            table(spark, queries), table(spark, corpus), 7, metric, block_numbers
        ),
        expected,
    )


def assert_valid_neighbours(result_df, vectors, k):
    """Assert k distinct, ranked neighbours with correct distances per vector; return the ratio of total to optimal distance."""
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        [math.inf] * len(vectors)
    )
    neighbours = result_df.toPandas().sort_values(
        ["query_id", "distance", "neighbor_id"]
    )
    assert neighbours["rank"].tolist() == list(range(1, k + 1)) * len(vectors)
    assert not neighbours.duplicated(["query_id", "neighbor_id"]).any()
    assert np.allclose(
        neighbours.distance, distances[neighbours.query_id, neighbours.neighbor_id]
    )
    return neighbours.distance.sum() / np.sort(distances)[:, :k].sum()


def test_approximate_search_is_close_to_exact(strained):
    vectors = make_corpus_with_duplicates(900, 32)
    neighbours_df = find_approximate_neighbors(
        table(strained, vectors),
        5,
        audited_rows=150,
        cell_rows=25,
        block_numbers=32 * 30,
    )
    assert assert_valid_neighbours(neighbours_df, vectors, 5) < 1.03


def make_large_vector_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)})
    )


def compute_recall_and_distance_ratio(result_df, vectors):
    """Return recall@5 and the distance ratio, measured on query ids divisible by 100."""
    neighbours = result_df.toArrow().to_pandas()
    assert len(neighbours) == 5 * len(vectors)
    neighbours = neighbours[neighbours.query_id % 100 == 0]
    squared_norms = np.square(vectors).sum(axis=1)
    squared_distances = (
        squared_norms[::100, None] + squared_norms - 2 * vectors[::100] @ vectors.T
    )
    true_ids = squared_distances.argpartition(range(6))[:, 1:6]
    recall = (
        (
            true_ids[neighbours.query_id // 100]
            == neighbours.neighbor_id.to_numpy()[:, None]
        )
        .any(axis=1)
        .mean()
    )
    return (
        recall,
        neighbours.distance.sum()
        / np.sqrt(np.take_along_axis(squared_distances, true_ids, axis=1)).sum(),
    )


def test_recall_is_at_least_90_percent_on_50k_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(50_000, 64)).astype(np.float32)
    recall, distance_ratio = compute_recall_and_distance_ratio(
        find_approximate_neighbors(make_large_vector_df(spark, vectors), 5), vectors
    )
    assert 0.9 <= recall < 1 and distance_ratio < 1.05


def test_search_on_clustered_vectors_scans_small_fraction_of_corpus(spark, monkeypatch):
    rng = np.random.default_rng(6)
    comparison_count = spark.sparkContext.accumulator(0)
    vectors = rng.choice(rng.normal(size=(60, 16)), 12_000) + rng.normal(
        0, 0.3, (12_000, 16)
    )

    def search_and_count_comparisons(
        queries, corpus, *args, original_search=cell_index.nearest_rows
    ):
        comparison_count.add(len(queries) * len(corpus))
        return original_search(queries, corpus, *args)

    monkeypatch.setattr(cell_index, "nearest_rows", search_and_count_comparisons)
    recall, _ = compute_recall_and_distance_ratio(
        find_approximate_neighbors(
            make_large_vector_df(spark, vectors), 5, cell_rows=32
        ),
        vectors,
    )
    assert recall >= 0.9 and 0 < comparison_count.value < 0.06 * len(vectors) ** 2


def test_pruned_search_matches_exact_knn_at_full_search_radius(spark):
    vectors_df = table(
        spark, np.random.default_rng(7).integers(0, 12, (500, 3)).astype(float)
    )
    index = CellIndex.build(vectors_df, 4, cell_rows=8, block_numbers=3 * 40)
    neighbours_df = index.search(index.members()).select(
        "query_id", "rank", "neighbor_id", "distance"
    )
    assert_same_rows(neighbours_df, to_tuples(exact_knn(vectors_df, vectors_df, 4)))


def test_search_radius_expands_until_distance_ratio_is_met(spark):
    vectors = np.random.default_rng(5).normal(size=(1_200, 32))
    neighbours_df = find_approximate_neighbors(
        table(spark, vectors), 5, min_recall=0, audited_rows=200, cell_rows=10
    )
    assert 1 < assert_valid_neighbours(neighbours_df, vectors, 5) <= 1.05


def test_approximate_search_is_independent_of_partitioning(spark, strained):
    vectors = np.random.default_rng(3).normal(size=(300, 16))
    options = {"audited_rows": 80, "cell_rows": 17}
    baseline_df = find_approximate_neighbors(
        table(spark, vectors).coalesce(1), 3, 0.6, **options
    )
    assert_same_rows(
        find_approximate_neighbors(table(strained, vectors), 3, 0.6, **options),
        to_tuples(baseline_df),
    )


def test_sparse_cells_fall_back_to_exact_search(spark):
    vectors = np.random.default_rng(2).normal(size=(36, 3))
    neighbours_df = find_approximate_neighbors(
        table(spark, vectors), 20, audited_rows=10, cell_rows=2
    )
    assert assert_valid_neighbours(neighbours_df, vectors, 20) == pytest.approx(1)


def test_approximate_search_handles_tiny_and_empty_corpora(spark):
    vectors = np.array([[0.0], [1.0], [3.0]])
    assert (
        assert_valid_neighbours(
            find_approximate_neighbors(table(spark, vectors), 5), vectors, 2
        )
        == 1
    )
    assert find_approximate_neighbors(table(spark, vectors[:0]), 5).isEmpty()
