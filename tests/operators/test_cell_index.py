"""Tests for nearest-neighbour search of unseen query vectors against a persisted index."""

import numpy as np
import pyarrow as pa
import pytest

from holdfast.operators import cell_index
from holdfast.operators.cell_index import CellIndex, limit_duplicate_vectors
from holdfast.operators.distances import matrix_to_list_array
from holdfast.plans.matching.vectors import nearest_vectors_indexed, search_vector_index
from holdfast.sources.storage import write_json_document
from tests.support import assert_same_rows, to_tuples, write_inputs


def table(spark, vectors):
    return spark.createDataFrame(
        pa.table(
            {"id": np.arange(len(vectors)), "vector": matrix_to_list_array(vectors)}
        )
    ).coalesce(2)


def brute_force_neighbours(queries, corpus, k):
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm(corpus - query, axis=1)
        for rank, neighbor_id in enumerate(
            distances.argsort(kind="stable")[:k].tolist(), 1
        ):
            yield query_id, rank, neighbor_id, float(distances[neighbor_id])


def test_finds_exact_neighbours_with_ties_and_duplicates(strained, tmp_path):
    rng = np.random.default_rng(0)
    # A coarse grid produces many distance ties, and a third of the corpus is duplicates of a single point.
    corpus = np.vstack([rng.integers(0, 7, (1_000, 4)), np.full((500, 4), 3)]).astype(
        float
    )
    queries = np.vstack(
        [rng.integers(-2, 16, (60, 4)) / 2, np.full((30, 4), 3), np.full((1, 4), 1e3)]
    )
    index = CellIndex.build(
        limit_duplicate_vectors(table(strained, corpus), 6),
        6,
        cell_rows=8,
        block_numbers=240,
    )
    neighbours_df = index.save(str(tmp_path)).nearest(table(strained, queries))
    assert_same_rows(neighbours_df, brute_force_neighbours(queries, corpus, 6))


def test_lower_recall_target_is_met_with_smaller_search_radius(spark, caplog):
    corpus, queries = np.split(
        np.random.default_rng(1).normal(size=(7_500, 16)), [6_000]
    )
    with caplog.at_level("INFO", cell_index.__name__):
        neighbours_df = CellIndex.build(table(spark, corpus), 5, cell_rows=32).nearest(
            table(spark, queries), 0.9, 300
        )
    exact_pairs = {
        (query_id, neighbor_id)
        for query_id, _, neighbor_id, _ in brute_force_neighbours(queries, corpus, 5)
    }
    pairs = to_tuples(neighbours_df.select("query_id", "neighbor_id"))
    assert len(pairs) == len(exact_pairs) and len(
        exact_pairs.intersection(pairs)
    ) >= 0.9 * len(exact_pairs)
    assert caplog.records[-1].args[1] < 0.5


def test_searches_saved_index_without_corpus_or_rebuild(spark, tmp_path, monkeypatch):
    def write_embeddings(name, *vectors):
        return write_inputs(
            tmp_path / name,
            embeddings=[{"vec_id": n, "embedding": v} for n, v in enumerate(vectors)],
        )

    assert (
        to_tuples(
            nearest_vectors_indexed(
                spark, write_embeddings("none", None), str(tmp_path), dimensions=2
            )
        )
        == []
    )
    nearest_vectors_indexed(
        spark, write_embeddings("old", [0, 0], [3, 0]), str(tmp_path), k=3, dimensions=2
    )
    monkeypatch.delattr(CellIndex, "build")
    query_inputs = write_embeddings("new", [3, 4], None, [1], [1, None], [1, np.inf])
    assert_same_rows(
        search_vector_index(spark, query_inputs, f"{tmp_path}/vector_index"),
        [(0, 1, 1, 4.0), (0, 2, 0, 5.0)],
    )


def test_load_rejects_partially_written_index(spark, tmp_path):
    write_json_document(spark, f"{tmp_path}/regions.json", None)
    with pytest.raises(ValueError, match="not stored to its end"):
        CellIndex.load(spark, str(tmp_path))
