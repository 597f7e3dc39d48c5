import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.operators.postings import (
    ALL_VECTORS_TERM,
    PostingList,
    score_shard_candidates,
    search_posting_lists,
    nonzero_terms,
    build_posting_lists,
)
from tests.support import assert_same_rows


def table(session, vectors):
    dense_df = session.createDataFrame(
        list(enumerate(vectors.tolist())), "id long, vector array<double>"
    )
    return dense_df.select("id", nonzero_terms("vector"))


def lists_of(corpus, k):
    squared_norms = np.square(corpus).sum(axis=1)
    smallest_norm_ids = np.argsort(squared_norms, kind="stable")[:k]
    posting_lists = {
        ALL_VECTORS_TERM: PostingList(
            smallest_norm_ids,
            np.zeros(len(smallest_norm_ids)),
            squared_norms[smallest_norm_ids],
            0.0,
        )
    }
    for term, ids in enumerate(map(np.flatnonzero, corpus.T)):
        if len(ids):
            posting_lists[term] = PostingList(
                ids, corpus[ids, term], squared_norms[ids], corpus[:, term].max()
            )
    return posting_lists


def brute_force_neighbours(query, corpus, k):
    return sorted(
        (np.square(query - vector).sum(), vector_id)
        for vector_id, vector in enumerate(corpus)
    )[:k]


def to_term_weights(vector):
    return {term: weight for term, weight in enumerate(vector) if weight}


@given(st.integers(0, 10_000), st.integers(1, 40), st.integers(1, 8))
def test_pruning_preserves_top_k_and_breaks_ties_by_lowest_id(seed, num_rows, k):
    query, *corpus = np.random.default_rng(seed).choice(
        [0, 0, 0, 0, 0.25, 0.5, 2], (num_rows + 1, 9)
    )
    ids, _ = score_shard_candidates(
        to_term_weights(query), lists_of(np.array(corpus), k), k
    )
    assert ids[:k].tolist() == [
        vector_id for _, vector_id in brute_force_neighbours(query, corpus, k)
    ]


def test_term_present_in_every_document_does_not_defeat_pruning():
    rng = np.random.default_rng(0)
    doc_frequencies = 1 / np.arange(1, 301) ** 0.7
    corpus = (rng.random((5_000, 300)) < doc_frequencies) * (
        0.1 - np.log(doc_frequencies)
    )
    corpus /= np.linalg.norm(corpus, axis=1, keepdims=True)
    query = np.isin(np.arange(300), [0, 1, 3, 120, 250]) * (
        0.1 - np.log(doc_frequencies)
    )
    ids, _ = score_shard_candidates(to_term_weights(query), lists_of(corpus, 20), 20)
    assert set(ids[:20]) == {
        vector_id for _, vector_id in brute_force_neighbours(query, corpus, 20)
    }
    assert corpus[:, 0].all() and len(ids) < 0.06 * len(corpus)


@pytest.mark.parametrize(
    ("shard_rows", "block_terms"),
    [(1_000, 1_000), (3, 20)],
    ids=["one tile", "many tiles"],
)
def test_posting_list_search_matches_brute_force(strained, shard_rows, block_terms):
    corpus, queries = np.split(
        np.random.default_rng(1).choice([0, 0, 0, 0, 0.25, 0.5, 1], (75, 10)), [60]
    )
    corpus[::3], corpus[1], corpus[:, 9], queries[0], queries[1] = (
        corpus[0],
        0,
        0,
        0,
        np.identity(10)[9],
    )
    expected = [
        (query_id, rank, vector_id, math.sqrt(squared_distance))
        for query_id, query in enumerate(queries)
        for rank, (squared_distance, vector_id) in enumerate(
            brute_force_neighbours(query, corpus, 7), 1
        )
    ]
    posting_lists = build_posting_lists(table(strained, corpus), shard_rows)
    assert_same_rows(
        search_posting_lists(table(strained, queries), posting_lists, 7, block_terms),
        expected,
    )


def test_empty_corpus_or_queries_return_no_rows(spark):
    single_row_df = table(spark, np.ones((1, 2)))
    empty_df = table(spark, np.ones((0, 2)))
    assert search_posting_lists(
        single_row_df, build_posting_lists(empty_df), 3
    ).isEmpty()
    assert search_posting_lists(
        empty_df, build_posting_lists(single_row_df), 3
    ).isEmpty()
