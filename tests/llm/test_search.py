import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from holdfast.llm.queries import related_documents
from holdfast.llm.search import SearchIndex
from holdfast.llm.wand import TopHits, Shard
from tests.llm.corpus import generate_text, table, with_edge_case_rows
from tests.support import assert_same_rows, to_tuples


def brute_force_search(docs, queries, k):
    def count_terms(text):
        return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))

    doc_term_freqs = [count_terms(text) for _, text in docs]
    doc_freqs = Counter(term for tf in doc_term_freqs for term in tf)
    idf = {
        term: math.log1p((len(doc_term_freqs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = sum(tf.total() for tf in doc_term_freqs) / len(doc_term_freqs)

    def bm25_score(query_terms, tf):
        saturation = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return math.fsum(
            idf[term] * 2.2 * tf[term] / (tf[term] + saturation)
            for term in query_terms.keys() & tf.keys()
        )

    for query_id, text in queries:
        query_terms = count_terms(text)
        ranked = sorted(
            (-bm25_score(query_terms, tf), doc_id is None, doc_id)
            for (doc_id, _), tf in zip(docs, doc_term_freqs)
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        )


def make_queries_df(spark, rows):
    return table(spark, rows, "terms", "query", "rank").withColumnRenamed(
        "doc_id", "query_id"
    )


@pytest.mark.parametrize("query_terms", [1, 4, 60])
def test_pruning_skips_postings_and_returns_exact_top_k(query_terms):
    rng = np.random.default_rng(query_terms)
    term_probs = 0.9 / np.arange(1, 201)
    # Integer impact scores produce many ties.
    present = rng.random((200, 5_000)) < term_probs[:, None]
    impacts = present * np.ceil(
        -np.log(term_probs)[:, None] * rng.uniform(2, 4, present.shape)
    )
    doc_ids = rng.permutation(5_000)
    posting_counts = present.sum(axis=1)
    shard = Shard(doc_ids, posting_counts, np.nonzero(present)[1], impacts[present])
    total_postings = 0
    for _ in range(50):
        term_ids = rng.choice(
            200, query_terms, replace=False, p=term_probs / term_probs.sum()
        )
        scores = impacts[term_ids].sum(axis=0)
        assert (
            shard.search(term_ids, TopHits(), 10).doc_ids.tolist()
            == doc_ids[np.lexsort([doc_ids, -scores])[:10]].tolist()
        )
        total_postings += posting_counts[term_ids].sum()
    assert query_terms == 1 or shard.postings_read < 0.7 * total_postings


def test_search_matches_brute_force_across_shards_waves_and_query_blocks(
    spark, tmp_path
):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(200)]
    docs = with_edge_case_rows(
        [*texts, *[texts[5]] * 100, generate_text(rng, 30_000) + " needle"]
    )
    queries = [*docs[:8], *docs[300:], (7, "NEEDLE, ka!"), (8, "absent")]
    index = SearchIndex.build(
        table(spark, docs, "wave", "terms").repartition(9),
        str(tmp_path),
        shard_postings=1,
    )
    assert (
        len(index.waves) == 2
        and index.shards.count() >= 9
        and index.documents == len(docs)
    )
    result_df = SearchIndex.load(spark, str(tmp_path)).search(
        make_queries_df(spark, queries), k=4, block_terms=3_000
    )
    assert_same_rows(result_df, brute_force_search(docs, queries, 4), tolerance=1e-7)


def test_handles_empty_index_and_empty_query_set(spark):
    for rows in ([], [(1, None), (2, "")]):
        index = SearchIndex.build(table(spark, rows))
        assert to_tuples(index.search(make_queries_df(spark, [(1, "anything")]))) == []
    assert to_tuples(index.search(make_queries_df(spark, []))) == []


def test_related_documents_matches_brute_force_for_every_hundredth_document(
    spark, small_tables
):
    docs = list(
        pd.read_parquet(f"{small_tables}/documents.parquet")[
            ["doc_id", "text"]
        ].itertuples(index=False)
    )
    expected = brute_force_search(
        docs, [doc for doc in docs if doc.doc_id % 100 == 0], 10
    )
    assert_same_rows(related_documents(spark, small_tables), expected, tolerance=1e-7)
