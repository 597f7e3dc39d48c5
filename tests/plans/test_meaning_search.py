"""Tests for semantic search. All profiles are synthetic."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from holdfast.plans.matching.meaning import (
    SemanticIndex,
    profile_meaning_search,
    search_semantic_index,
)
from holdfast.plans.matching.profiles import ProfileIndex
from holdfast.plans.statements import load_sql_statements
from tests.support import to_tuples, run_sql, write_inputs


def compute_exact_similarities(profiles, queries, dimensions=100):
    """Return the singular values and all query-profile cosine similarities from a dense SVD of the TF-IDF matrix."""

    def count_terms(texts):
        return pd.DataFrame(
            [Counter(map(str.lower, re.findall(r"[^\W_]+", text))) for text in texts],
            texts.index,
        )

    def l2_normalize(vectors, min_norm=0.0):
        norms = np.linalg.norm(vectors, axis=1)
        return vectors[norms > min_norm].div(norms[norms > min_norm], axis=0)

    idf = np.log(len(profiles) / count_terms(profiles).count())
    profile_tfidf, query_tfidf = (
        l2_normalize(count_terms(t).reindex(columns=idf.index).fillna(0) * idf)
        for t in (profiles, queries)
    )
    _, singular_values, components = np.linalg.svd(profile_tfidf, full_matrices=False)
    profile_vectors, query_vectors = (
        l2_normalize(tfidf @ components[:dimensions].T, 1e-6)
        for tfidf in (profile_tfidf, query_tfidf)
    )
    return singular_values[:dimensions], query_vectors @ profile_vectors.T


def test_logged_query_results_match_exact_svd(spark, small_tables, tmp_path):
    profiles = (
        run_sql(small_tables, load_sql_statements()["profile_flat_text"])
        .to_pandas()
        .set_index("profile_id")
    )
    queries = (
        pd.read_parquet(f"{small_tables}/scorer_replies.parquet")
        .query_text.dropna()
        .str.strip()
        .unique()
    )
    singular_values, exact = compute_exact_similarities(
        profiles.flat_text, pd.Series(queries, queries)
    )

    results = profile_meaning_search(spark, small_tables, str(tmp_path)).toPandas()
    ordered = results.sort_values(
        ["query_text", "similarity", "profile_id"], ascending=[True, False, True]
    )
    assert ordered["rank"].tolist() == list(range(1, 21)) * len(exact) and set(
        results.query_text
    ) == set(exact.index)
    expected = np.array(
        [exact.at[row.query_text, row.profile_id] for row in results.itertuples()]
    )
    assert (
        np.abs(results.similarity - expected).mean() < 0.001
        and expected.sum() > 0.999 * np.sort(exact)[:, -20:].sum()
    )
    assert SemanticIndex.load(
        spark, f"{tmp_path}/meaning"
    ).singular_values == pytest.approx(singular_values, rel=1e-3)


def test_saved_index_retrieves_profiles_by_term_cooccurrence(spark, tmp_path):
    texts = [
        "dentist clinic",
        "dentist clinic teeth",
        "clinic teeth",
        "clinic teeth",
        "truck load",
        "truck depot",
        "",
    ]
    profiles_df = spark.createDataFrame(
        [(n, f"the {text}") for n, text in enumerate(texts)],
        ["profile_id", "flat_text"],
    )
    semantic_index = SemanticIndex.build(
        profiles_df.coalesce(1), f"{tmp_path}/index", dimensions=2
    )
    queries = ["Dentist", "depot DENTIST", " dentist, depot", "the", "unheard of", None]
    inputs = write_inputs(
        tmp_path, scorer_replies=[{"query_text": text} for text in queries]
    )
    results = search_semantic_index(spark, inputs, f"{tmp_path}/index").toPandas()
    similarities = results.pivot(
        index="query_text", columns="profile_id", values="similarity"
    )
    assert list(similarities.index) == ["Dentist", "dentist, depot", "depot DENTIST"]
    assert similarities.loc["Dentist"].tolist() == pytest.approx(
        [1, 1, 1, 1, 0, 0], abs=1e-9
    )
    assert similarities.iloc[1].tolist() == similarities.iloc[
        2
    ].tolist() and similarities[2].equals(similarities[3])

    profile_index = ProfileIndex.build(
        profiles_df.coalesce(1), f"{tmp_path}/embedded", embedder=semantic_index
    )
    retrieved_df = profile_index.retrieve(
        spark.sql("SELECT 'dentist' AS query_text"), 4
    )
    assert sorted(to_tuples(retrieved_df)) == [
        ("dentist", profile_id) for profile_id in range(4)
    ]


def test_single_profile_corpus_has_no_discriminative_terms(spark, tmp_path):
    profile = {"profile_id": 1, "file_name": "p.json", "body": "{}"}
    inputs = write_inputs(
        tmp_path,
        candidate_profiles=[profile],
        scorer_replies=[{"query_text": "unknown"}],
    )
    assert to_tuples(profile_meaning_search(spark, inputs)) == []
