import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from holdfast.llm.arrays import prefix_sums
from holdfast.llm.language_model import LanguageModel
from holdfast.llm.markov import HiddenMarkovModel
from holdfast.llm.queries import language_model_scores
from tests.llm.corpus import lowercase_words, generate_text, table, with_edge_case_rows
from tests.support import assert_same_rows, to_tuples

SEQUENCES = [[0], [2, 1, 1, 3, 0], [3, 0], [1, 1, 2, 0], [2, 0]]
FLATTENED_SEQUENCES = np.concatenate(SEQUENCES), prefix_sums(
    np.array([len(sequence) for sequence in SEQUENCES])
)


@pytest.fixture(params=[100, 1, 2, 3], ids=lambda chunk_size: f"chunks of {chunk_size}")
def markov(request, monkeypatch):
    for name in ("_LONGEST_UNCUT", "_CHUNK_SYMBOLS"):
        monkeypatch.setattr(f"holdfast.llm.markov.{name}", request.param)
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)),
        dirichlet(np.ones(3), 3),
        np.ascontiguousarray(dirichlet(np.ones(4), 3).T),
    )


def enumerate_state_paths(markov, sequence):
    """Map each hidden state path to its joint probability with the observed sequence."""
    return {
        path: markov.start[path[0]]
        * math.prod(markov.transitions[transition] for transition in pairwise(path))
        * math.prod(markov.emissions[pair] for pair in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def reference_unigram_scores(training_texts, rows):
    counts = Counter(
        token for text in training_texts for token in [*lowercase_words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*lowercase_words(text), None]]
        yield doc_id, len(token_counts), sum(n > 0 for n in token_counts), sum(
            math.log10((n + 0.1) / total) for n in token_counts
        )


def test_forward_algorithm_matches_path_enumeration(markov):
    expected = [
        math.log10(sum(enumerate_state_paths(markov, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert markov.log10_likelihoods(*FLATTENED_SEQUENCES) == pytest.approx(
        expected, abs=1e-12
    )


def test_expected_counts_match_path_enumeration(markov):
    expected = np.zeros((3, 1 + 3 + 4))
    for sequence in SEQUENCES:
        paths = enumerate_state_paths(markov, sequence)
        for path, prob in paths.items():
            indices = [(path[0], 0), *((a, 1 + b) for a, b in pairwise(path))]
            indices += [(state, 4 + symbol) for state, symbol in zip(path, sequence)]
            np.add.at(expected, tuple(zip(*indices)), prob / sum(paths.values()))
    assert markov.expected_counts(*FLATTENED_SEQUENCES) == pytest.approx(
        expected, abs=1e-12
    )


def test_long_sequence_does_not_underflow():
    uniform_hmm = HiddenMarkovModel(
        np.full(2, 0.5), np.full((2, 2), 0.5), np.full((10, 2), 0.1)
    )
    likelihoods = uniform_hmm.log10_likelihoods(
        np.zeros(250_003, int), np.array([0, 3, 250_003])
    )
    assert likelihoods == pytest.approx([-3, -250_000])


def test_counts_are_exact_for_joined_rare_tokens_and_edge_case_rows(shuffling):
    rng = random.Random(0)
    rows = with_edge_case_rows([generate_text(rng, 60) for _ in range(20)])
    train_rows = [*rows[::2], rows[0]]
    model = LanguageModel.fit(
        table(shuffling, train_rows, "token", "count"),
        states=2,
        iterations=1,
        frequent_tokens=6,
    )
    scores_df = model.score(table(shuffling, rows, "score", "row", "rare"))
    assert_same_rows(
        scores_df.drop("score"),
        reference_unigram_scores([text for _, text in train_rows], rows),
    )
    assert all(
        -math.inf < score < 0 for (score,) in to_tuples(scores_df.select("score"))
    )


def test_single_state_token_probabilities_sum_to_one(spark):
    """With one state, tokens are independent, so each token's probability can be derived from a one-word text."""
    known = [f"w{n}" for n in range(40)]
    unseen = [
        f"{a}-{b}{c}"
        for a, b, c in product("abcdefghijklmnopqrstuvwxyz0123456789", repeat=3)
    ]
    model = LanguageModel.fit(
        table(spark, [(0, " ".join(known + known[:5] * 9))]), 1, 1, frequent_tokens=5
    )
    scores = dict(
        to_tuples(
            model.score(table(spark, enumerate(["", *known, *unseen]))).select(
                "doc_id", "score"
            )
        )
    )
    probs = 10 ** (np.array([scores[n] for n in range(len(scores))]) - scores[0])
    # Unseen words are distributed uniformly over the 4,096 shared symbols, each representing one unseen token.
    assert 10 ** scores[0] + probs[1:41].sum() + 4096 * probs[
        41:
    ].mean() == pytest.approx(1, abs=0.005)


def test_multi_state_scores_match_reference_forward_algorithm_on_long_text(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 40, lang) for lang in ["aa", "bb"] * 5]
    texts.append(
        f"{generate_text(rng, 15_000, 'aa')} {generate_text(rng, 15_000, 'bb')}"
    )
    model = LanguageModel.fit(
        table(spark, enumerate(texts[2:])), 3, 2, 80, own_symbols=50, shared_symbols=16
    )
    counts = Counter(
        token for text in texts[2:] for token in [*lowercase_words(text), ""]
    )
    words, symbols, _ = model._lexicon.look_up(pa.array(texts))
    symbol_by_token = dict(zip(words.distinct.to_pylist(), symbols))
    totals = Counter(dict.fromkeys(range(16), 0.1))
    for token, count in counts.items():
        totals[symbol_by_token[token]] += count + 0.1

    def reference_forward_score(text):
        state_probs, score = model.markov.start, 0.0
        for token in [*lowercase_words(text), ""]:
            symbol = symbol_by_token[token]
            joint = (
                state_probs
                * model.markov.emissions[symbol]
                * (counts[token] + 0.1)
                / totals[symbol]
            )
            state_probs = joint / joint.sum() @ model.markov.transitions
            score = score + math.log10(joint.sum())
        return score

    assert model.markov.emissions.shape == (66, 3)
    scores_df = model.score(table(spark, enumerate(texts))).select("doc_id", "score")
    assert_same_rows(scores_df, enumerate(map(reference_forward_score, texts)))


def test_handles_empty_input(spark):
    model = LanguageModel.fit(table(spark, []), iterations=1)
    assert (model.train_tokens, model.distinct_tokens) == (0, 0)
    assert_same_rows(
        model.score(table(spark, [(7, "new words")])).drop("score"), [(7, 3, 0, 0.0)]
    )
    assert to_tuples(model.score(table(spark, []))) == []


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, small_tables):
    docs = pd.read_parquet(f"{small_tables}/documents.parquet")
    held_out = docs.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
    )
    result_df = language_model_scores(spark, small_tables)
    expected = reference_unigram_scores(
        docs.text[~held_out], zip(docs.doc_id, docs.text)
    )
    assert_same_rows(
        result_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
    scores = result_df.toPandas()
    test_scores = scores[scores.held_out]
    assert set(test_scores.doc_id) == set(docs.doc_id[held_out])
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        test_scores.score - test_scores.base_score
    ).sum() / test_scores.n_tokens.sum() > 0.3
