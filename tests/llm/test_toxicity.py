"""Toxicity classifier tests. The abusive words are synthetic: "grumk" is an insult and "zarrow" is a threat."""

import math
import random
import re
from itertools import product

import numpy as np
import pandas as pd
import pytest

from holdfast.llm.logistic import CooMatrix, fit_logistic, sigmoid
from holdfast.llm.queries import read_documents, read_labels, toxicity_scores
from holdfast.llm.toxicity import ClassifierChain
from tests.llm.corpus import generate_text, table, with_edge_case_rows
from tests.support import assert_same_rows, to_tuples

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def generate_labelled_texts(count, seed):
    rng = random.Random(seed)
    flags = [(rng.random() < 0.2, rng.random() < 0.15) for _ in range(count)]
    texts = [
        f"{generate_text(rng, 20)} {'Grumk!' * insult} {generate_text(rng, 9)} {'zarrow' * threat}"
        for insult, threat in flags
    ]
    return texts, [
        (n, int(insult), int(threat), int(insult or threat))
        for n, (insult, threat) in enumerate(flags)
    ]


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = generate_labelled_texts(400, 0)
    edge_case_labels = [
        labels[0],
        (5, None, None, None),
        (None, 1, 1, 1),
        (400, 0, None, 0),
        (9999, 1, 1, 1),
    ]
    docs = table(spark, with_edge_case_rows(texts), "fold", "targets", "toxic")
    return ClassifierChain.fit(
        docs,
        spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA).coalesce(1),
        CATEGORIES,
    )


def test_solver_converges_to_regularised_optimum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 4))
    targets = dense @ [2, -1, 0, 1] + rng.normal(size=300) > 0
    sample_weights = rng.integers(0, 2, 300) * 1.0
    empty = np.empty(0, int)
    weights = fit_logistic(
        CooMatrix(empty, empty, empty, (300, 0)).beside(dense),
        targets,
        sample_weights,
        0.5,
    )
    assert (
        np.abs(
            dense.T @ (sample_weights * (sigmoid(dense @ weights) - targets))
            + 0.5 * weights
        ).max()
        < 0.01
    )


def test_predicts_every_category_on_unseen_texts(spark, chain):
    texts, labels = generate_labelled_texts(200, 1)
    predictions = sorted(
        to_tuples(
            chain.classify(table(spark, enumerate(texts))).select("doc_id", *CATEGORIES)
        )
    )
    assert (np.array(predictions) == np.array(labels)).mean(axis=0).min() >= 0.99


def test_scores_match_reference_implementation(spark, chain):
    def compute_reference_scores(text):
        words = set(re.findall("[a-z]+", text.lower()))
        probs = []
        for link in chain.links:
            features = [
                scale * (word in words)
                for word, scale in zip(chain.vocabulary.to_pylist(), link.word_scales)
            ]
            probs.append(
                1
                / (
                    1
                    + math.exp(
                        -np.dot(
                            [*features, 1, math.log1p(len(words)), *probs], link.weights
                        )
                    )
                )
            )
        return probs

    texts, _ = generate_labelled_texts(40, 2)
    scored = chain.classify(table(spark, enumerate(texts))).select(
        "text", *[f"{c}_probability" for c in CATEGORIES]
    )
    assert_same_rows(
        scored, [(text, *compute_reference_scores(text)) for text in texts]
    )


def test_last_model_uses_earlier_probabilities_as_features(chain):
    assert [len(link.weights) - len(chain.vocabulary) for link in chain.links] == [
        2,
        3,
        4,
    ]
    assert (chain.links[-1].weights[-2:] > 0).all()


def test_overfitted_earlier_model_gets_low_weight(spark):
    """Labels are random, but each word appears in 20 texts of one fold, so a model can memorise but not generalise."""
    rng = random.Random(2)
    label_by_word = {
        "".join(rng.choices("abcdefgh", k=12)): rng.randint(0, 1) for _ in range(60)
    }
    candidates = table(
        spark,
        [
            (n, f"{word} {suffix}")
            for n, word in enumerate(label_by_word)
            for suffix in range(150)
        ],
    )
    in_one_fold = (
        candidates.where("pmod(xxhash64(0, text), 3) = doc_id % 3")
        .toPandas()
        .groupby("doc_id")
        .head(20)
    )
    examples = [(text, label_by_word[text.split()[0]]) for text in in_one_fold.text]
    docs = table(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    labels_df = spark.createDataFrame(
        [(n, label, 0, label) for n, (_, label) in enumerate(examples)], LABEL_SCHEMA
    ).coalesce(1)
    chain = ClassifierChain.fit(docs, labels_df, ["insult", "toxic"])
    assert len(chain.vocabulary) > 50 and chain.links[1].weights[-1] < 0.5


def test_duplicates_of_long_toxic_text_do_not_change_scores(spark):
    """The row limit equals the number of distinct texts, so any sampled duplicate would displace one of them."""
    texts, labels = generate_labelled_texts(400, 0)
    long_text = f"{generate_text(random.Random(4), 12_000, 'cc')} {generate_text(random.Random(5), 12_000)} grumk"
    new_texts, new_labels = generate_labelled_texts(200, 1)

    def fit_and_score(num_copies):
        docs = table(spark, enumerate(texts + [long_text] * num_copies))
        labels_df = spark.createDataFrame(
            labels + [(400 + n, 1, 0, 1) for n in range(num_copies)], LABEL_SCHEMA
        ).coalesce(1)
        chain = ClassifierChain.fit(docs, labels_df, ["toxic"], max_training_rows=401)
        return (
            chain.classify(table(spark, enumerate(new_texts)))
            .toPandas()
            .sort_values("doc_id")
        )

    baseline = fit_and_score(1)
    with_duplicates = fit_and_score(300)
    assert (with_duplicates.toxic == np.array(new_labels)[:, -1]).mean() >= 0.99
    assert with_duplicates.toxic_probability.tolist() == pytest.approx(
        baseline.toxic_probability.tolist()
    )


def test_toxic_near_duplicates_do_not_add_benign_words_to_vocabulary(spark):
    texts, labels = generate_labelled_texts(400, 0)
    benign_words = generate_text(random.Random(4), 300, "cc").split()
    variants = [
        " ".join([*benign_words[:n], str(n), *benign_words[n + 1 :], "grumk"])
        for n in range(200)
    ]
    labels_df = spark.createDataFrame(
        labels + [(400 + n, 1, 0, 1) for n in range(200)], LABEL_SCHEMA
    ).coalesce(1)
    chain = ClassifierChain.fit(
        table(spark, enumerate(texts + variants)), labels_df, ["toxic"]
    )
    assert set(chain.vocabulary.to_pylist()) & {*benign_words, "grumk", "zarrow"} == {
        "grumk",
        "zarrow",
    }


@pytest.mark.parametrize("length", [3, 80])
def test_trains_on_both_clean_text_and_its_toxic_near_duplicate(spark, length):
    clean_texts = [generate_text(random.Random(n), length) for n in range(40)]
    docs = table(
        spark, enumerate(clean_texts + [f"{text} grumk" for text in clean_texts])
    )
    labels_df = spark.createDataFrame(
        [(n, 0, 0, n // 40) for n in range(80)], LABEL_SCHEMA
    ).coalesce(1)
    scored = ClassifierChain.fit(docs, labels_df, ["toxic"]).classify(docs)
    assert_same_rows(
        scored.select("doc_id", "toxic"), [(n, n >= 40) for n in range(80)]
    )


def test_uses_every_significant_word(spark):
    """Each of 2,401 synthetic insults appears only in 12 toxic texts. Word order is shuffled to avoid duplicates."""
    rng = random.Random(6)
    insults = ["grumk" + "".join(suffix) for suffix in product("abcdefg", repeat=4)]
    subsets = [insults[n % 10 :: 10] for n in range(120)]
    toxic_texts = [
        f"{' '.join(rng.sample(subset, len(subset)))} {generate_text(rng, 9)}"
        for subset in subsets
    ]
    texts = toxic_texts + [generate_text(rng, 240) for _ in range(400)]
    labels_df = spark.createDataFrame(
        [(n, 0, 0, int(n < len(toxic_texts))) for n in range(len(texts))], LABEL_SCHEMA
    ).coalesce(1)
    chain = ClassifierChain.fit(table(spark, enumerate(texts)), labels_df, ["toxic"])
    weights = dict(zip(chain.vocabulary.to_pylist(), chain.links[0].weights))
    assert sum(weights.get(word, 0) > 0 for word in insults) == len(insults)


def test_duplicate_texts_take_max_label_per_category(spark):
    texts, labels = generate_labelled_texts(400, 0)
    insult_labels = [(n, insult, None, 0) for n, insult, _, _ in labels]
    threat_labels = [(400 + n, 0, threat, 0) for n, _, threat, _ in labels]
    labels_df = spark.createDataFrame(
        insult_labels + threat_labels, LABEL_SCHEMA
    ).coalesce(1)
    chain = ClassifierChain.fit(
        table(spark, enumerate(texts * 2)), labels_df, ["insult", "threat"]
    )
    scored = (
        chain.classify(table(spark, enumerate(texts))).toPandas().sort_values("doc_id")
    )
    probs = scored[["insult_probability", "threat_probability"]].to_numpy()
    assert np.abs(probs - np.array(labels)[:, 1:3]).max() < 0.1


def test_handles_edge_case_rows_and_detects_threat_at_end_of_long_text(spark, chain):
    rows = with_edge_case_rows(
        [generate_text(random.Random(3), 30) * 5_000 + " zarrow"]
    )
    scored = chain.classify(table(spark, rows, "toxic", "toxic_probability")).toPandas()
    assert (
        len(scored) == len(rows)
        and scored.toxic.tolist() == (scored.doc_id == 0).tolist()
    )
    assert set(scored.toxic_probability[scored.text.isna() | (scored.text == "")]) == {
        0
    }
    assert to_tuples(chain.classify(table(spark, []))) == []


def test_predicts_non_toxic_when_fitted_without_labels(spark):
    docs = table(spark, [(1, "grumk")])
    chain = ClassifierChain.fit(
        docs, spark.createDataFrame([], LABEL_SCHEMA).limit(0), ["insult", "toxic"]
    )
    assert to_tuples(chain.classify(docs).select("toxic", "toxic_probability")) == [
        (False, 0.0)
    ]


def test_false_positive_rate_and_recall_on_held_out_documents(
    spark, large_tables, tmp_path
):
    read_labels(spark, large_tables).where("doc_id % 4 > 0").write.parquet(
        f"{tmp_path}/labels"
    )
    inputs = {
        "documents": f"{large_tables}/documents.parquet",
        "labels": f"{tmp_path}/labels",
    }
    scores = toxicity_scores(spark, inputs).toPandas().set_index("doc_id")
    true_labels = (
        pd.read_parquet(f"{large_tables}/labels.parquet")
        .query("doc_id % 4 == 0")
        .set_index("doc_id")
        .toxic
    )
    flag_rate_by_label = scores.toxic[true_labels.index].groupby(true_labels).mean()
    assert len(scores) == read_documents(spark, large_tables).count()
    assert flag_rate_by_label[0] < 0.01 and flag_rate_by_label[1] > 0.85
