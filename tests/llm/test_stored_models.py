"""A saved and reloaded model matches the fitted model, even after the fit's intermediate tables are cleaned up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.language_id import LanguageIdentifier
from holdfast.llm.language_model import LanguageModel
from holdfast.llm.parameters import load_parameters, save_parameters
from holdfast.llm.quality import QualityFilter
from holdfast.llm.toxicity import ClassifierChain
from holdfast.sources.storage import working_scope
from tests.llm.corpus import generate_text, table, with_edge_case_rows
from tests.support import assert_same_rows


def corpus(seed, size):
    """Generate (doc_id, text, lang) rows in which every fourth text ends in the synthetic insult "zorg"."""
    rng = random.Random(seed)
    langs = [rng.choice(["aa", "bb"]) for _ in range(size)]
    return [
        (n, generate_text(rng, 30, lang) + " zorg" * (n % 4 == 0), lang)
        for n, lang in enumerate(langs)
    ]


def fit_language_model(docs):
    return LanguageModel.fit(docs, states=3, iterations=1, frequent_tokens=50)


def fit_chain(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 4 = 0 AS insult", "false AS threat")
    return ClassifierChain.fit(docs, labels, ["insult", "threat"], folds=2)


def fit_quality(docs):
    return QualityFilter.calibrate(docs, docs.select("doc_id"))


MODELS = {
    "language": (LanguageIdentifier.fit, LanguageIdentifier.identify),
    "language_model": (fit_language_model, LanguageModel.score),
    "toxicity": (fit_chain, ClassifierChain.classify),
    "quality": (fit_quality, QualityFilter.judge),
}


@pytest.mark.parametrize("training_rows", [300, 0])
@pytest.mark.parametrize("name", MODELS)
def test_reloaded_model_matches_fitted_model_on_unseen_texts(
    spark, tmp_path, name, training_rows
):
    fit, transform = MODELS[name]
    new_docs = table(
        spark,
        [
            *corpus(1, 12),
            *with_edge_case_rows(["one more"]),
            (99, corpus(2, 1)[0][1].upper(), "aa"),
        ],
    )
    with working_scope(spark):
        fitted = fit(table(spark, corpus(0, training_rows)))
        expected = [
            tuple(row)
            for row in transform(fitted, new_docs).drop("failed_rules").collect()
        ]
        fitted.save(spark, f"{tmp_path}/model")
    reloaded = type(fitted).load(spark, f"{tmp_path}/model")
    assert_same_rows(
        transform(reloaded, new_docs).drop("failed_rules"), expected, tolerance=1e-12
    )


def test_parameter_round_trip_preserves_values_dtypes_and_shapes(spark, tmp_path):
    arrays = {
        "matrix": np.arange(6, dtype=np.float32).reshape(2, 3).T / 7,
        "extremes": np.array([-np.inf, 5e-324]),
        "no_rows": np.zeros((0, 4), np.int64),
    }
    words = pa.array(["", "ends in \x00", "霧"])
    save_parameters(spark, f"{tmp_path}/parameters", words=words, **arrays)
    reloaded = load_parameters(spark, f"{tmp_path}/parameters")
    assert reloaded["words"].equals(words)
    for name, values in arrays.items():
        np.testing.assert_array_equal(reloaded[name], values, strict=True)
