import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from holdfast.llm.language_id import LanguageIdentifier, build_code_matrix
from holdfast.llm.queries import language_predictions
from tests.llm.corpus import SYLLABLES, generate_text, table, with_edge_case_rows
from tests.support import to_tuples


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 50, lang), lang)
        for n, lang in enumerate(["aa"] * 60 + ["bb", "cc"] * 10)
    ]
    invalid_rows = [
        (None, None, "ghost"),
        (1, "123", "ghost"),
        (2, "unlabelled", None),
        (3, "unknown", "und"),
    ]
    return LanguageIdentifier.fit(
        table(spark, rows + rows[:3] + invalid_rows, "cell", "value")
    )


def identify_languages(spark, identifier, texts):
    result_df = identifier.identify(table(spark, enumerate(texts))).select(
        "doc_id", "lang_pred", "score", "ambiguous"
    )
    return [row[1:] for row in sorted(to_tuples(result_df))]


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (5, 8), (12, 12), (100, 20)]
)
def test_code_matrix_meets_min_hamming_distance_and_has_no_constant_bits(
    languages, distance
):
    code_matrix = build_code_matrix(languages)
    assert min((a != b).sum() for a, b in combinations(code_matrix, 2)) >= distance
    assert (np.abs(code_matrix.sum(axis=0)) < languages).all()


def test_decode_corrects_bit_errors_and_ignores_zero_weight_bits():
    code_matrix = build_code_matrix(5)
    model = LanguageIdentifier(
        list("abcde"), code_matrix, np.empty(0), np.full(code_matrix.shape, 1 / 15)
    )
    corrupted = code_matrix * np.where(np.arange(15) < 3, -1.0, 1.0)
    assert model.decode(corrupted)[0].tolist() == [0, 1, 2, 3, 4]

    flipped_bits = np.flatnonzero(code_matrix[0] != code_matrix[1])[:5]
    margins = code_matrix[:1] * np.where(
        np.isin(np.arange(15), flipped_bits), -1.0, 1.0
    )
    assert model.decode(margins)[0] != 0
    model.trust[0] = np.where(np.isin(np.arange(15), flipped_bits), 0, 1 / 10)
    assert model.decode(margins)[0] == 0


def test_classifies_unseen_texts_despite_class_imbalance(spark, identifier):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 20
    predictions = identify_languages(
        spark, identifier, [generate_text(rng, 12, lang).upper() for lang in langs]
    )
    assert (
        identifier.languages == list(SYLLABLES)
        and [lang for lang, _, _ in predictions] == langs
    )
    assert all(score > 0.9 and not ambiguous for _, score, ambiguous in predictions)


def test_scores_match_unhashed_ngram_reference(spark):
    def count_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        return Counter(
            word[i : i + n]
            for word in padded
            for n in (1, 2, 3, 4)
            for i in range(len(word) - n + 1)
        )

    rng = random.Random(3)
    code_matrix = build_code_matrix(3)
    train_rows = [
        (n, generate_text(rng, 40, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 5)
    ]
    texts = [
        f"{generate_text(rng, 4, a)} {generate_text(rng, 2, b)}"
        for a in SYLLABLES
        for b in SYLLABLES
    ]
    counts = (
        pd.DataFrame([count_ngrams(text) for _, text, _ in train_rows])
        .groupby(np.arange(15) % 3)
        .sum()
    )
    probs = counts.div(counts.sum(axis=1), axis=0)
    probs = 0.98 * probs + 0.01 * (probs.mean() + 2**-16)

    def compute_margins(text):
        ngram_counts = pd.Series(count_ngrams(text))
        for positive, negative in (
            (probs[bit > 0].mean(), probs[bit < 0].mean()) for bit in code_matrix.T
        ):
            log_ratios = np.log(positive / negative)
            yield 2 * (ngram_counts * log_ratios).sum() / (
                (positive - negative) @ log_ratios
            ) / (ngram_counts.sum() + 20)

    correct_counts = np.ones(code_matrix.shape)
    for n, text, _ in train_rows:
        correct_counts[n % 3] += code_matrix[n % 3] * list(compute_margins(text)) > 0
    for text, (lang, score, _) in zip(
        texts,
        identify_languages(
            spark, LanguageIdentifier.fit(table(spark, train_rows)), texts
        ),
    ):
        losses = np.average(
            np.log1p(np.exp(-2 * code_matrix * list(compute_margins(text)))),
            axis=1,
            weights=correct_counts,
        )
        assert lang == list(SYLLABLES)[losses.argmin()]
        assert score == pytest.approx(
            np.exp(-6 * losses).max() / np.exp(-6 * losses).sum(), abs=0.02
        )


def test_ties_resolve_to_first_language_in_sort_order(spark):
    model = LanguageIdentifier.fit(table(spark, [(1, "kalo", "zz"), (2, "kalo", "ZZ")]))
    assert identify_languages(spark, model, ["kalo"]) == [("ZZ", 0.5, True)]


def test_scores_full_text_and_flags_mixed_languages_and_unknown_scripts_as_ambiguous(
    spark, identifier
):
    rng = random.Random(2)
    misleading_prefix_text = (
        f"{generate_text(rng, 5_000, 'aa')} {generate_text(rng, 50_000, 'bb')}"
    )
    mixed_text = f"{generate_text(rng, 500, 'aa')} {generate_text(rng, 530, 'cc')}"
    predictions = identify_languages(
        spark,
        identifier,
        [misleading_prefix_text, mixed_text, "άγνωστη γραφή εδώ μόνο"],
    )
    assert predictions[0][0] == "bb" and [
        ambiguous for _, _, ambiguous in predictions
    ] == [False, True, True]


def test_handles_edge_case_rows(spark, identifier):
    rows = with_edge_case_rows(["kalo miten"])
    result = identifier.identify(table(spark, rows, "score", "lang_pred")).toPandas()
    has_letter = result.text.map(lambda text: any(map(str.isalpha, text or "")))
    assert (
        len(result) == len(rows) and ((result.lang_pred != "und") == has_letter).all()
    )
    assert result.score.between(0, 1).all() and set(result.score[~has_letter]) == {0}
    assert to_tuples(identifier.identify(table(spark, []))) == []


def test_fit_with_zero_one_and_too_many_languages(spark):
    assert identify_languages(
        spark, LanguageIdentifier.fit(table(spark, [])), ["text"]
    ) == [("und", 0.0, True)]
    single_language_model = LanguageIdentifier.fit(table(spark, [(1, "kalo", "aa")]))
    assert identify_languages(spark, single_language_model, ["text", None]) == [
        ("aa", 1.0, False),
        ("und", 0.0, True),
    ]
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageIdentifier.fit(
            table(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )


def test_accuracy_on_held_out_documents(spark, small_tables):
    result = language_predictions(spark, small_tables).toPandas()
    docs = result.merge(
        pd.read_parquet(f"{small_tables}/documents.parquet"), how="right"
    )
    assert docs.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert (docs.lang == docs.lang_pred)[
        docs.held_out
    ].mean() > 0.98 and docs.ambiguous.mean() < 0.02
