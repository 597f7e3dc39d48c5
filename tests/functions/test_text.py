"""Tests for text and JSON functions. All inputs are synthetic, and several are intentionally malformed."""

from holdfast.functions.json_fields import extract_json_fields
from holdfast.functions.text import (
    RewriteRule,
    fill_template,
    normalize_text,
    rewrite_phrases,
    strip,
    title_case,
    word_count,
    words,
)
from tests.support import evaluate_expression


def test_strip_and_word_count_handle_unicode_whitespace(spark):
    texts = ["\N{NO-BREAK SPACE}\ta\N{EM SPACE}b \N{IDEOGRAPHIC SPACE}\n", "", None]
    assert evaluate_expression(spark, strip("x"), texts) == ["a\N{EM SPACE}b", "", None]
    assert evaluate_expression(spark, word_count("x"), texts) == [2, 0, None]


def test_words_and_title_case(spark):
    assert evaluate_expression(spark, words("x"), ["Société_2 PE-backed"]) == [
        ["société", "2", "pe", "backed"]
    ]
    assert evaluate_expression(spark, title_case("x"), ["ab2cd", "éLAN_vital", ""]) == [
        "Ab2Cd",
        "Élan_Vital",
        "",
    ]


def test_normalization_composes_accents_and_converts_punctuation_to_ascii(spark):
    texts = ["Cafe\N{COMBINING ACUTE ACCENT} — “smart” quotes", " it’s ﬁne' ", "", None]
    expected = ['Café - "smart" quotes', " it\"s ﬁne' ", "", None]
    assert evaluate_expression(spark, normalize_text("x"), texts) == expected
    assert evaluate_expression(spark, normalize_text("x"), expected) == expected


def test_rewrites_apply_in_order_and_only_to_whole_words(spark):
    rules = [
        RewriteRule("a.b", "c"),
        RewriteRule("c d", "$1\\"),
        RewriteRule("o", "O!", whole_text_only=True),
    ]
    unmatched_texts = [
        "axb",
        "éa.b",
        "a.b_",
        "2a.b",
        "\N{MATHEMATICAL BOLD SMALL A}a.b",
        "o o",
        None,
    ]
    results = evaluate_expression(
        spark, rewrite_phrases("x", rules), ["A.B d", "a.b,a.b", "o", *unmatched_texts]
    )
    assert results == ["$1\\", "c,c", "O!", *unmatched_texts]


def test_fill_template_treats_braces_percent_signs_and_values_as_literals(spark):
    template_expr = fill_template('{"a": 5%} $$ $text|$text', {"text": "x"})
    assert evaluate_expression(spark, template_expr, ["%s $text", None]) == [
        '{"a": 5%} $ %s $text|%s $text',
        '{"a": 5%} $ |',
    ]


def test_extract_json_fields_requires_single_valid_object(spark):
    invalid_docs = [
        None,
        "",
        "[{}]",
        "3",
        '{"a": 1} x',
        '{"a": 1}{}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "[" * 100_000,
    ]
    assert evaluate_expression(
        spark, extract_json_fields("x", {"a": ["a"]}), [*invalid_docs, " {} "]
    ) == [*[None] * len(invalid_docs), {"a": None}]


def test_extract_json_fields_distinguishes_value_types(spark):
    expected_by_value = {
        '"85"': ("string", "85", None),
        "85.0": ("real", "85.0", None),
        "null": ("null", None, None),
        '{"z": 1, "é": [true]}': ("object", '{"z":1,"é":[true]}', None),
        '["x", 1, null]': ("list", '["x",1,null]', ["x"]),
        '"\\ud800"': ("string", "?", None),
    }
    documents = [f'{{"a": [{{"b": 0, "b": {value}}}]}}' for value in expected_by_value]
    results = evaluate_expression(
        spark,
        extract_json_fields("x", {"b": ["a", 0, "b"]})["b"],
        [*documents, '{"a": []}', '{"a": "b"}'],
    )
    assert [field and tuple(field.values()) for field in results] == [
        *expected_by_value.values(),
        None,
        None,
    ]
