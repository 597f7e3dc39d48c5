import math
import random
import re
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import col

from holdfast.llm.quality import (
    NUM_LEVELS,
    QualityFilter,
    binomial_cdf,
    with_text_metrics,
)
from holdfast.llm.queries import quality_verdicts
from tests.llm.corpus import generate_text, table, with_edge_case_rows, words
from tests.support import assert_same_rows, evaluate_expression, to_tuples

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def exact_binomial_cdf(events, trials):
    return float(
        sum(
            Fraction(math.comb(trials, k) * 19 ** (trials - k), 20**trials)
            for k in range(events + 1)
        )
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "A ", "b|\n", "\n"], k=rng.randint(0, 60)))
        for _ in range(200)
    ]
    rows = with_edge_case_rows(
        ["a b c d e " * 2 + generate_text(rng, 40), generate_text(rng, 50_000), *texts]
    )
    result_df = with_text_metrics(table(spark, rows, "n_words", "base_failed")).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert reference_metrics(rows[0][1])[-2:] == (10, False)
    assert_same_rows(
        result_df, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 1), (0, 86), (3, 200), (200, 200), (700, 16_000)]
    actual = evaluate_expression(
        spark,
        binomial_cdf(col("x.k"), col("x.n"), 0.05),
        cases,
        "struct<k: long, n: long>",
    )
    assert actual == pytest.approx(
        [exact_binomial_cdf(*case) for case in cases], rel=1e-9
    )


def test_calibration_selects_strictest_level_supported_by_holdout_per_stratum(
    shuffling,
):
    rng = random.Random(1)

    def make_text(num_symbols):
        return generate_text(rng, 100) + "#" * num_symbols

    # Good texts in the "code" stratum have up to 0.6 symbols per word. Duplicates in "few" count as a single text.
    code_symbol_counts = [rng.randint(0, 60) for _ in range(400)]
    good_rows = (
        [(make_text(n), "code") for n in code_symbol_counts]
        + [(make_text(0), None) for _ in range(100)]
        + [(make_text(0), "few")] * 300
    )
    holdout_df = table(
        shuffling, [(n, *row) for n, row in enumerate(good_rows)], "stratum", "level"
    )
    quality_filter = QualityFilter.calibrate(holdout_df, holdout_df.union(holdout_df))
    cutoffs = [2 * 0.05 ** (step / (NUM_LEVELS - 1)) for step in range(NUM_LEVELS)]
    level = sum(
        exact_binomial_cdf(sum(n / 100 > cutoff for n in code_symbol_counts), 400)
        <= 0.05 / 3
        for cutoff in cutoffs
    )
    assert 1 < level < NUM_LEVELS
    assert_same_rows(
        quality_filter.levels.select("stratum", "level", "n_holdout"),
        [("code", level, 400), (None, NUM_LEVELS, 100)],
    )

    cases = [
        (make_text(10), None),
        (make_text(11), None),
        (make_text(50), "code"),
        (make_text(99), "code"),
    ]
    cases += [(make_text(900), "few"), (None, None)]
    rows = [(n, *case) for n, case in enumerate(cases)] * 2
    result_df = quality_filter.judge(table(shuffling, rows, "kept", "level", "row"))
    result_df = result_df.select("doc_id", "kept", "failed_rules", "level")
    expected = [
        (True, []),
        (False, ["symbols"]),
        (True, []),
        (False, ["symbols"]),
        (True, []),
        (False, []),
    ]
    assert_same_rows(
        result_df, [(n, *outcome, "mine") for n, outcome in enumerate(expected)] * 2
    )


def test_near_duplicates_do_not_count_as_independent_calibration_samples(spark):
    rng = random.Random(2)
    originals = [generate_text(rng, 100) + " #" * 4 + "#" * 16 * i for i in range(3)]
    tokens = originals[0].split()
    variants = [originals[0] + " " * n for n in range(300)]
    variants += [
        " ".join([*tokens[: n % 100], f"extra{n}", *tokens[n % 100 :]])
        for n in range(900)
    ]
    holdout_df = table(spark, enumerate(originals + variants))
    quality_filter = QualityFilter.calibrate(holdout_df, holdout_df)
    assert (
        to_tuples(quality_filter.levels) == []
        and quality_filter.judge(holdout_df).where("NOT kept").isEmpty()
    )


def test_handles_empty_input(spark):
    quality_filter = QualityFilter.calibrate(table(spark, []), table(spark, []))
    assert (
        to_tuples(quality_filter.levels)
        == to_tuples(quality_filter.judge(table(spark, [])))
        == []
    )


def test_quality_verdicts_drops_low_quality_and_keeps_good_documents_without_python_udfs(
    spark, small_tables, capsys
):
    result_df = quality_verdicts(spark, small_tables)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", capsys.readouterr().out
    )
    docs = pd.read_parquet(f"{small_tables}/documents.parquet")
    actual = result_df.toArrow()
    expected = [
        (doc_id, *reference_metrics(text))
        for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    assert_same_rows(actual.select(["doc_id", *METRIC_COLUMNS]), expected)
    labelled = actual.to_pandas().merge(
        pd.read_parquet(f"{small_tables}/labels.parquet")
    )
    pass_rates = (
        labelled.query("rule_level > 0 and not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert (
        pass_rates[0] < 0.1
        and pass_rates[1] > 0.95
        and not (labelled.kept & labelled.base_failed).any()
    )
