import random

import pandas as pd
import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from holdfast.llm.vocabulary_files import (
    SENTENCEPIECE_MODEL_FILE,
    resolve_vocabulary_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, words

CONFLICTING_COLUMNS = (
    "score",
    "ambiguous",
    "kept",
    "n_words",
    "original",
    "row",
    "epoch",
    "key",
    "decoded",
    "lossless",
)


def run(spark, data_dir, rows, num_good_docs):
    docs = table(spark, rows, *CONFLICTING_COLUMNS).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.range(num_good_docs).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), str(data_dir))
    return docs.columns, [
        pd.read_parquet(data_dir / name) for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run the pipeline on clean documents (IDs below 200), edge cases, low-quality texts and duplicates."""
    rng = random.Random(0)
    langs = ["aa", "bb"] * 100
    rows = [
        (n, generate_text(rng, 80, lang), lang, ["x", "y", None][n % 3])
        for n, lang in enumerate(langs)
    ]
    rows[199] = (199, generate_text(rng, 20_000), None, None)
    rows += [(200 + n, text, None, "x") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (300, generate_text(rng, 80).replace(" ", " | "), "aa", "x"),
        (301, generate_text(rng, 80).upper(), "aa", "x"),
    ]
    rows += [(302, generate_text(rng, 80).replace(" ", " | "), None, "x")]
    rows += [
        rows[0],
        (400, *rows[1][1:]),
        (401, rows[2][1] + " kalo", "aa", "y"),
        (None, *rows[3][1:]),
    ]
    return run(spark, tmp_path_factory.mktemp("corpus"), rows, 200)


def test_each_filter_drops_expected_rows_and_keeps_clean_documents(finished):
    columns, (identified, filtered, deduplicated, mixed, _) = finished
    assert set(identified.doc_id).isdisjoint({200, 201, 202, 207}) and {
        300,
        301,
        302,
    } <= set(identified.doc_id)
    assert identified.set_index("doc_id").lang[[199, 302]].tolist() == ["aa", "aa"]
    assert set(filtered.doc_id.dropna()) == {*range(200), 400, 401}
    assert sorted(deduplicated.doc_id) == list(range(200))
    for output in (identified, filtered, deduplicated, mixed):
        assert list(output.columns) == columns and (
            output[list(CONFLICTING_COLUMNS)] == "mine"
        ).all(axis=None)


def test_applies_source_weights_and_encodes_entire_mixture(finished):
    _, (_, _, deduplicated, mixed, encoded) = finished
    before, after = (
        df.text.map(words).map(len).groupby(df.source.fillna("z")).sum()
        for df in (deduplicated, mixed)
    )
    assert after.tolist() == pytest.approx(
        [before.sum() * weight / 6 for weight in (1, 2, 3)], abs=0.5
    )
    assert (mixed.n_chars == mixed.text.str.len()).all()
    expected = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    ).encode(list(mixed.text))
    assert sorted(zip(encoded.doc_id, encoded.piece_ids.map(list))) == sorted(
        zip(mixed.doc_id, expected)
    )
    assert (
        set(encoded.lossless) == {True}
        and set(encoded.decoded) == {"mine"}
        and "text" not in encoded
    )


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert [len(output) for output in run(spark, tmp_path, [], 0)[1]] == [0] * 5


def test_resumes_after_failure_and_reruns_stages_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name):
        def drop_min_id(spark, docs, sf_dir):
            started_stages.append(name)
            if started_stages == ["first", "sentencepiece"]:
                raise ConnectionError("a failure made up for the test")
            return docs.orderBy("doc_id").offset(1)

        return name, drop_min_id

    def append_rows(name, *range_args):
        spark.range(*range_args).toDF("doc_id").write.parquet(
            f"{tmp_path}/{name}.parquet", mode="append"
        )

    def run_and_collect_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/out"
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("sentencepiece")]
    )
    append_rows("documents", 4)
    append_rows("labels", 4)
    with pytest.raises(ConnectionError):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [
        2,
        3,
    ] and started_stages == ["first", "sentencepiece", "sentencepiece"]
    append_rows("documents", 4, 5)
    assert run_and_collect_ids() == [2, 3, 4] and started_stages[3:] == [
        "first",
        "sentencepiece",
    ]
    (tmp_path / SENTENCEPIECE_MODEL_FILE).write_text(
        "a made-up file in place of another vocabulary"
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert run_and_collect_ids() == [2, 3, 4] and started_stages[5:] == [
        "sentencepiece"
    ]
