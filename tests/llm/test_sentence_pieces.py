import hashlib

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from holdfast.llm.queries import sentencepiece_round_trip
from holdfast.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from holdfast.llm.vocabulary_files import (
    SENTENCEPIECE_MODEL_FILE,
    resolve_vocabulary_path,
)
from tests.llm.corpus import table, with_edge_case_rows
from tests.support import assert_same_rows, to_tuples

# Runs of spaces produce tied merge scores, and runs of over 95 symbols use the heap-based merge.
FRAGMENTS = [
    " ",
    "  ",
    " " * 37,
    " " * 101,
    "▁",
    "\n",
    ";\r",
    "a",
    "the",
    "ing",
    "ab" * 60,
]
FRAGMENTS += ["é", "梦", "🧿", "<s>", "\x00"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=8).map(
    "".join
)
# Unknown and control ids, byte-fallback ids for a space and the three bytes of "€", and whitespace pieces.
IDS = st.sampled_from([0, 1, 2, 35, 229, 133, 175, 259, 28705]) | st.integers(0, 31999)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    )


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(st.lists(st.lists(IDS), min_size=1))
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_encode_matches_sentencepiece_for_every_vocabulary_piece(model, library):
    pieces = library.id_to_piece(list(range(len(library))))
    assert model.encode(pa.array(pieces)).to_pylist() == library.encode(pieces)


def test_audit_raises_on_id_mismatch(model):
    with pytest.raises(ValueError, match="differently"):
        model.audit(pa.array(["one"]), model.encode(pa.array(["two"])))


def test_audit_validates_decoding_of_every_text(spark, model, monkeypatch):
    """Patch the decoder to corrupt a single text in the middle of a batch."""
    original_decode = SentencePieceModel.decode
    monkeypatch.setattr(
        SentencePieceModel,
        "decode",
        lambda *args: pc.replace_substring(original_decode(*args), "21", "12"),
    )
    with pytest.raises(
        PythonException, match="decodes this text's ids differently: 'text 21'"
    ):
        encode_pieces(
            table(spark, [(n, f"text {n}") for n in range(40)]), model, decode=True
        ).collect()


def test_preserves_edge_case_rows_and_overwrites_conflicting_columns(
    spark, model, library
):
    rows = with_edge_case_rows(["A plain sentence.", "long text " * 100_000])
    docs = table(spark, rows, "piece_ids", "decoded", "a.b")
    result = decode_pieces(encode_pieces(docs, model), model)
    id_lists = [library.encode(text or "") for _, text in rows]
    expected = [
        (row[0], "mine", ids, len(ids), library.decode(ids))
        for row, ids in zip(rows, id_lists)
    ]
    assert_same_rows(
        result.select("doc_id", "`a.b`", "piece_ids", "n_tokens", "decoded"), expected
    )


def test_handles_null_ids_and_empty_input(spark, model):
    ids_df = spark.sql("VALUES (array(264, NULL, 264)), (NULL) AS t(piece_ids)")
    assert to_tuples(decode_pieces(ids_df, model).select("decoded")) == [
        ("a a",),
        ("",),
    ]
    assert to_tuples(encode_pieces(table(spark, []), model, decode=True)) == []


def test_round_trip_report_hashes_match_sentencepiece(spark, tiny_tables, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pd.read_parquet(f"{tiny_tables}/documents.parquet")
    encoded = zip(docs.doc_id, library.encode(list(docs.text)))
    expected = [
        (
            n,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for n, ids in encoded
    ]
    assert_same_rows(sentencepiece_round_trip(spark, tiny_tables), expected)
