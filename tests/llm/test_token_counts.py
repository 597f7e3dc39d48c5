import json

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm.byte_pairs import BytePairModel
from holdfast.llm.queries import token_counts
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.vocabulary_files import BYTE_PAIR_MODEL_FILE, resolve_vocabulary_path
from tests.llm.corpus import table, with_edge_case_rows
from tests.support import assert_same_rows, to_tuples

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x1c",
    "\x85",
    "'",
    "'s",
    "'ll",
    "'re",
    "l",
    "e",
    "the",
    "1",
    "²",
]
FRAGMENTS += [
    "!",
    "é",
    "梦",
    "😀",
    "\U00010d50",
    "<|endoftext|>",
    "<|endof",
    "ab" * 60,
    "=" * 130,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=10).map(
    "".join
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(BYTE_PAIR_MODEL_FILE)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_counts_and_ids_match_reference_tokenizer(byte_pairs, library_ids, texts):
    assert byte_pairs.count(pa.array(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]
    plain_texts = [text.replace("<|endoftext|>", "") for text in texts]
    assert byte_pairs.encode(pa.array(plain_texts)).to_pylist() == [
        library_ids(text) for text in plain_texts
    ]


def test_vocabulary_entry_unreachable_by_merges_is_not_a_single_token(tmp_path):
    config = json.loads(
        resolve_vocabulary_path(BYTE_PAIR_MODEL_FILE).read_text(encoding="utf-8")
    )
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"]["vocab"] = byte_vocab | {"bc": 256, "ab": 257, "abc": 258}
    config["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    path = tmp_path / "made_up.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    model = BytePairModel(path)
    assert {b"ab", b"bc", b"abc"} & set(model.whole_tokens.to_pylist()) == {
        b"ab",
        b"bc",
    }
    assert len(Tokenizer.from_file(str(path)).encode("abc")) == 2
    assert model.count(pa.array(["abc", "ab"])).tolist() == [2, 1]


def test_rejects_non_byte_level_model():
    with pytest.raises(ValueError, match="not a byte-level"):
        BytePairModel(resolve_vocabulary_path("word_bpe_49k.json"))


def test_handles_edge_case_rows_and_flags_rows_over_token_limit(
    spark, byte_pairs, library_ids
):
    rows = with_edge_case_rows([" a" * 512, " a" * 513, "long text " * 100_000])
    counts_df = count_tokens(table(spark, rows, "n_tokens", "over_limit"), byte_pairs)
    sizes = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    expected = [(*size, size[2] > 512) for size in sizes]
    assert [row[2:] for row in expected[:2]] == [(512, False), (513, True)]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )
    assert to_tuples(count_tokens(table(spark, []), byte_pairs)) == []


def test_report_counts_tokens_for_every_document(spark, tiny_tables, library_ids):
    docs = pd.read_parquet(f"{tiny_tables}/documents.parquet")
    expected = [
        (doc_id, len(library_ids(text))) for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    assert_same_rows(
        token_counts(spark, tiny_tables).select("doc_id", "n_tokens"), expected
    )
