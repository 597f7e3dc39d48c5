import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from holdfast.llm import alignment, arrays, link_counts
from holdfast.llm.alignment import TokenAligner, align_tokens
from holdfast.llm.link_counts import LinkCounts
from holdfast.llm.queries import tokenizer_alignment
from holdfast.llm.sentence_pieces import SentencePieceModel
from holdfast.llm.sparse import CsrMatrix
from holdfast.llm.vocabulary_files import (
    BYTE_PAIR_MODEL_FILE,
    SENTENCEPIECE_MODEL_FILE,
    resolve_vocabulary_path,
)
from tests.llm.corpus import SYLLABLES, generate_text, table, with_edge_case_rows
from tests.support import assert_same_rows, to_tuples

FRAGMENTS = [" ", "   ", "\n", "\xa0", "\u3000", "the", "ing", "é", "梦", "🧿", "<s>"]
FRAGMENTS += ["<|endoftext|>", "<0x41>", "1234", "'ll", "▁"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=8).map(
    "".join
)
ROWS = with_edge_case_rows(
    [generate_text(random.Random(n), 30, lang) for n in range(4) for lang in SYLLABLES]
    + FRAGMENTS
)


class ExpectedAlignment(NamedTuple):
    a_ids: list
    b_ids: list
    groups: list
    links: dict

    def notation(self):
        def format_ids(ids, start, end):
            return ",".join(map(str, ids[start:end]))

        spans = pairwise([(0, 0, 0), *self.groups])
        return ";".join(
            f"{format_ids(self.a_ids, lo[0], hi[0])}|{format_ids(self.b_ids, lo[1], hi[1])}"
            for lo, hi in spans
        )

    def id_pairs(self, kind):
        return [(self.a_ids[a], self.b_ids[b]) for a, b, _ in self.links[kind]]


@cache
def libraries():
    bpe_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(BYTE_PAIR_MODEL_FILE))
    )
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer, SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    )


@cache
def by_definition(text):
    """Compute a brute-force reference alignment by comparing every pair of tokens from the two tokenizer libraries."""
    bpe_tokenizer, sp_tokenizer = libraries()
    b_ids = sp_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(sp_tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return ExpectedAlignment([], [], [], {"overlap": [], "group": []})
    encoded = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_offsets, b_offsets = (
        np.array([0, *accumulate(map(len, tokens))])
        for tokens in (encoded.tokens, b_bytes)
    )
    group_ends, a_ends, b_ends = np.intersect1d(
        a_offsets, b_offsets, return_indices=True
    )
    links = {"overlap": [], "group": []}
    b_groups = group_ends.searchsorted(b_offsets[1:])
    for a, (start, end) in enumerate(pairwise(a_offsets)):
        overlap_bytes = np.minimum(end, b_offsets[1:]) - np.maximum(
            start, b_offsets[:-1]
        )
        links["overlap"] += [
            (a, int(b), int(overlap_bytes[b]))
            for b in np.flatnonzero(overlap_bytes > 0)
        ]
        links["group"] += [
            (a, int(b), 1)
            for b in np.flatnonzero(b_groups == group_ends.searchsorted(end))
        ]
    return ExpectedAlignment(
        encoded.ids,
        b_ids,
        list(zip(a_ends.tolist(), b_ends.tolist(), group_ends.tolist()))[1:],
        links,
    )


def reference_counts(texts, kind):
    counts = Counter(
        pair for text in texts for pair in by_definition(text).id_pairs(kind)
    )
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return counts, {
        pair for pair, count in counts.items() if count == max_counts[pair[1]]
    }


def reference_scores(rows, training_texts, kind="overlap"):
    counts, best_pairs = reference_counts(training_texts, kind)
    for doc_id, text in rows:
        expected = by_definition(text)
        pairs = expected.id_pairs(kind)
        sums = sum(pair in best_pairs for pair in pairs), sum(
            counts[pair] for pair in pairs
        )
        yield doc_id, *map(len, expected[:3]), len(
            pairs
        ), *sums, expected.notation(), len(expected.links["group"])


def select_score_columns(scored_df):
    return scored_df.select(
        "doc_id n_a n_b n_groups n_links n_best count_sum notation n_group_links".split()
    )


@pytest.fixture(scope="module")
def aligner(byte_pairs):
    return TokenAligner(
        byte_pairs,
        SentencePieceModel(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE)),
    )


@given(st.tuples(*[st.integers(0, 7)] * 3), st.integers(0, 1000))
def test_sparse_matmul_matches_dense(shape, seed):
    def to_csr(matrix):
        rows, columns = np.nonzero(matrix)
        return CsrMatrix(
            arrays.prefix_sums((matrix != 0).sum(axis=1)),
            columns,
            matrix[rows, columns],
            shape[2],
        )

    rng = np.random.default_rng(seed)
    left, right = (
        rng.choice([0, 0, 0, 1, 5, -2], (num_rows, shape[2])) for num_rows in shape[:2]
    )
    product = to_csr(left).times(to_csr(right).transposed())
    dense = np.zeros(shape[:2], int)
    dense[product.rows(), product.columns] = product.values
    assert (dense == left @ right.T).all()


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=10), st.integers(1, 64))
def test_links_and_groups_match_reference_for_any_block_size(
    aligner, texts, block_terms
):
    aligned = aligner.align(pa.array(texts))
    expected = list(map(by_definition, texts))
    assert aligner.notation(aligned).to_pylist() == [
        reference.notation() for reference in expected
    ]
    expected_with_offsets = list(
        zip(expected, aligned.a.text_offsets, aligned.b.text_offsets)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_BLOCK_TERMS", block_terms)
        for kind in ("overlap", "group"):
            expected_links = [
                (a + i, b + j, weight)
                for reference, i, j in expected_with_offsets
                for a, b, weight in reference.links[kind]
            ]
            assert [
                link for block in aligned.links(kind) for link in zip(*block)
            ] == expected_links


@pytest.mark.parametrize("kind", ["overlap", "group"])
def test_align_tokens_matches_reference_on_edge_cases(spark, aligner, kind):
    aligned_rows = align_tokens(
        table(spark, ROWS, "links", "a_ids", "a.b"), aligner, kind
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row["a.b"]) for row in aligned_rows
    ) == Counter((*row, "mine") for row in ROWS)
    for row in aligned_rows:
        expected = by_definition(row.text)
        assert (row.a_ids, row.b_ids, row.groups, row.links) == (
            *expected[:3],
            expected.links[kind],
        )


@pytest.mark.parametrize("kind", ["overlap", "group"])
def test_link_counts_match_reference_for_any_shared_pairs_limit(
    shuffling, aligner, kind, monkeypatch
):
    monkeypatch.setattr(link_counts, "_GATHERED_PAIRS", 300)
    monkeypatch.setattr(alignment, "_BLOCK_TERMS", 200)
    docs_df = table(shuffling, ROWS, "n_best", "count_sum", "row", "others", "number")
    texts = [text for _, text in ROWS]
    model = LinkCounts.fit(docs_df, aligner, kind)
    counts, best_pairs = reference_counts(texts, kind)
    assert len(best_pairs) > len({b_id for _, b_id in best_pairs})
    assert_same_rows(
        model.pairs,
        [(*pair, count, pair in best_pairs) for pair, count in counts.items()],
    )
    for shared_pairs in (0, 40, len(counts)):
        scored_df = model.score(docs_df, shared_pairs=shared_pairs).where(
            "row = others AND number = 'mine'"
        )
        assert_same_rows(
            select_score_columns(scored_df), reference_scores(ROWS, texts, kind)
        )


def test_unseen_pairs_score_zero_and_empty_input_returns_no_rows(spark, aligner):
    empty_df = table(spark, [])
    model = LinkCounts.fit(empty_df, aligner)
    assert (
        to_tuples(model.pairs)
        == to_tuples(model.score(empty_df))
        == to_tuples(align_tokens(empty_df, aligner))
        == []
    )
    assert_same_rows(
        select_score_columns(model.score(table(spark, ROWS[:2]))),
        reference_scores(ROWS[:2], []),
    )


def test_long_text_is_aligned_without_truncation(spark, aligner):
    phrase = "unbelievably 霧 kalomi"
    repeats = 120_000
    docs_df = table(spark, [(1, " ".join([phrase] * repeats))])
    ((_, *sizes, count_sum, notation, group_links),) = reference_scores(
        [(1, phrase)], [phrase]
    )
    expected = (
        1,
        *(repeats * n for n in sizes),
        repeats**2 * count_sum,
        ";".join([notation] * repeats),
        repeats * group_links,
    )
    assert to_tuples(
        select_score_columns(LinkCounts.fit(docs_df, aligner).score(docs_df))
    ) == [expected]


def test_tokenizer_alignment_report_matches_reference(spark, tiny_tables):
    docs_pdf = pd.read_parquet(f"{tiny_tables}/documents.parquet")
    expected = [
        (
            *numeric_fields,
            notation and hashlib.sha256(notation.encode()).hexdigest(),
            group_links,
        )
        for *numeric_fields, notation, group_links in reference_scores(
            zip(docs_pdf.doc_id, docs_pdf.text), docs_pdf.text
        )
    ]
    assert_same_rows(tokenizer_alignment(spark, tiny_tables), expected)
