"""Token alignment between two tokenizers, A and B, for transferring labels or logits from one to the other.

Each tokenization of a text is a token-byte incidence matrix. The product A·Bᵀ has an entry for each pair of
overlapping tokens, whose value is the number of bytes they share. Token boundaries common to both tokenizations split
the text into groups, and the product of the two group-token incidence matrices links all tokens in the same group.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.functions.text import WHITE_SPACE
from holdfast.llm import arrays
from holdfast.llm.byte_pairs import BytePairModel
from holdfast.llm.frames import sanitize_text, with_kernel_columns
from holdfast.llm.sentence_pieces import SentencePieceModel
from holdfast.llm.sparse import CsrMatrix

LinkKind = Literal["overlap", "group"]

# The two encodings and their links use roughly 50 times as much memory as the input text.
SLICE_BYTES = arrays.SLICE_BYTES // 2
# The matrices are block diagonal, and are multiplied in blocks of about this many terms regardless of text length.
_BLOCK_TERMS = 1 << 15
# Separators that follow an id in serialized groups: within one side, after the A side, and after the B side.
_SEPARATORS = ",|;"
# Size limit for the per-task cache of word encodings.
_MAX_CACHE_BYTES = 16 << 20
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = sorted(
    {space.encode()[-2] for space in WHITE_SPACE if not space.isascii()}
)


class TokenBatch(NamedTuple):
    """One tokenizer's concatenated token ids for a batch of texts, with byte, text and group offsets."""

    ids: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray
    group_offsets: np.ndarray


class TokenLinks(NamedTuple):
    """Sorted positions of linked A and B tokens. `weight` is the number of shared bytes, or 1 for a group link."""

    a: np.ndarray
    b: np.ndarray
    weight: np.ndarray


class Alignment(NamedTuple):
    """Two tokenizations of the same bytes."""

    a: TokenBatch
    b: TokenBatch

    def groups_per_text(self) -> np.ndarray:
        """Return each text's offset into the groups."""
        return self.a.group_offsets.searchsorted(self.a.text_offsets)

    def links(self, kind: LinkKind) -> Iterator[TokenLinks]:
        """Iterate over all links of the given kind, one block at a time."""
        return {"overlap": self._overlap_links, "group": self._group_links}[kind]()

    def count_group_links(self) -> np.ndarray:
        """Count the group links in each text without computing the matrix product."""
        a_token_groups, b_group_tokens = self._group_incidence()
        return np.diff(
            a_token_groups.product_terms(b_group_tokens)[self.a.text_offsets]
        )

    def _overlap_links(self) -> Iterator[TokenLinks]:
        def build_incidence(tokens: TokenBatch, start: int, end: int) -> CsrMatrix:
            boundaries = tokens.byte_offsets[
                tokens.group_offsets[start] : tokens.group_offsets[end] + 1
            ]
            return CsrMatrix.of_stretches(boundaries - boundaries[0])

        for start, end in _iter_block_ranges(self.a.byte_offsets[self.a.group_offsets]):
            product = build_incidence(self.a, start, end).times(
                build_incidence(self.b, start, end).transposed()
            )
            a_start = self.a.group_offsets[start]
            b_start = self.b.group_offsets[start]
            yield TokenLinks(
                product.rows() + a_start, product.columns + b_start, product.values
            )

    def _group_links(self) -> Iterator[TokenLinks]:
        a_token_groups, b_group_tokens = self._group_incidence()
        for start, end in _iter_block_ranges(
            a_token_groups.product_terms(b_group_tokens)
        ):
            product = a_token_groups.block(start, end).times(b_group_tokens)
            yield TokenLinks(product.rows() + start, product.columns, product.values)

    def _group_incidence(self) -> tuple[CsrMatrix, CsrMatrix]:
        """Return A's token-by-group and B's group-by-token incidence matrices."""
        return CsrMatrix.of_stretches(
            self.a.group_offsets
        ).transposed(), CsrMatrix.of_stretches(self.b.group_offsets)


class TokenAligner:
    """Aligns the tokens of a byte-level BPE model A with those of a SentencePiece model B.

    B prepends a space to each text, so one is added for A too. Special token strings are treated as plain text. A text
    gets no tokens if it is empty, or if either model's tokens don't reproduce its exact bytes, for example when it
    contains SentencePiece's whitespace marker.
    """

    def __init__(self, a: BytePairModel, b: SentencePieceModel) -> None:
        self.a, self.b = a, b
        self._remembered = self._encode(pa.array([b" "], pa.large_binary()))

    def align(self, texts: pa.Array) -> Alignment:
        """Encode non-null texts with both models and compute their alignment groups."""
        words, word_offsets = _words(pc.utf8_replace_slice(texts, 0, 0, " "))
        encoded = self._look_up(words.dictionary)
        is_lossy = ~encoded["is_spelled"].to_numpy(zero_copy_only=False)[words.indices]
        is_valid = ~arrays.list_sums(is_lossy, word_offsets)[
            arrays.parent_indices(word_offsets)
        ]
        valid_word_offsets = arrays.prefix_sums(is_valid)[word_offsets]

        def flatten_tokens(
            id_lists: pa.ListArray, strings: pa.Array
        ) -> tuple[np.ndarray, ...]:
            id_lists = id_lists.take(words.indices.filter(is_valid))
            ids = id_lists.flatten().to_numpy()
            byte_offsets = arrays.prefix_sums(pc.binary_length(strings).to_numpy()[ids])
            return ids, byte_offsets, arrays.list_offsets(id_lists)[valid_word_offsets]

        sides = flatten_tokens(encoded["a"], self.a.strings), flatten_tokens(
            encoded["b"], self.b.strings
        )
        boundary_counts = np.zeros(sides[0][1][-1] + 1, np.int8)
        for _, boundaries, _ in sides:
            boundary_counts[boundaries] += 1
        return Alignment(
            *(
                TokenBatch(*side, np.flatnonzero(boundary_counts[side[1]] == 2))
                for side in sides
            )
        )

    def notation(self, alignment: Alignment) -> pa.Array:
        """Serialize each text's groups as `a1,a2|b1;a3|b2,b3` with decimal ids, or as "" if it has no tokens."""
        a, b = alignment
        output_indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        for side, other_offsets, terminator in (
            (a, b.group_offsets[:-1], "|"),
            (b, a.group_offsets[1:], ";"),
        ):
            string_indices = side.ids * len(_SEPARATORS)
            string_indices[side.group_offsets[1:] - 1] += _SEPARATORS.index(terminator)
            output_indices[
                np.arange(len(string_indices))
                + np.repeat(other_offsets, np.diff(side.group_offsets))
            ] = string_indices
        data, offsets = arrays.to_bytes(self._written_ids.take(output_indices))
        serialized = arrays.from_bytes(data, offsets[a.text_offsets + b.text_offsets])
        return pc.ascii_rtrim(serialized.cast(pa.large_string()), ";")

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return the encodings of distinct words in input order, encoding only the cache misses."""
        positions = pc.index_in(self._remembered["word"], words)
        is_cache_miss = np.ones(len(words), bool)
        is_cache_miss[positions.drop_null()] = False
        new_encodings = self._encode(words.filter(is_cache_miss))
        encodings = pa.concat_batches(
            [self._remembered.filter(positions.is_valid()), new_encodings]
        )
        has_capacity = self._remembered.nbytes < _MAX_CACHE_BYTES
        self._remembered = (
            pa.concat_batches([self._remembered, new_encodings])
            if has_capacity
            else encodings
        )
        return encodings.take(
            np.argsort(np.append(positions.drop_null(), np.flatnonzero(is_cache_miss)))
        )

    def _encode(self, words: pa.Array) -> pa.RecordBatch:
        texts = words.cast(pa.large_string())
        a = self.a.encode(texts)
        b = self.b.encode(pc.utf8_slice_codeunits(texts, 1))
        is_lossless = pc.and_(
            _tokens_match_words(a, self.a.strings, words),
            _tokens_match_words(b, self.b.strings, words),
        )
        return pa.record_batch(
            {"word": words, "a": a, "b": b, "is_spelled": is_lossless}
        )

    @cached_property
    def _written_ids(self) -> pa.Array:
        ids = range(max(len(self.a.strings), len(self.b.strings)))
        return pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS],
            pa.large_string(),
        )


def align_tokens(
    docs: DataFrame, aligner: TokenAligner, kind: LinkKind = "overlap"
) -> DataFrame:
    """Add each text's token ids (`a_ids` and `b_ids`), alignment `groups`, and `links` of the given kind.

    A group holds its end offsets: `a_end` and `b_end` into the ids, and `byte_end` into the text including its leading
    space. A link holds the zero-based token positions `a` and `b`, and a `weight`. There are fewer overlap links than
    tokens, whereas a group has one group link for every pair of its A and B tokens.

    Null and empty texts, and texts that either model can't encode losslessly, get empty arrays. Rows are aligned
    independently and without truncation, so duplicate rows are preserved and empty input gives empty output.
    """

    def to_struct_lists(
        fields: dict[str, np.ndarray], offsets: np.ndarray
    ) -> pa.ListArray:
        return arrays.to_lists(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
        )

    def align_batch(texts: pa.Array) -> list[pa.Array]:
        a, b = alignment = aligner.align(texts)
        text_indices = arrays.parent_indices(alignment.groups_per_text())
        groups = {
            "a_end": a.group_offsets[1:] - a.text_offsets[text_indices],
            "b_end": b.group_offsets[1:] - b.text_offsets[text_indices],
            "byte_end": a.byte_offsets[a.group_offsets[1:]]
            - a.byte_offsets[a.text_offsets[text_indices]],
        }
        all_links = TokenLinks(
            *map(
                np.concatenate, zip(np.empty((3, 0), np.int64), *alignment.links(kind))
            )
        )
        link_offsets = all_links.a.searchsorted(a.text_offsets)
        text_indices = arrays.parent_indices(link_offsets)
        links = {
            "a": all_links.a - a.text_offsets[text_indices],
            "b": all_links.b - b.text_offsets[text_indices],
            "weight": all_links.weight,
        }
        ids = [arrays.to_lists(side.ids, side.text_offsets) for side in alignment]
        return [
            *ids,
            to_struct_lists(groups, alignment.groups_per_text()),
            to_struct_lists(links, link_offsets),
        ]

    schema = (
        "a_ids array<int>, b_ids array<int>, groups array<struct<a_end: int, b_end: int, byte_end: int>>, "
        "links array<struct<a: int, b: int, weight: int>>"
    )
    return with_kernel_columns(docs, sanitize_text(), align_batch, schema, SLICE_BYTES)


def _words(prefixed_texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split space-prefixed texts into words that both models encode independently; also return each text's offset.

    Neither model merges across the boundary before a space, unless that space follows other whitespace. A trailing
    space stays attached to the last word, because B would produce no tokens for it on its own.
    """
    data, offsets = arrays.to_bytes(prefixed_texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    space_positions = np.flatnonzero(data[2:] == ord(" ")) + 2
    follows_whitespace = (data[space_positions - 1] <= ord(" ")) | np.isin(
        data[space_positions - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[
        space_positions[~follows_whitespace & ~is_boundary[space_positions + 1]]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.from_bytes(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(offsets)


def _tokens_match_words(
    id_lists: pa.ListArray, strings: pa.Array, words: pa.Array
) -> pa.BooleanArray:
    """Check whether each list of token ids decodes to the exact bytes of its word."""
    data, offsets = arrays.to_bytes(strings.take(id_lists.flatten()))
    return pc.equal(
        arrays.from_bytes(data, offsets[arrays.list_offsets(id_lists)]), words
    )


def _iter_block_ranges(cumulative_cost: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split items into consecutive ranges that each cost about `_BLOCK_TERMS`, given the prefix sums of their costs."""
    starts = cumulative_cost.searchsorted(
        np.arange(0, cumulative_cost[-1], _BLOCK_TERMS)
    )
    return pairwise(np.union1d(starts, [len(cumulative_cost) - 1]))
