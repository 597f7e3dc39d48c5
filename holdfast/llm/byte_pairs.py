"""Byte-level BPE with a fast path for pre-tokens that encode to a single token.

A string in the vocabulary does not necessarily encode to one token, because the merge order may segment it differently.
Each vocabulary string is therefore merged once at load time, and those that yield a single token are cached. Pre-tokens
found in this cache skip merging. The rest are deduplicated and merged once per batch.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from holdfast.llm import arrays
from holdfast.llm.merging import PairMerger

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contraction suffixes that the byte-level split pattern keeps attached to the apostrophe.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Vocabulary files map these bytes to the same code point, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BytePairModel:
    """A plain byte-level BPE model loaded from a `tokenizers` JSON file. Raises `ValueError` for other model types."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(
                f"{path} is not a byte-level BPE model without normalization, affixes or dropout"
            )
        vocab = config["model"]["vocab"]
        added_tokens = config["added_tokens"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
            enumerate(unprintable, 0x100)
        )
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in added_tokens
        }

        self.size = max(id_to_bytes) + 1
        self.special_strings = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [vocab[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)],
            np.int32,
        )
        ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self._merger = PairMerger(
            (vocab[left], vocab[right], vocab[left + right], rank)
            for (left, right), rank in ranks.items()
        )
        ids, offsets = self._merge(self.strings)
        is_single_token = np.diff(offsets) == 1
        self.whole_tokens = self.strings.filter(is_single_token)
        self._whole_ids = ids[offsets[:-1][is_single_token]]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. Each special token string counts as one token."""
        segments = arrays.to_lists(texts, np.arange(len(texts) + 1))
        if self.special_strings:
            segments = pc.split_pattern_regex(
                texts, "|".join(map(re.escape, self.special_strings))
            )
        segment_offsets = arrays.list_offsets(segments)
        pre_tokens, offsets = _pre_tokenize(segments.flatten())
        counts = pc.list_value_length(
            self._encode_pre_tokens(pre_tokens.dictionary)
        ).take(pre_tokens.indices)
        non_special_counts = arrays.list_sums(
            counts.to_numpy().astype(np.int64), offsets[segment_offsets]
        )
        return non_special_counts + np.diff(segment_offsets) - 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. Special token strings are treated as plain text and never get special ids."""
        pre_tokens, offsets = _pre_tokenize(texts)
        return arrays.concat_lists(
            self._encode_pre_tokens(pre_tokens.dictionary).take(pre_tokens.indices),
            offsets,
        )

    def _encode_pre_tokens(self, unique_pre_tokens: pa.Array) -> pa.ListArray:
        cache_indices = (
            pc.index_in(unique_pre_tokens, self.whole_tokens).fill_null(-1).to_numpy()
        )
        is_single_token = cache_indices >= 0
        merged_ids, merged_offsets = self._merge(
            unique_pre_tokens.filter(~is_single_token)
        )
        sizes = np.ones(len(unique_pre_tokens), np.int64)
        sizes[~is_single_token] = np.diff(merged_offsets)
        ids = np.repeat(self._whole_ids[cache_indices], sizes)
        ids[np.repeat(~is_single_token, sizes)] = merged_ids
        return arrays.to_lists(ids, arrays.prefix_sums(sizes))

    def _merge(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.to_bytes(strings)
        return self._merger.merge(self._byte_ids[data], offsets)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Apply a vectorized byte-level split pattern, returning the pre-tokens and each text's offset into them.

    A pre-token is a contraction or a run of letters, numbers, whitespace or other characters. The last whitespace
    character before non-whitespace text is split from its run and, if it is a space, prepended to that text.
    """
    codepoints, offsets = arrays.code_points(texts)
    char_classes = arrays.map_characters(codepoints, _classify_character, np.uint8)
    is_text_boundary = np.zeros(len(codepoints) + 1, bool)
    is_text_boundary[offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_split[:-2] |= is_last_space
    is_split[1:-1] &= ~(is_last_space & (codepoints[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_split[:-1])
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for i, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + i]]
            starts = starts[codepoints[starts + i] == ord(letter)]
        is_split[starts + 1], is_split[starts + len(contraction)] = False, True

    data, byte_offsets = arrays.to_bytes(texts)
    is_byte_split = np.append(data & 0xC0 != 0x80, True)
    is_byte_split[is_byte_split.copy()] = is_split
    split_offsets = np.flatnonzero(is_byte_split)
    return arrays.from_bytes(
        data, split_offsets
    ).dictionary_encode(), split_offsets.searchsorted(byte_offsets)


def _classify_character(character: str) -> int:
    """Classify a character by probing `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SPACE, "\t")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _OTHER
