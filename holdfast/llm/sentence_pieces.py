"""SentencePiece encoding and decoding for BPE vocabularies.

Two adjacent symbols can merge if their concatenation is a piece, and the pair with the highest-scoring piece merges
first. Pieces never cross word boundaries, so each distinct word in a batch is encoded only once. The sentencepiece
library is used only to load the model file and validate the results, not to produce them.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact
from sentencepiece import SentencePieceProcessor

from holdfast.llm import arrays
from holdfast.llm.frames import sanitize_text, with_kernel_columns
from holdfast.llm.merging import PairMerger

# Encoding and decoding use about 20 times as much memory as the input text.
_SLICE_BYTES = arrays.SLICE_BYTES // 2
_SPACE_MARK = "▁"
# Python decodes each invalid UTF-8 byte to one of these surrogates; SentencePiece emits a replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
# Texts that detect unsupported models: unigram models, Unicode normalization and different whitespace handling.
_VALIDATION_TEXTS = [
    "Unbelievably hyperparameterized thingamajigs",
    "  two  spaces ",
    "ﬁ ① é\t\n\U0001f9ff",
]


class SentencePieceModel:
    """A BPE model with byte fallback and no text normalization. Loading any other kind raises `ValueError`."""

    def __init__(self, path: str | Path) -> None:
        self._library = processor = SentencePieceProcessor(model_file=str(path))
        pieces = processor.id_to_piece(list(range(len(processor))))
        byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece_id, piece in enumerate(pieces)
            if processor.is_byte(piece_id)
        }
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_to_id = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in reserved_checks)
        }
        if len(byte_ids) < 256 or any(
            " " in piece.lstrip(" ") for piece in piece_to_id
        ):
            raise ValueError(
                f"{path} lacks byte fallback, or has pieces that span words"
            )

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([value]) for value, piece_id in byte_ids.items()
        }
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self.strings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(pieces))],
            pa.large_binary(),
        )
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in range(len(pieces))]
        )
        self._starts_word = np.array(
            [piece.startswith(_SPACE_MARK) for piece in pieces]
        )
        self._byte_ids = np.array([byte_ids[value] for value in range(256)], np.int32)
        self._characters = {
            piece: piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._merger = PairMerger(self._rules(piece_to_id))
        if self.encode(pa.array(_VALIDATION_TEXTS)).to_pylist() != processor.encode(
            _VALIDATION_TEXTS
        ):
            raise ValueError(
                f"{path} is not a merge-type model that leaves text unnormalized"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, without BOS or EOS ids."""
        words, text_offsets = _words(texts)
        dict_encoded = words.dictionary_encode()
        code_points, offsets = arrays.code_points(
            dict_encoded.dictionary.cast(pa.large_string())
        )
        symbols, offsets = self._merger.merge(
            arrays.map_characters(code_points, self._symbol, np.int32), offsets
        )
        ids_per_word = arrays.concat_lists(self._with_byte_fallback(symbols), offsets)
        return arrays.concat_lists(
            ids_per_word.take(dict_encoded.indices), text_offsets
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Control ids produce no output, and each invalid byte becomes U+FFFD."""
        ids = id_lists.flatten().to_numpy()
        offsets = arrays.list_offsets(id_lists)
        data, byte_offsets = arrays.to_bytes(self.strings.take(ids))
        # A control id terminates a byte sequence, so the segments between control ids are decoded separately.
        boundaries = np.union1d(offsets, np.flatnonzero(self._is_control[ids]))
        segments = [
            _decode_utf8(raw)
            for raw in arrays.from_bytes(data, byte_offsets[boundaries]).to_pylist()
        ]
        texts = pc.binary_join(
            arrays.to_lists(
                pa.array(segments, pa.string()), boundaries.searchsorted(offsets)
            ),
            "",
        )
        # Strip the dummy prefix space added during encoding from the first non-empty piece.
        first_nonempty = (
            byte_offsets.searchsorted(byte_offsets[offsets[:-1]], "right") - 1
        )
        has_prefix = np.append(self._starts_word[ids], False)[first_nonempty]
        return pc.if_else(has_prefix, pc.utf8_slice_codeunits(texts, 1), texts)

    def audit(
        self, texts: pa.Array, id_lists: pa.ListArray, decoded: pa.Array | None = None
    ) -> None:
        """Raise `ValueError` if the ids, or the `decoded` texts if given, differ from the sentencepiece library's."""
        for row_idx, text in enumerate(texts.to_pylist()):
            expected_ids = self._library.encode(text)
            if expected_ids != id_lists[row_idx].values.to_numpy().tolist():
                raise ValueError(
                    f"The sentencepiece library encodes this text differently: {text[:200]!r}"
                )
            if (
                decoded is not None
                and self._library.decode(expected_ids) != decoded[row_idx].as_py()
            ):
                raise ValueError(
                    f"The sentencepiece library decodes this text's ids differently: {text[:200]!r}"
                )

    def _symbol(self, character: str) -> int:
        """Return a character's piece id, or its code point plus the vocabulary size if it is out of vocabulary."""
        return self._characters.get(character, len(self.strings) + ord(character))

    def _rules(
        self, piece_to_id: dict[str, int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield a merge rule for every split of a piece into two symbols. Equal scores get equal priorities."""
        scores = np.array(
            [self._library.get_score(piece_id) for piece_id in piece_to_id.values()]
        )
        for (piece, piece_id), priority in zip(
            piece_to_id.items(), np.unique(-scores, return_inverse=True)[1]
        ):
            for split_idx in range(1, len(piece)):
                parts = piece[:split_idx], piece[split_idx:]
                left, right = (
                    self._symbol(part) if len(part) == 1 else piece_to_id.get(part)
                    for part in parts
                )
                if left is not None and right is not None:
                    yield left, right, piece_id, priority

    def _with_byte_fallback(self, symbols: np.ndarray) -> pa.ListArray:
        """Map each symbol to its piece id, or to the ids of its UTF-8 bytes if it is out of vocabulary."""
        is_oov = symbols >= len(self.strings)
        characters = [
            chr(code_point)
            for code_point in (symbols[is_oov] - len(self.strings)).tolist()
        ]
        data, offsets = arrays.to_bytes(pa.array(characters, pa.string()))
        sizes = np.ones(len(symbols), np.int64)
        sizes[is_oov] = np.diff(offsets)
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(is_oov, sizes)] = self._byte_ids[data]
        return arrays.to_lists(ids, arrays.prefix_sums(sizes))


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, decode: bool = False
) -> DataFrame:
    """Tokenize each full text, adding `piece_ids`, `n_tokens` and, if `decode` is set, `decoded`.

    A null or empty text has no ids. Rows are encoded independently, regardless of length, so duplicates are preserved
    and empty input gives empty output. Every result is validated against the sentencepiece library, and any encoding
    or decoding mismatch fails the job.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        decoded = [model.decode(ids)] if decode else []
        model.audit(texts, ids, *decoded)
        return [ids, pc.list_value_length(ids), *decoded]

    schema = "piece_ids array<int>, n_tokens long"
    return with_kernel_columns(
        docs,
        sanitize_text(),
        encode_batch,
        f"{schema}, decoded string" if decode else schema,
        _SLICE_BYTES,
    )


def decode_pieces(encoded_df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode `piece_ids` into `decoded`. Null lists and null ids produce no text; an out-of-range id is an error."""
    ids = array_compact("piece_ids")
    return with_kernel_columns(
        encoded_df, ids, lambda id_lists: [model.decode(id_lists)], "decoded string"
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the flattened words and each text's offset into them."""
    data, offsets = arrays.to_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + arrays.prefix_sums(is_nonempty)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.from_bytes(data, boundaries), boundaries.searchsorted(offsets)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
