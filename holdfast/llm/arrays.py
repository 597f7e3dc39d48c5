"""Texts and ragged lists as flat arrays, for the code that runs inside tasks.

A ragged list is its values laid end to end plus `offsets`: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

SLICE_BYTES = 4 << 20


def slice_batch(batch: Batch, most_bytes: int = SLICE_BYTES) -> Iterator[Batch]:
    """The rows in order, in runs small enough to bound a task's memory. A longer row forms a run of its own."""
    if len(batch) > 1 and batch.nbytes > most_bytes:
        yield from slice_batch(batch[: len(batch) // 2], most_bytes)
        yield from slice_batch(batch[len(batch) // 2 :], most_bytes)
    elif len(batch):
        yield batch


def slice_batches(
    batches: Iterable[Batch], most_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """The `slices` of all of a task's batches. Workers outlive tasks, so Arrow's spare memory is handed back."""
    for batch in batches:
        yield from slice_batch(batch, most_bytes)
        pa.default_memory_pool().release_unused()


def prefix_sums(sizes: np.ndarray) -> np.ndarray:
    """The offsets of lists with these sizes: 0, then the running total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that it is in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def span_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions `start, ..., start + size - 1` of every span, end to end."""
    offsets = prefix_sums(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list along the first axis; 0 for an empty one."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys differs from the position before."""
    changes = np.ones(len(keys[0]), bool)
    changes[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list array over the values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The offsets of the lists within `lists.flatten()`; a null list is empty."""
    return prefix_sums(pc.list_value_length(lists).fill_null(0).to_numpy())


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each run of consecutive lists."""
    return to_lists(lists.flatten(), list_offsets(lists)[offsets])


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, and their offsets."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The byte strings between the offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of strings without nulls, and their offsets."""
    points = np.frombuffer(
        str(to_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return points, prefix_sums(pc.utf8_length(texts).to_numpy())


def map_characters(
    points: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """A function's value for every code point. It is called once for each distinct character."""
    present = np.zeros(int(points.max(initial=0)) + 1, bool)
    present[points] = True
    table = np.zeros(len(present), dtype)
    table[present] = [function(chr(point)) for point in np.flatnonzero(present)]
    return table[points]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit numbers evenly, one to one. The constants are those of the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The words of some texts. Each occurrence is a number into `distinct`, so a word is worked on only once."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        words = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each distinct pair of a text and a word, in order of the texts: the text, the word and its count."""
        pairs, counts = np.unique(
            parent_indices(self.offsets) << 32 | self.numbers, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array) -> Words:
    """The runs between ASCII white space, with A to Z in lower case."""
    runs = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(runs.flatten()).to_numpy() > 0
    coded = runs.flatten().filter(is_word).dictionary_encode()
    return Words(
        coded.dictionary,
        coded.indices.to_numpy(),
        prefix_sums(is_word)[list_offsets(runs)],
    )


def split_unicode_words(texts: pa.Array, categories: str = "LM") -> Words:
    """The runs of characters of some major Unicode categories, by default letters and marks, in lower case."""

    def fold(character: str) -> int:
        return ord(
            character.lower()[0]
            if unicodedata.category(character)[0] in categories
            else " "
        )

    points, offsets = code_points(texts)
    folded = str(map_characters(points, fold, np.uint32), "utf-32-le")
    return split_words(
        pa.array([folded[start:end] for start, end in pairwise(offsets)], pa.string())
    )
