"""Priority-ordered merging of adjacent symbols, the core of both tokenizers.

Each symbol sequence has a priority queue of the adjacent pairs that match a merge rule. The pair with the lowest
priority value is merged, leftmost first on ties, and the two new adjacent pairs are enqueued. This repeats until the
queue is empty.
"""

import heapq
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd

from holdfast.llm.arrays import prefix_sums

_DELETED_SYMBOL = -1
_NO_MERGE_PRIORITY = np.iinfo(np.int32).max
# Sequences are bucketed by length, padded to these widths and merged in vectorized batches. Longer ones use a heap.
_BUCKET_WIDTHS = (1, 7, 11, 15, 23, 47, 95)


class PairMerger:
    """Applies merge rules `(left, right, merged, priority)` to symbol IDs, lowest priority value first."""

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]) -> None:
        left, right, merged, priority = np.array(list(rules), np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        # Append sentinels, since pairs without a rule resolve to index -1.
        self._merged = np.append(merged, _DELETED_SYMBOL)
        self._priority = np.append(priority, _NO_MERGE_PRIORITY).astype(np.int32)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merge rules to each sequence and return the resulting symbols and offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            sequence_ids = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            columns = np.arange(width + 1)
            mask = columns < lengths[sequence_ids, None]
            positions = (offsets[sequence_ids, None] + columns)[mask]
            padded = np.full(mask.shape, _DELETED_SYMBOL)
            padded[mask] = symbols[positions]
            symbols[positions] = self._merge_rows(padded)[mask]
        if len(long_sequence_ids := np.flatnonzero(lengths > _BUCKET_WIDTHS[-1])):
            rules = dict(
                zip(
                    self._pairs.tolist(),
                    zip(self._priority.tolist(), self._merged.tolist()),
                )
            )
            for start, end in zip(
                offsets[long_sequence_ids], offsets[long_sequence_ids + 1]
            ):
                symbols[start:end] = _merge_with_heap(
                    symbols[start:end].tolist(), rules
                )
        keep_mask = symbols != _DELETED_SYMBOL
        return symbols[keep_mask].astype(np.int32), prefix_sums(keep_mask)[offsets]

    def _merge_rows(self, padded: np.ndarray) -> np.ndarray:
        """Merge all rows at once, with one merge per row in each iteration. Every row must end in padding."""
        symbols = padded.ravel()
        prev_index = np.arange(-1, symbols.size - 1)
        next_index = np.arange(1, symbols.size + 1)
        rule_ids = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
        priorities = self._priority[rule_ids]
        active_rows = np.arange(len(padded))
        while len(active_rows):
            left = active_rows * padded.shape[1] + priorities.reshape(padded.shape)[
                active_rows
            ].argmin(axis=1)
            can_merge = priorities[left] != _NO_MERGE_PRIORITY
            active_rows = active_rows[can_merge]
            left = left[can_merge]
            right = next_index[left]
            successor = next_index[right]
            symbols[left], symbols[right], priorities[right] = (
                self._merged[rule_ids[left]],
                _DELETED_SYMBOL,
                _NO_MERGE_PRIORITY,
            )
            next_index[left], prev_index[successor] = successor, left
            for first, second in ((prev_index[left], left), (left, successor)):
                rule_ids[first] = new_rule_ids = self._pairs.get_indexer(
                    symbols[first] << 32 | symbols[second]
                )
                priorities[first] = self._priority[new_rule_ids]
        return padded


def _merge_with_heap(
    sequence: list[int], rules: dict[int, tuple[int, int]]
) -> list[int]:
    """Merge one long sequence in O(n log n) time using a heap. Stale heap entries are skipped."""
    symbols = [*sequence, _DELETED_SYMBOL]
    prev_index = list(range(-1, len(sequence)))
    next_index = list(range(1, len(symbols) + 1))
    heap: list[tuple[int, int, int]] = []

    def enqueue_pair(left: int, right: int) -> None:
        pair = symbols[left] << 32 | symbols[right]
        if pair in rules:
            heapq.heappush(heap, (rules[pair][0], left, pair))

    for position in range(len(sequence) - 1):
        enqueue_pair(position, position + 1)
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = next_index[left]
        if symbols[left] << 32 | symbols[right] == pair:
            symbols[left], symbols[right] = rules[pair][1], _DELETED_SYMBOL
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            enqueue_pair(prev_index[left], left)
            enqueue_pair(left, next_index[left])
    return symbols[:-1]
