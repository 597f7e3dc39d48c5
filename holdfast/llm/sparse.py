"""Sparse integer matrices in compressed sparse row (CSR) format, for code that runs on executors."""

from typing import NamedTuple, Self

import numpy as np

from holdfast.llm import arrays


class CsrMatrix(NamedTuple):
    """A CSR matrix. Row `i` is the slice `offsets[i]:offsets[i + 1]` of `columns` and `values`, sorted by column."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_stretches(cls, boundaries: np.ndarray) -> Self:
        """Build the incidence matrix of contiguous spans: row `i` has ones in `boundaries[i]:boundaries[i + 1]`."""
        return cls(
            boundaries,
            np.arange(boundaries[-1]),
            np.ones(boundaries[-1], np.int32),
            int(boundaries[-1]),
        )

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return arrays.parent_indices(self.offsets)

    def block(self, start: int, end: int) -> Self:
        """Return the rows from `start` (inclusive) to `end` (exclusive)."""
        entries = slice(self.offsets[start], self.offsets[end])
        offsets = self.offsets[start : end + 1] - self.offsets[start]
        return CsrMatrix(
            offsets, self.columns[entries], self.values[entries], self.width
        )

    def transposed(self) -> Self:
        """Return the transpose."""
        order = _stable_sort_index(self.columns)
        offsets = arrays.prefix_sums(np.bincount(self.columns, minlength=self.width))
        return CsrMatrix(
            offsets, self.rows()[order], self.values[order], len(self.offsets) - 1
        )

    def product_terms(self, other: Self) -> np.ndarray:
        """Count the partial products in `self.times(other)` before each row and in total, without computing them."""
        return arrays.prefix_sums(np.diff(other.offsets)[self.columns])[self.offsets]

    def times(self, other: Self) -> Self:
        """Multiply by `other` using Gustavson's row-wise algorithm (1978), vectorized across all rows.

        Each entry (i, k) scales row k of `other` and adds it to output row i. A row's slice of these partial products
        serves as its accumulator, in which they are grouped by column and summed.
        """
        sizes = np.diff(other.offsets)[self.columns]
        gather_idx = arrays.span_indices(other.offsets[self.columns], sizes)
        cell_keys = np.repeat(self.rows() << 32, sizes) | other.columns[gather_idx]
        partial_products = np.repeat(self.values, sizes) * other.values[gather_idx]
        order = _stable_sort_index(cell_keys)
        starts = arrays.run_starts(cell_keys[order])
        sums = np.diff(
            arrays.prefix_sums(partial_products[order])[
                np.append(starts, len(cell_keys))
            ]
        )
        cell_keys = cell_keys[order][starts]
        offsets = arrays.prefix_sums(
            np.bincount(cell_keys >> 32, minlength=len(self.offsets) - 1)
        )
        return CsrMatrix(offsets, cell_keys & 0xFFFFFFFF, sums, other.width)


def _stable_sort_index(keys: np.ndarray) -> np.ndarray | slice:
    """Return a stable argsort of `keys`, or a full slice to avoid a copy if already sorted, as in banded matrices."""
    return (
        slice(None)
        if (keys[1:] >= keys[:-1]).all()
        else np.argsort(keys, kind="stable")
    )
