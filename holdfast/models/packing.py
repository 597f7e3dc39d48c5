"""Bit-packing of bin indices, twelve per 64-bit word in (word, row) arrays, and histograms over the packed bins."""

import math

import numpy as np

_BITS_PER_BIN = 5
_BINS_PER_WORD = 12
_SHIFTS = np.arange(_BINS_PER_WORD) * _BITS_PER_BIN

# Maximum number of bins per feature, matching MLlib.
NUM_BINS = 1 << _BITS_PER_BIN

# Below this row count, zeroing and marginalizing a table per feature pair costs more than it saves.
_MIN_ROWS_FOR_PAIR_TABLES = 800
_ROWS_PER_BATCH = 1 << 14


def pack_bins(bins: np.ndarray) -> np.ndarray:
    """Pack a (feature, row) array of bin indices into a (word, row) array."""
    words = np.zeros((math.ceil(len(bins) / _BINS_PER_WORD), bins.shape[1]), np.int64)
    for feature, values in enumerate(bins):
        words[feature // _BINS_PER_WORD] |= (
            values.astype(np.int64) << _SHIFTS[feature % _BINS_PER_WORD]
        )
    return words


def unpack_bins(words: np.ndarray, num_features: int) -> np.ndarray:
    """Unpack words into a (row, feature) array of bin indices."""
    bins = np.empty((num_features, words.shape[1]), np.uint8)
    for feature in range(num_features):
        bins[feature] = (
            words[feature // _BINS_PER_WORD] >> _SHIFTS[feature % _BINS_PER_WORD]
        ) & (NUM_BINS - 1)
    return np.ascontiguousarray(bins.T)


def get_feature_bins(words: np.ndarray, feature: int, rows: np.ndarray) -> np.ndarray:
    """Return one feature's bin indices for the given rows."""
    return (
        words[feature // _BINS_PER_WORD].take(rows) >> _SHIFTS[feature % _BINS_PER_WORD]
    ) & (NUM_BINS - 1)


def build_histograms(
    words: np.ndarray, num_features: int, values: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of `rows` and the sum of their `values` for each feature and bin.

    Counts are accumulated in the imaginary part of each value, and each pair of features shares a joint table, so one
    addition does the work of four.
    """
    if len(rows) < _MIN_ROWS_FOR_PAIR_TABLES:
        bins = (words.take(rows, axis=1)[:, None] >> _SHIFTS[:, None]) & (NUM_BINS - 1)
        flat_indices = (
            np.concatenate(bins)[:num_features]
            + np.arange(num_features)[:, None] * NUM_BINS
        )
        sums = np.zeros(num_features * NUM_BINS, complex)
        np.add.at(
            sums, flat_indices.ravel(), np.tile(values.take(rows) + 1j, num_features)
        )
    else:
        tables = np.zeros((math.ceil(num_features / 2), NUM_BINS * NUM_BINS), complex)
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch_rows = rows[start : start + _ROWS_PER_BATCH]
            terms = values.take(batch_rows) + 1j
            for pair, table in enumerate(tables):
                word, position = divmod(2 * pair, _BINS_PER_WORD)
                if position == 0:
                    remaining_bits = words[word].take(batch_rows)
                np.add.at(table, remaining_bits & (NUM_BINS * NUM_BINS - 1), terms)
                remaining_bits >>= 2 * _BITS_PER_BIN
        tables = tables.reshape(-1, NUM_BINS, NUM_BINS)
        sums = np.stack([tables.sum(axis=1), tables.sum(axis=2)], axis=1)
    sums = sums.reshape(-1, NUM_BINS)[:num_features]
    return sums.imag, sums.real
