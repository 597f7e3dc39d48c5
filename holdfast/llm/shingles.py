"""Shingle sets, pigeonhole signatures and exact set comparison for the executor side of the Jaccard similarity join.

The shingle hash space is partitioned into segments. Two sets that differ in at most d shingles can't differ in d + 1
segments, nor by two or more shingles in half as many. So if a set allocates a weight of 0, 1 or 2 to each segment,
summing to d + 1, any similar set either matches it exactly in a segment of weight 1 or 2, or differs by a single
shingle in a segment of weight 2. See Deng, Li, Wen and Feng, "An efficient partition based method for exact set
similarity joins", 2015.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash

from holdfast.llm import arrays

# A band has this many times the segments its largest sets need, so that they can skip skewed segments.
_SEGMENT_SLACK_FACTOR = 1.15
# A band's size range is this factor wider than the minimum that limits every set to two bands.
_BAND_SIZE_RATIO = Fraction(13, 10)
_COLUMNS_PER_BATCH = 4096


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a ragged array."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> Self:
        """Build each text's set of `width`-word shingles. A shorter text has one shingle, or none if it has no words."""
        words = arrays.split_words(texts)
        hashes = words.hashes()[words.numbers]
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = arrays.span_indices(words.offsets[:-1], counts)
        text_lengths = np.repeat(lengths, counts)
        shingles = np.zeros(len(starts), np.uint64)
        for step in range(width):
            shingles = shingles * 0x9E3779B97F4A7C15 + hashes.take(
                starts + step, mode="clip"
            ) * (step < text_lengths)
        shingles = arrays.mix_hash64(shingles)
        offsets = arrays.prefix_sums(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_idx = arrays.run_starts(shingles, arrays.parent_indices(offsets))
        return cls(shingles[distinct_idx], distinct_idx.searchsorted(offsets))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build the sets from an `array<long>` column."""
        return cls(
            lists.flatten().to_numpy().view(np.uint64), arrays.list_offsets(lists)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def to_lists(self) -> pa.ListArray:
        """Convert the sets to an `array<long>` column."""
        return arrays.to_lists(self.shingles.view(np.int64), self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return [
            xxhash.xxh3_128_digest(self.shingles[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]

    def overlaps(self, other: Self) -> np.ndarray:
        """Return the matrix of exact pairwise intersection sizes between these sets and those in `other`."""
        shared_shingles = np.intersect1d(self.shingles, other.shingles)
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for start in range(0, len(shared_shingles), _COLUMNS_PER_BATCH):
            columns = shared_shingles[start : start + _COLUMNS_PER_BATCH]
            counts += (self._incidence(columns) @ other._incidence(columns).T).astype(
                np.int64
            )
        return counts

    def _incidence(self, columns: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(
            (self.shingles >= columns[0]) & (self.shingles <= columns[-1])
        )
        column_idx = columns.searchsorted(self.shingles[positions])
        is_match = columns[column_idx] == self.shingles[positions]
        matrix = np.zeros((len(self.sizes), len(columns)), np.float32)
        matrix[
            self.offsets.searchsorted(positions[is_match], "right") - 1,
            column_idx[is_match],
        ] = 1
        return matrix


class Signatures(NamedTuple):
    """Parallel arrays with one entry per signature.

    `owner` is the index of the source set, `guest` is true if the set was replicated from the band above, and
    `segment` is the segment index. `needed` is the total weight the set must allocate across the band's `segments`.
    """

    signature: np.ndarray
    owner: np.ndarray
    guest: np.ndarray
    segment: np.ndarray
    needed: np.ndarray
    segments: np.ndarray


@dataclass(frozen=True)
class SegmentScheme:
    """The size bands and their segments for a given Jaccard `threshold`.

    All sets in a band partition the hash space the same way. A pair is matched in the band of its smaller set, so a
    set is also replicated to the band below its own, flagged as `guest`, if it could have a match there.
    """

    threshold: Fraction

    def links(self, left: ShingleSets, right: ShingleSets) -> np.ndarray:
        """Return a boolean matrix of the left-right pairs that meet the threshold, using integer arithmetic."""
        intersection = left.overlaps(right)
        union = left.sizes[:, None] + right.sizes - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def signatures(self, sets: ShingleSets, deletions: bool = False) -> Signatures:
        """Hash each set's subset in every segment, including empty subsets.

        With `deletions`, hash each subset's single-shingle deletions instead. A subset's hash is the sum of its
        shingles plus a seed for its band and segment, so deleting a shingle is a subtraction.
        """
        edges = self._band_edges()
        nonempty_idx = np.flatnonzero(sets.sizes)
        min_match_size = -(
            -sets.sizes[nonempty_idx]
            * self.threshold.numerator
            // self.threshold.denominator
        )
        primary_band, min_band = (
            edges.searchsorted(size, "right") - 1
            for size in (sets.sizes[nonempty_idx], min_match_size)
        )
        set_idx = np.append(nonempty_idx, nonempty_idx[min_band < primary_band])
        band = np.append(primary_band, min_band[min_band < primary_band])
        is_replica = np.arange(len(set_idx)) >= len(nonempty_idx)
        size = sets.sizes[set_idx]
        band_max_size = edges[band + 1] - 1
        required_weight = (
            self._most_differences(
                size, np.where(is_replica, band_max_size, self._largest_partner(size))
            )
            + 1
        )
        num_segments = (
            _SEGMENT_SLACK_FACTOR
            * (
                self._most_differences(
                    band_max_size, self._largest_partner(band_max_size)
                )
                + 1
            )
        ).astype(int) + 1

        subset_offsets = arrays.prefix_sums(num_segments)[:-1]
        set_band_idx = np.repeat(np.arange(len(set_idx)), num_segments)
        segment = np.arange(len(set_band_idx)) - subset_offsets[set_band_idx]
        shingles = sets.shingles[arrays.span_indices(sets.offsets[set_idx], size)]
        subset_idx = np.repeat(subset_offsets, size) + (
            (shingles >> 33).view(np.int64) * np.repeat(num_segments, size) >> 31
        )
        hashes = arrays.mix_hash64(
            (band[set_band_idx] + 1 << 40 | segment).view(np.uint64)
        )
        np.add.at(hashes, subset_idx, shingles)
        if deletions:
            hashes = hashes[subset_idx] - shingles
            set_band_idx = set_band_idx[subset_idx]
            segment = segment[subset_idx]
        return Signatures(
            hashes.view(np.int64),
            set_idx[set_band_idx],
            is_replica[set_band_idx],
            segment,
            required_weight[set_band_idx],
            num_segments[set_band_idx],
        )

    def _band_edges(self) -> np.ndarray:
        edges = [1]
        while edges[-1] < 2**31:
            edges.append(math.ceil(edges[-1] * _BAND_SIZE_RATIO / self.threshold))
        return np.array(edges)

    def _largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def _most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        return (
            (size + other_size) * max_diff_ratio.numerator // max_diff_ratio.denominator
        )
