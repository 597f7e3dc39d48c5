"""Block-max WAND over one shard's posting lists, vectorized over arrays of documents instead of a single cursor.

The threshold is the k-th best score so far. Long lists whose maximum impacts sum to less than the threshold can't put
a document in the top k on their own, so they are non-essential and are not scanned. The remaining, essential lists
supply the pivot documents. Each pivot is first checked against the block maxima of the non-essential lists, and is
looked up in those lists only if it can still reach the threshold. The threshold rises as hits are found. See Ding and
Suel, "Faster top-k document retrieval using block-max indexes", 2011.
"""

from typing import NamedTuple, Self

import numpy as np

from holdfast.llm import arrays

_DOCUMENTS_PER_BLOCK = 16
# Lists covering at least this fraction of a shard's documents are stored densely, so advancing one is a single lookup.
_LONG_LIST_FRACTION = 1 / 12
# Cap on the non-essential lists' summed maxima, relative to the threshold. Up to 1 is exact; less gives fewer pivots.
_LAG = 0.7


class TopHits(NamedTuple):
    """The top-scoring documents so far, ordered by descending score and then by id."""

    scores: np.ndarray = np.empty(0)
    doc_ids: np.ndarray = np.empty(0, np.int64)

    def joined(self, scores: np.ndarray, doc_ids: np.ndarray, k: int) -> Self:
        """Merge these hits with new ones and return the top `k`."""
        scores = np.concatenate([self.scores, scores])
        doc_ids = np.concatenate([self.doc_ids, doc_ids])
        top_indices = np.lexsort([doc_ids, -scores])[:k]
        return TopHits(scores[top_indices], doc_ids[top_indices])

    def threshold(self, k: int) -> float:
        """Return the minimum score a document needs to enter the top `k`."""
        return self.scores[-1] if len(self.scores) == k else 0.0


class Shard:
    """An index shard with posting lists of the given `sizes`. Each posting indexes `doc_ids` and has a positive impact.

    `postings_read` counts the postings read across all searches.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        postings: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._doc_ids = doc_ids
        self._sizes = sizes
        self._postings = postings
        self._impacts = impacts
        self._starts = arrays.prefix_sums(sizes)[:-1]
        self._maxima = np.maximum.reduceat(impacts, self._starts)
        long_lists = np.flatnonzero(sizes >= _LONG_LIST_FRACTION * len(doc_ids))
        self._row = np.full(len(sizes), -1)
        self._row[long_lists] = np.arange(len(long_lists))
        num_blocks = -(-len(doc_ids) // _DOCUMENTS_PER_BLOCK)
        self._by_document = np.zeros(
            (len(long_lists), num_blocks * _DOCUMENTS_PER_BLOCK)
        )
        indices = arrays.span_indices(self._starts[long_lists], sizes[long_lists])
        self._by_document[
            np.repeat(self._row[long_lists], sizes[long_lists]), postings[indices]
        ] = impacts[indices]
        self._block_maxima = self._by_document.reshape(
            -1, num_blocks, _DOCUMENTS_PER_BLOCK
        ).max(axis=2)
        self.postings_read = 0

    def search(
        self, list_ids: np.ndarray, hits: TopHits, k: int, min_score: float = 0.0
    ) -> TopHits:
        """Merge the top documents by summed impact over `list_ids` into `hits`, ignoring scores below `min_score`."""
        threshold = max(min_score, hits.threshold(k))
        if not len(list_ids) or self._maxima[list_ids].sum() < threshold:
            return hits
        is_long = self._row[list_ids] >= 0
        scores = self._read_short(list_ids[~is_long])
        list_ids = list_ids[is_long][np.argsort(self._maxima[list_ids[is_long]])]
        if not threshold and len(self._doc_ids) > k:
            candidates = np.argpartition(scores, -k)[-k:]
            threshold = (scores[candidates] + self._advance(list_ids, candidates)).min()

        non_essential, essential = np.split(
            list_ids, [np.cumsum(self._maxima[list_ids]).searchsorted(_LAG * threshold)]
        )
        for row in self._row[essential].tolist():
            scores += self._by_document[row]
        self.postings_read += self._sizes[essential].sum()

        upper_bounds = scores + self._block_maxima[self._row[non_essential]].sum(
            axis=0
        ).repeat(_DOCUMENTS_PER_BLOCK)
        pivots = np.flatnonzero(
            upper_bounds >= threshold if threshold else upper_bounds
        )
        batch_size = 4 * k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            full_scores = scores[batch] + self._advance(non_essential, batch)
            if (meets_threshold := full_scores >= threshold).any():
                hits = hits.joined(
                    full_scores[meets_threshold],
                    self._doc_ids[batch[meets_threshold]],
                    k,
                )
                threshold = max(threshold, hits.threshold(k))
                pivots = pivots[upper_bounds[pivots] >= threshold]
            batch_size *= 16
        return hits

    def _read_short(self, list_ids: np.ndarray) -> np.ndarray:
        indices = arrays.span_indices(self._starts[list_ids], self._sizes[list_ids])
        self.postings_read += len(indices)
        return np.bincount(
            self._postings[indices], self._impacts[indices], self._by_document.shape[1]
        ).astype(float)

    def _advance(self, long_lists: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Return the score contribution of `long_lists` for each of the given documents."""
        self.postings_read += len(long_lists) * len(doc_indices)
        flat_indices = (self._row[long_lists] * self._by_document.shape[1])[
            :, None
        ] + doc_indices
        return self._by_document.take(flat_indices).sum(axis=0)
