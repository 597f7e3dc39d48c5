"""Blockwise vector distance helpers for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_BLOCK_ELEMENTS = 1 << 21


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a float64 matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def iter_row_slices(num_rows: int, elements_per_row: int) -> Iterator[slice]:
    """Yield contiguous row slices small enough to process in memory."""
    step = max(1, _MAX_BLOCK_ELEMENTS // elements_per_row)
    return (slice(start, start + step) for start in range(0, num_rows, step))


def approx_squared_distances(queries: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix multiplication. This loses precision for nearby vectors."""
    corpus_mean = corpus.mean(axis=0)
    queries = queries - corpus_mean
    corpus = corpus - corpus_mean
    return np.maximum(
        _squared_norms(queries)[:, None]
        - 2 * queries @ corpus.T
        + _squared_norms(corpus),
        0,
    )


def nearest_rows(
    queries: np.ndarray, corpus: np.ndarray, k: int, within: np.ndarray | float = np.inf
) -> tuple[np.ndarray, ...]:
    """Return query indices, corpus indices and squared distances for each query's `k` nearest, up to radius `within`.

    Results are sorted by query, then distance. Candidates are selected by matrix multiplication, which loses
    precision, so their distances are recomputed by direct subtraction.
    """
    corpus_sq_norms = _squared_norms(corpus)
    query_sq_norms = _squared_norms(queries)
    tolerance = 1e-12 * (query_sq_norms + corpus_sq_norms.max())
    thresholds = np.square(within) - query_sq_norms + tolerance
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for block in iter_row_slices(len(queries), len(corpus)):
        scores = queries[block] @ (-2 * corpus.T)
        scores += corpus_sq_norms
        is_candidate = scores <= thresholds[block, None]
        if len(over_k := np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > k)):
            scores = scores[over_k]
            is_candidate[over_k] &= (
                scores
                <= (np.partition(scores, k - 1)[:, k - 1] + tolerance[block][over_k])[
                    :, None
                ]
            )
        query_idx, corpus_idx = np.divmod(np.flatnonzero(is_candidate), len(corpus))
        query_idx, sq_dists = query_idx + block.start, np.empty(len(query_idx))
        for chunk in iter_row_slices(len(query_idx), corpus.shape[1]):
            sq_dists[chunk] = np.square(
                queries[query_idx[chunk]] - corpus[corpus_idx[chunk]]
            ).sum(axis=1)
        top_k = top_k_indices_per_query(query_idx, sq_dists, corpus_idx, k)
        results.append((query_idx[top_k], corpus_idx[top_k], sq_dists[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def top_k_indices_per_query(
    query_idx: np.ndarray, sq_dists: np.ndarray, tie_breakers: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` nearest candidates, sorted by query, distance and tie-breaker."""
    order = np.lexsort((tie_breakers, sq_dists, query_idx))
    return order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx[order], query_idx[order])
        < k
    ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
