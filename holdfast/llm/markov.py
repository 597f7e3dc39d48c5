"""The forward-backward algorithm for a hidden Markov model, vectorized over many sequences.

Sequences are sorted by length and packed in time-major order, so each time step is one matrix product over all active
sequences. Every step is normalized to sum to 1, which prevents underflow at any length; the product of the scaling
factors is the exact likelihood. See Rabiner, "A tutorial on hidden Markov models", 1989.

A long sequence would be a straggler, taking one unbatched step per symbol. It is split into chunks instead, and their
transfer matrices give the exact forward and backward messages at each chunk boundary. The chunks are then batched like
short sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from holdfast.llm import arrays

_SYMBOLS_PER_BATCH = 200_000
# Sequences longer than _LONGEST_UNCUT are split into chunks of _CHUNK_SYMBOLS symbols.
_LONGEST_UNCUT, _CHUNK_SYMBOLS = 4096, 256
_SYMBOLS_PER_CACHE_BLOCK = 1024
# Pseudo-counts: one per transition, and for each state this many per symbol, distributed by overall symbol frequency.
_EMISSION_PRIOR = 0.25
# Sticky states quickly separate languages and topics, so training starts with a high self-transition probability.
_SELF_TRANSITION_PROB = 0.95


class _Chunks(NamedTuple):
    """Chunked sequences. `offsets` delimits each chunk's symbols and `per_sequence` delimits each sequence's chunks.

    `priors` is the distribution of each chunk's first state given the preceding symbols. `futures` is proportional to
    the likelihood of the following symbols given the chunk's last state. `moves` holds the expected transition counts
    across chunk boundaries.
    """

    offsets: np.ndarray
    per_sequence: np.ndarray
    priors: np.ndarray
    futures: np.ndarray
    moves: np.ndarray


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with the probabilities `start[state]`, `transitions[state, next state]` and `emissions[symbol, state]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, symbol_freqs: np.ndarray, n_states: int, seed: int) -> Self:
        """Initialize a model with sticky states and emissions randomly perturbed from the symbol frequencies."""
        emissions = symbol_freqs[:, None] * np.random.default_rng(seed).gamma(
            4.0, size=(len(symbol_freqs), n_states)
        )
        transitions = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, symbol_freqs: np.ndarray) -> Self:
        """Estimate a model from summed `expected_counts` (the M-step), smoothed to avoid zero probabilities."""
        start, transitions, emissions = np.split(counts, [1, 1 + len(counts)], axis=1)
        smoothed = (
            start.T + 1,
            transitions + 1,
            emissions + _EMISSION_PRIOR * len(symbol_freqs) * symbol_freqs,
        )
        start, transitions, emissions = (
            matrix / matrix.sum(axis=1, keepdims=True) for matrix in smoothed
        )
        return cls(start[0], transitions, np.ascontiguousarray(emissions.T))

    def in_single_precision(self) -> Self:
        """Return a float32 copy, which is faster and precise enough for `expected_counts` (accumulated in float64)."""
        return HiddenMarkovModel(
            *(
                param.astype(np.float32)
                for param in (self.start, self.transitions, self.emissions)
            )
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each non-empty sequence, marginalized over all state paths."""
        chunks = self._cut(symbols, offsets)
        log_likelihoods = np.zeros(len(chunks.priors))
        for chunk_ids, positions, step_offsets in _batch_by_time_step(chunks.offsets):
            _, scales = self._forward(
                symbols[positions],
                step_offsets,
                chunks.priors[chunk_ids[: step_offsets[1]]],
            )
            log_likelihoods += np.bincount(
                chunk_ids, np.log10(scales), len(log_likelihoods)
            )
        return arrays.list_sums(log_likelihoods, chunks.per_sequence)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the expected start, transition and emission counts (the Baum-Welch E-step), one row per state."""
        chunks = self._cut(symbols, offsets)
        start_counts = np.zeros(self.start.shape)
        trans_counts = chunks.moves
        emit_counts = np.zeros(self.emissions.shape)
        flat_indices = np.arange(emit_counts.size).reshape(emit_counts.shape)
        for chunk_ids, positions, step_offsets in _batch_by_time_step(chunks.offsets):
            observations = symbols[positions]
            batch = chunk_ids[: step_offsets[1]]
            beliefs, _ = self._forward(observations, step_offsets, chunks.priors[batch])
            last_indices = np.array(step_offsets)[
                np.diff(chunks.offsets)[batch] - 1
            ] + np.arange(len(batch))
            beliefs[last_indices] = _normalised(
                beliefs[last_indices] * chunks.futures[batch]
            )
            trans_counts += self._backward(step_offsets, beliefs)
            start_counts += beliefs[: step_offsets[1]][
                np.isin(batch, chunks.per_sequence)
            ].sum(axis=0)
            for block_start in range(0, len(observations), _SYMBOLS_PER_CACHE_BLOCK):
                block = slice(block_start, block_start + _SYMBOLS_PER_CACHE_BLOCK)
                np.add.at(
                    emit_counts.ravel(),
                    flat_indices.take(observations[block], axis=0).ravel(),
                    beliefs[block].astype(float).ravel(),
                )
        return np.column_stack([start_counts, trans_counts, emit_counts.T])

    def _cut(self, symbols: np.ndarray, offsets: np.ndarray) -> _Chunks:
        lengths = np.diff(offsets)
        n_chunks = np.where(lengths > _LONGEST_UNCUT, -(-lengths // _CHUNK_SYMBOLS), 1)
        sequence_offsets = arrays.prefix_sums(n_chunks)
        starts = np.repeat(
            offsets[:-1], n_chunks
        ) + _CHUNK_SYMBOLS * arrays.span_indices(np.zeros_like(n_chunks), n_chunks)
        priors = np.tile(self.start, (len(starts), 1))
        betas = np.ones_like(priors)
        trans_counts = np.zeros(self.transitions.shape)
        for sequence_id in np.flatnonzero(n_chunks > 1):
            first_chunk = sequence_offsets[sequence_id]
            alphas = []
            transfers = self._transfers(
                symbols[offsets[sequence_id] : offsets[sequence_id + 1]]
            )
            for chunk_id, transfer in enumerate(transfers[:-1], first_chunk):
                alphas.append(_normalised(priors[chunk_id] @ transfer))
                priors[chunk_id + 1] = alphas[-1] @ self.transitions
            for i in reversed(range(len(alphas))):
                backward_message = _normalised(
                    transfers[i + 1] @ betas[first_chunk + i + 1]
                )
                betas[first_chunk + i] = self.transitions @ backward_message
                joint = np.outer(alphas[i], backward_message) * self.transitions
                trans_counts += joint / joint.sum()
        return _Chunks(
            np.append(starts, offsets[-1]),
            sequence_offsets,
            priors,
            betas,
            trans_counts,
        )

    def _transfers(self, sequence: np.ndarray) -> np.ndarray:
        """Return each chunk's transfer matrix, proportional to P(chunk symbols, last state | first state)."""
        n_states = len(self.start)
        transfers = self.emissions[sequence[::_CHUNK_SYMBOLS], None] * np.eye(
            n_states, dtype=self.start.dtype
        )
        for step in range(1, _CHUNK_SYMBOLS):
            emit_probs = self.emissions[sequence[step::_CHUNK_SYMBOLS], None]
            active = transfers[: len(emit_probs)]
            emit_probs /= np.einsum("cij->c", active)[:, None, None]
            np.multiply(
                (active.reshape(-1, n_states) @ self.transitions).reshape(active.shape),
                emit_probs,
                out=active,
            )
        return transfers

    def _forward(
        self, observations: np.ndarray, step_offsets: list[int], priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's filtered state distribution and scaling factor, P(symbol | preceding symbols)."""
        beliefs = self.emissions.take(observations, axis=0)
        scales = np.empty((len(observations), 1), beliefs.dtype)
        predicted = priors
        ones = np.ones((len(self.start), 1), beliefs.dtype)
        for start, end in pairwise(step_offsets):
            current = beliefs[start:end]
            current *= predicted[: end - start]
            current /= current.dot(ones, out=scales[start:end])
            predicted = current.dot(self.transitions)
        return beliefs, scales[:, 0]

    def _backward(self, step_offsets: list[int], beliefs: np.ndarray) -> np.ndarray:
        """Update the filtered `beliefs` to smoothed posteriors in place and return the expected transition counts."""
        transposed = np.ascontiguousarray(self.transitions.T)
        trans_counts = np.zeros_like(self.transitions)
        for prev_start, start, end in reversed(
            list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
        ):
            prev_beliefs = beliefs[prev_start : prev_start + end - start]
            posterior_ratio = beliefs[start:end] / prev_beliefs.dot(self.transitions)
            trans_counts += prev_beliefs.T.dot(posterior_ratio)
            prev_beliefs *= posterior_ratio.dot(transposed)
        return trans_counts * self.transitions


def _normalised(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _batch_by_time_step(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """Yield time-major batches as (sequence ID of each symbol, position of each symbol, time step offsets)."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_ids = arrays.prefix_sums(lengths[longest_first])[:-1] // _SYMBOLS_PER_BATCH
    for batch in np.split(longest_first, arrays.run_starts(batch_ids)[1:]):
        n_active = len(batch) - np.cumsum(np.bincount(lengths[batch]))[:-1]
        step_offsets = arrays.prefix_sums(n_active)
        sequence_ids = batch[arrays.span_indices(np.zeros_like(n_active), n_active)]
        yield sequence_ids, offsets[sequence_ids] + arrays.parent_indices(
            step_offsets
        ), step_offsets.tolist()
