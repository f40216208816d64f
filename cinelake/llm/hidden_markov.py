"""Batched forward-backward algorithm for hidden Markov models (Rabiner 1989)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cinelake.llm.support.arrays import concat_ranges


class PackedSequences:
    """Non-empty sequences packed in time-major order, so one matrix product advances them all.

    Sequences are sorted by descending length, so those active at any time step form a prefix.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts = (np.cumsum(lengths) - lengths)[self.order]
        time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.symbols = symbols[
            starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)] + time_steps
        ].astype(int)
        self._bounds = np.concatenate([[0], np.cumsum(batch_sizes)])

    def steps(self, direction: int = 1) -> Iterator[slice]:
        return map(slice, self._bounds[:-1][::direction], self._bounds[1:][::direction])


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Parameters ``initial[state]``, ``transitions[state, next]`` and ``emissions[symbol, state]``.

    Their counts are passed as a single matrix, stacked row-wise in that order.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """Return the maximum likelihood model for positive ``counts`` (Baum-Welch M-step)."""
        initial, transitions, emissions = np.split(counts, [1, 1 + counts.shape[1]])
        return cls(
            initial[0] / initial.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )

    def log10_likelihoods(self, sequences: PackedSequences) -> np.ndarray:
        """Return the exact log10 probability of each sequence, marginalized over state paths."""
        totals = np.zeros(len(sequences.order))
        for _, _, scales in self._forward(sequences):
            totals[: len(scales)] += np.log10(scales)
        return totals[np.argsort(sequences.order)]

    def expected_counts(self, sequences: PackedSequences) -> tuple[np.ndarray, float]:
        """Return the expected counts and the log10 likelihood (Baum-Welch E-step)."""
        model = HiddenMarkovModel(
            *(values.astype(np.float32) for values in vars(self).values())
        )
        n_symbols, n_states = self.emissions.shape
        posteriors = np.empty((len(sequences.symbols), n_states), np.float32)
        scales = np.empty(len(sequences.symbols), np.float32)
        for step, alpha, scale in model._forward(sequences):
            posteriors[step], scales[step] = alpha, scale

        transition_sums = np.zeros((n_states, n_states))
        weighted_beta = posteriors[:0]
        transitions_t = np.ascontiguousarray(model.transitions.T)
        for step in sequences.steps(-1):
            active_posteriors = posteriors[step][: len(weighted_beta)]
            beta = weighted_beta @ transitions_t
            transition_sums += active_posteriors.T @ weighted_beta
            active_posteriors *= beta
            weighted_beta = model.emissions.take(sequences.symbols[step], axis=0)
            weighted_beta /= scales[step, None]
            weighted_beta[: len(beta)] *= beta

        initial_counts = posteriors[: len(sequences.order)].sum(axis=0, dtype=float)
        emission_counts = [
            np.bincount(sequences.symbols, weights, n_symbols)
            for weights in posteriors.T
        ]
        counts = np.vstack(
            [
                initial_counts,
                transition_sums * self.transitions,
                np.transpose(emission_counts),
            ]
        )
        return counts, float(np.log10(scales).sum(dtype=float))

    def _forward(
        self, sequences: PackedSequences
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each step's slice, filtered state distributions and conditional symbol likelihoods."""
        prior = np.tile(self.initial, (len(sequences.order), 1))
        ones = np.ones_like(self.initial)
        for step in sequences.steps():
            alpha = self.emissions.take(sequences.symbols[step], axis=0)
            alpha *= prior[: len(alpha)]
            scales = alpha @ ones
            alpha /= scales[:, None]
            yield step, alpha, scales
            prior = alpha @ self.transitions
