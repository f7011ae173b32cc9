"""The scaled forward-backward algorithm for a hidden Markov model, vectorized across many sequences.

See Rabiner, "A tutorial on hidden Markov models and selected applications in speech recognition" (1989).
"""

from typing import NamedTuple

import numpy as np

from carrel.llm.kernels.arrays import time_major_layout, segment_sums


class HiddenMarkov(NamedTuple):
    """Probabilities or expected counts: ``start[state]``, ``transition[state, next]``, ``emission[state, symbol]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def normalized(self) -> "HiddenMarkov":
        """Return these counts normalized to probabilities."""
        return self._make(
            counts / counts.sum(axis=-1, keepdims=True) for counts in self
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, marginalized over all state paths."""
        indices, steps = time_major_layout(offsets[:-1], np.diff(offsets))
        observations = symbols[indices]
        scales = np.empty(len(symbols))
        state_prior = self.start[:, None]
        for step in steps:
            alpha = (
                self.emission.take(observations[step], axis=1)
                * state_prior[:, : step.stop - step.start]
            )
            scales[indices[step]] = scale = alpha.sum(axis=0)
            state_prior = self.transition.T @ (alpha / scale)
        return segment_sums(np.log10(scales), offsets)

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "HiddenMarkov":
        """Compute the expected start, transition and emission counts (the Baum-Welch E-step)."""
        start, transition, emission = (table.astype(np.float32) for table in self)
        indices, steps = time_major_layout(starts, lengths)
        observations = symbols[indices].astype(np.intp)

        alphas = []
        scaled_likelihoods = []
        state_prior = start[:, None]
        for step in steps:
            likelihood = emission.take(observations[step], axis=1)
            alpha = likelihood * state_prior[:, : likelihood.shape[1]]
            inverse_scale = 1 / alpha.sum(axis=0)
            alphas.append(np.multiply(alpha, inverse_scale, out=alpha))
            scaled_likelihoods.append(
                np.multiply(likelihood, inverse_scale, out=likelihood)
            )
            state_prior = transition.T @ alpha

        posterior = np.empty((len(start), len(observations)), np.float32)
        transition_weights = np.zeros(transition.shape)
        next_message = np.empty((len(start), 0), np.float32)
        for step in reversed(steps):
            alpha = alphas.pop()
            n_continuing = next_message.shape[1]
            beta = np.ones_like(alpha)
            beta[:, :n_continuing] = transition @ next_message
            transition_weights += alpha[:, :n_continuing] @ next_message.T
            np.multiply(alpha, beta, out=posterior[:, step])
            next_message = scaled_likelihoods.pop() * beta

        emission_counts = np.array(
            [
                np.bincount(observations, weights, emission.shape[1])
                for weights in posterior
            ]
        )
        return self._make(
            (
                posterior[:, steps[0]].sum(axis=1, dtype=float),
                transition_weights * transition,
                emission_counts,
            )
        )
