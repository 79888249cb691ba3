"""A linear-chain conditional random field over categorical features (Lafferty et al., 2001).

Sequences are concatenated and processed as a batch, one time step at a time. ``features`` has one
row per item, containing the indices of its active features.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from cartcast.llm.arrays import flag_run_starts, sequence_indices, time_step_indices
from cartcast.llm.training import Adam, Parameters

_STEPS, _RATE, _PENALTY = 60, 0.15, 1e-3


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission weights per feature and state, and transition weights per state pair."""

    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        bounds: np.ndarray,
        states: np.ndarray,
        shape: tuple[int, int],
    ) -> Self:
        """Maximise the L2-regularised log-likelihood. ``shape`` is ``(n_features, n_states)``."""
        model = cls(np.zeros(shape), np.zeros((shape[1], shape[1])))
        optimizer = Adam(vars(model), _RATE)
        for _ in range(_STEPS if len(states) else 0):
            gradients = model.gradients(features, bounds, states)
            optimizer.step(
                {
                    name: gradients[name] / len(states) + _PENALTY * weights
                    for name, weights in vars(model).items()
                }
            )
        return model

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's state on its sequence's Viterbi path. Ties go to the lower state."""
        best_scores = _forward_pass(
            self._scores(features), self.transitions, time_step_indices(bounds), np.max
        )
        states = best_scores.argmax(axis=1)
        for next_items, items in pairwise(time_step_indices(bounds, backward=True)):
            transition_scores = self.transitions[:, states[next_items[: len(items)]]].T
            states[items] = (best_scores[items] + transition_scores).argmax(axis=1)
        return states

    def gradients(
        self, features: np.ndarray, bounds: np.ndarray, states: np.ndarray
    ) -> Parameters:
        """Compute the gradients of the negative log-likelihood with the forward-backward algorithm.

        Each gradient is the expected count minus the observed count.
        """
        scores = self._scores(features)
        logsumexp = np.logaddexp.reduce
        alpha = _forward_pass(
            scores, self.transitions, time_step_indices(bounds), logsumexp
        )
        beta = _forward_pass(
            scores,
            self.transitions.T,
            time_step_indices(bounds, backward=True),
            logsumexp,
        )
        state_scores = alpha + beta - scores
        log_z = logsumexp(state_scores, axis=1, keepdims=True)
        residuals = np.exp(state_scores - log_z)
        residuals[np.arange(len(states)), states] -= 1
        state_residuals = np.repeat(residuals.T, features.shape[1], axis=1)
        d_emissions = [
            np.bincount(features.ravel(), row, len(self.emissions))
            for row in state_residuals
        ]

        non_initial = np.flatnonzero(~flag_run_starts(sequence_indices(bounds)))
        pair_log_probs = (
            alpha[non_initial - 1, :, None]
            + self.transitions
            + (beta - log_z)[non_initial, None]
        )
        d_transitions = np.exp(pair_log_probs).sum(axis=0)
        np.subtract.at(d_transitions, (states[non_initial - 1], states[non_initial]), 1)
        return {"emissions": np.column_stack(d_emissions), "transitions": d_transitions}

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.emissions.take(column, axis=0) for column in features.T)


def _forward_pass(
    scores: np.ndarray,
    transitions: np.ndarray,
    steps: list[np.ndarray],
    reduce_fn: Callable,
) -> np.ndarray:
    """Aggregate the scores of all paths ending at each item and state, including its own score."""
    alpha = scores.copy()
    for prev_items, items in pairwise(steps):
        alpha[items] += reduce_fn(
            alpha[prev_items[: len(items)], :, None] + transitions, axis=1
        )
    return alpha
