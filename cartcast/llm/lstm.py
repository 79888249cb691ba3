"""A unidirectional LSTM layer over concatenated variable-length sequences."""

from typing import NamedTuple, Self

import numpy as np

from cartcast.llm.arrays import time_step_indices
from cartcast.llm.training import sigmoid


class LstmPass(NamedTuple):
    """The per-item outputs of a forward pass and the activations cached for backpropagation."""

    outputs: np.ndarray
    recurrent: np.ndarray
    tape: list[tuple[np.ndarray, ...]]

    @classmethod
    def run(
        cls,
        input_proj: np.ndarray,
        recurrent: np.ndarray,
        bounds: np.ndarray,
        reverse: bool,
    ) -> Self:
        """Run the forward pass.

        ``input_proj`` holds each item's input projection for the input, forget and output gates
        and the candidate cell state, in that order.
        """
        units = len(recurrent)
        outputs = np.zeros((len(input_proj), units), input_proj.dtype)
        tape = []
        hidden = cell = np.zeros((len(bounds) - 1, units), input_proj.dtype)
        for indices in time_step_indices(bounds, reverse):
            prev_hidden = hidden[: len(indices)]
            prev_cell = cell[: len(indices)]
            preact = input_proj[indices] + prev_hidden @ recurrent
            gates = sigmoid(preact[:, : 3 * units])
            candidate = np.tanh(preact[:, 3 * units :])
            cell = (
                gates[:, :units] * candidate + gates[:, units : 2 * units] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            outputs[indices] = hidden = gates[:, 2 * units :] * tanh_cell
            tape.append((indices, prev_hidden, prev_cell, gates, candidate, tanh_cell))
        return cls(outputs, recurrent, tape)

    def gradients(self, d_outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to get the input projection and recurrent weight gradients."""
        units = len(self.recurrent)
        d_input_proj = np.zeros((len(d_outputs), 4 * units), d_outputs.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        num_sequences = len(self.tape[0][0]) if self.tape else 0
        d_next_hidden, d_next_cell = np.zeros(
            (2, num_sequences, units), d_outputs.dtype
        )
        for indices, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(
            self.tape
        ):
            active = slice(len(indices))
            d_hidden = d_outputs[indices] + d_next_hidden[active]
            d_cell = (
                d_hidden * gates[:, 2 * units :] * (1 - tanh_cell**2)
                + d_next_cell[active]
            )
            d_gates = np.hstack(
                (d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell)
            )
            d_candidate = d_cell * gates[:, :units] * (1 - candidate**2)
            d_input_proj[indices] = d_preact = np.hstack(
                (d_gates * gates * (1 - gates), d_candidate)
            )
            d_recurrent += prev_hidden.T @ d_preact
            d_next_hidden[active] = d_preact @ self.recurrent.T
            d_next_cell[active] = d_cell * gates[:, units : 2 * units]
        return d_input_proj, d_recurrent
