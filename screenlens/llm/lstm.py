"""A bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Sequences are passed as one matrix of rows plus offsets. They are packed rather than padded: timestep ``t`` processes
the sequences longer than ``t``, in both directions at once.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from screenlens.llm.labelled import sigmoid
from screenlens.llm.ragged import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)


class SequenceLabeller:
    """A dense embedding layer, a bidirectional LSTM, and a sigmoid output over both directions' hidden states."""

    def __init__(self, n_inputs: int, n_units: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        initial_gate_bias = np.repeat([0.0, 1.0, 0.0, 0.0], n_units)
        weights = {
            "embedding": rng.normal(0, 0.1, (n_inputs, n_units)),
            "embedding_bias": np.zeros(n_units),
            "gates": rng.normal(
                0, (2 * n_units) ** -0.5, (2, 2 * n_units, 4 * n_units)
            ),
            "gate_bias": np.tile(initial_gate_bias, (2, 1, 1)),
            "output": rng.normal(0, n_units**-0.5, (2, n_units, 1)),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Apply the dense layer. Rows are independent, so wide feature matrices can be embedded in chunks."""
        return np.tanh(
            features @ self.weights["embedding"] + self.weights["embedding_bias"]
        )

    def chances(self, embeddings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each row, given its whole sequence."""
        order, step_offsets = _get_timestep_order(offsets)
        return self._output(self._run(embeddings[order], step_offsets), order)

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        n_epochs: int,
        batch_size: int = 32,
        learning_rate: float = 0.02,
    ) -> None:
        """Minimize cross-entropy with Adam, batching sequences of similar length."""
        by_length = np.argsort([len(sequence) for sequence in sequences], kind="stable")
        batches = [
            by_length[start : start + batch_size]
            for start in range(0, len(by_length), batch_size)
        ]
        permute = np.random.default_rng(0).permutation
        schedule = np.concatenate([permute(len(batches)) for _ in range(n_epochs)])
        first_moments, second_moments = (
            dict.fromkeys(self.weights, 0.0) for _ in range(2)
        )
        for step, batch_index in enumerate(schedule, 1):
            features, targets = (
                np.concatenate([arrays[i] for i in batches[batch_index]])
                for arrays in (sequences, labels)
            )
            offsets = sizes_to_offsets(
                [len(sequences[i]) for i in batches[batch_index]]
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / len(schedule))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in self.gradients(features, offsets, targets).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad * grad
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy for each weight, using backpropagation through time."""
        order, step_offsets = _get_timestep_order(offsets)
        embeddings, cache = self.embed(features), []
        states = self._run(embeddings[order], step_offsets, cache)
        d_logits = ((self._output(states, order) - labels) / len(features)).astype(
            embeddings.dtype
        )
        d_states = d_logits[order][..., None] * self.weights["output"].mT
        d_gates, d_inputs = self._run_back(d_states, step_offsets, cache)

        d_embeddings = np.zeros_like(embeddings)
        for indices, grads in zip(order, d_inputs):
            d_embeddings[indices] += grads
        d_embeddings *= 1 - embeddings * embeddings
        return {
            "embedding": features.T @ d_embeddings,
            "embedding_bias": d_embeddings.sum(axis=0),
            "gates": np.concatenate([step_input for step_input, *_ in cache], axis=1).mT
            @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": states.mT @ d_logits[order][..., None],
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _run(
        self, inputs: np.ndarray, step_offsets: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return both directions' hidden states in time order. ``cache`` collects activations for the backward pass."""
        n_units = inputs.shape[2]
        states = np.empty_like(inputs)
        state = cell = np.zeros_like(inputs[:, : step_offsets[1]])
        for start, end in pairwise(step_offsets):
            step_input = np.concatenate(
                [inputs[:, start:end], state[:, : end - start]], axis=2
            )
            preactivations = (
                step_input @ self.weights["gates"] + self.weights["gate_bias"]
            )
            gates, candidate = sigmoid(preactivations[..., : 3 * n_units]), np.tanh(
                preactivations[..., 3 * n_units :]
            )
            input_gate, forget_gate, output_gate = (
                gates[..., n * n_units : (n + 1) * n_units] for n in range(3)
            )
            prev_cell = cell[:, : end - start]
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            states[:, start:end] = state = output_gate * tanh_cell
            if cache is not None:
                cache.append(
                    (
                        step_input,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        prev_cell,
                        tanh_cell,
                    )
                )
        return states

    def _run_back(
        self, d_states: np.ndarray, step_offsets: np.ndarray, cache: list
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients with respect to the gate pre-activations and the inputs, in time order."""
        n_units = d_states.shape[2]
        d_inputs = np.empty_like(d_states)
        d_gates = []
        d_state_next, d_cell_next = (
            np.zeros_like(d_states[:, : step_offsets[1]]) for _ in range(2)
        )
        for (start, end), activations in reversed(
            list(zip(pairwise(step_offsets), cache))
        ):
            _, input_gate, forget_gate, output_gate, candidate, prev_cell, tanh_cell = (
                activations
            )
            d_state = d_states[:, start:end] + d_state_next[:, : end - start]
            d_cell = (
                d_state * output_gate * (1 - tanh_cell * tanh_cell)
                + d_cell_next[:, : end - start]
            )
            d_preactivations = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_state * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate * candidate),
            ]
            d_gates.append(np.concatenate(d_preactivations, axis=2))
            d_step_input = d_gates[-1] @ self.weights["gates"].mT
            d_inputs[:, start:end], d_state_next[:, : end - start] = (
                d_step_input[..., :n_units],
                d_step_input[..., n_units:],
            )
            d_cell_next[:, : end - start] = d_cell * forget_gate
        return np.concatenate(d_gates[::-1], axis=1), d_inputs

    def _output(self, states: np.ndarray, order: np.ndarray) -> np.ndarray:
        logits = np.repeat(self.weights["output_bias"], order.shape[1])
        for indices, direction_logits in zip(order, states @ self.weights["output"]):
            logits[indices] += direction_logits[:, 0]
        return sigmoid(logits)


def _get_timestep_order(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each direction's row indices in time-major order, longest sequence first, and the timestep offsets."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(n_active)
    timesteps = offsets_to_segment_ids(step_offsets)
    sequence_ids = longest_first[concat_ranges(0 * n_active, n_active)]
    return (
        np.stack(
            [
                offsets[sequence_ids] + timesteps,
                offsets[sequence_ids + 1] - 1 - timesteps,
            ]
        ),
        step_offsets,
    )
