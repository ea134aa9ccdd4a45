"""A NumPy bidirectional LSTM that predicts a probability for each time step of a sequence.

Sequences are packed by time step, longest first, so batches need no padding and sequences can have any length.
Arrays with a leading axis of size two hold the forward and backward directions.
"""

from itertools import pairwise

import numpy as np

from hoistway.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]


class BiLstm:
    """A dense layer, forward and backward LSTMs, and a logistic output layer over the concatenation of all three."""

    def __init__(self, weights: Weights):
        self.weights = weights

    @classmethod
    def untrained(cls, input_dim: int, dim: int, rng: np.random.Generator) -> "BiLstm":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape, np.float32) / np.float32(shape[-2] ** 0.5)

        unit_forget_bias = np.repeat(np.float32([0, 1, 0, 0]), dim)
        return cls(
            {
                "dense": init_weights(input_dim, dim),
                "dense_bias": np.zeros(dim, np.float32),
                "input": init_weights(2, dim, 4 * dim),
                "recurrent": init_weights(2, dim, 4 * dim),
                "gate_bias": np.tile(unit_forget_bias, (2, 1, 1)),
                "output": init_weights(3 * dim, 1)[:, 0],
                "output_bias": np.zeros(1, np.float32),
            }
        )

    def predict(self, sequences: Ragged) -> np.ndarray:
        return self._forward(sequences, *_schedule_time_steps(sequences))[0]

    def fit(
        self,
        sequences: Ragged,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
        batch_size: int = 24,
    ) -> None:
        """Minimise the log loss with Adam, decaying the learning rate linearly to zero."""
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(weight) for name, weight in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            indices = rng.integers(len(sequences), size=batch_size)
            gradients = self.gradients(
                sequences.take(indices),
                Ragged(labels, sequences.offsets).take(indices).values,
            )
            lr = (
                0.02
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= lr * (
                    exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                    + 0.02 * self.weights[name]
                )

    def gradients(self, sequences: Ragged, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean log loss using backpropagation through time."""
        weights = self.weights
        dim = len(self.weights["dense_bias"])
        cache = []
        row_order, steps = _schedule_time_steps(sequences)
        probabilities, features = self._forward(sequences, row_order, steps, cache)
        d_logits = (probabilities - labels) / max(len(labels), 1)
        dense = features[:, 2 * dim :]
        d_states = d_logits[row_order, None] * weights["output"][: 2 * dim].reshape(
            2, 1, dim
        )

        d_gates = np.empty((2, len(labels), 4 * dim), dense.dtype)
        prev_states = np.empty((2, len(labels), dim), dense.dtype)
        d_hidden, d_cell = np.zeros((2, 2, len(sequences), dim), dense.dtype)
        for step, (hidden, cell, gates, candidate, tanh_cell) in zip(
            reversed(steps), reversed(cache), strict=True
        ):
            count = step.stop - step.start
            input_gate = gates[..., :dim]
            forget_gate = gates[..., dim : 2 * dim]
            output_gate = gates[..., 2 * dim :]
            d_hidden_t = d_hidden[:, :count] + d_states[:, step]
            d_cell_t = d_cell[:, :count] + d_hidden_t * output_gate * (1 - tanh_cell**2)
            d_activations = np.concatenate(
                [d_cell_t * candidate, d_cell_t * cell, d_hidden_t * tanh_cell], axis=2
            )
            d_gates[:, step, : 3 * dim] = d_activations * gates * (1 - gates)
            d_gates[:, step, 3 * dim :] = d_cell_t * input_gate * (1 - candidate**2)
            d_hidden[:, :count], d_cell[:, :count] = (
                d_gates[:, step] @ weights["recurrent"].mT,
                d_cell_t * forget_gate,
            )
            prev_states[:, step] = hidden

        d_dense = d_logits[:, None] * weights["output"][2 * dim :]
        for rows, d_inputs in zip(
            row_order, d_gates @ weights["input"].mT, strict=True
        ):
            d_dense[rows] += d_inputs
        d_dense *= 1 - dense**2
        return {
            "dense": sequences.values.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "input": dense[row_order].mT @ d_gates,
            "recurrent": prev_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(
        self,
        sequences: Ragged,
        row_order: np.ndarray,
        steps: list[slice],
        cache: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = self.weights
        dim = len(self.weights["dense_bias"])
        dense = np.tanh(sequences.values @ weights["dense"] + weights["dense_bias"])
        input_projection = dense[row_order] @ weights["input"] + weights["gate_bias"]
        states = np.empty((2, len(dense), dim), dense.dtype)
        hidden = cell = np.zeros((2, len(sequences), dim), dense.dtype)
        for step in steps:
            prev_state = (
                hidden[:, : step.stop - step.start],
                cell[:, : step.stop - step.start],
            )
            preactivations = (
                input_projection[:, step] + prev_state[0] @ weights["recurrent"]
            )
            gates = _sigmoid(preactivations[..., : 3 * dim])
            candidate = np.tanh(preactivations[..., 3 * dim :])
            cell = (
                gates[..., :dim] * candidate + gates[..., dim : 2 * dim] * prev_state[1]
            )
            tanh_cell = np.tanh(cell)
            hidden = states[:, step] = gates[..., 2 * dim :] * tanh_cell
            if cache is not None:
                cache.append((*prev_state, gates, candidate, tanh_cell))
        features = np.empty((len(dense), 3 * dim), dense.dtype)
        (
            features[row_order[0], :dim],
            features[row_order[1], dim : 2 * dim],
            features[:, 2 * dim :],
        ) = (*states, dense)
        return _sigmoid(features @ weights["output"] + weights["output_bias"]), features


def _schedule_time_steps(sequences: Ragged) -> tuple[np.ndarray, list[slice]]:
    """Return the row indices in processing order for each direction, and the slice of them for each time step."""
    longest_first = np.argsort(-sequences.lengths, kind="stable")
    lengths = sequences.lengths[longest_first]
    time_indices = concat_ranges(0, lengths)
    forward = np.repeat(sequences.offsets[longest_first], lengths) + time_indices
    backward = (
        np.repeat(sequences.offsets[longest_first + 1] - 1, lengths) - time_indices
    )
    steps = [
        slice(*bounds)
        for bounds in pairwise(lengths_to_offsets(np.bincount(time_indices)).tolist())
    ]
    return (
        np.stack([forward, backward])[:, np.argsort(time_indices, kind="stable")],
        steps,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
