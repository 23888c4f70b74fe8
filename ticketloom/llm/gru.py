"""A small bidirectional GRU for byte-level sequence labelling, implemented in NumPy.

Windows are byte arrays of shape (steps, batch), with short sequences right-padded with `PAD`. The gates use hard
sigmoids, which makes each step several times cheaper than computing exponentials.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PAD = 256

_VOCAB_SIZE = PAD + 1
_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -1e4
_STEPS_PER_CHECK = 25
_EARLY_STOPPING_PATIENCE = 2
_LEARNING_RATES = (0.03, 0.01, 0.003)
_MIN_IMPROVEMENT = 0.005

Batch = tuple[np.ndarray, np.ndarray]


class Network(NamedTuple):
    """GRU weights for both directions, stacked so that one vectorised step advances both."""

    drive: np.ndarray  # Input weights: (gate, direction x symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label, 1, 1)

    @classmethod
    def untrained(
        cls, num_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        """Initialise random weights so that the hidden state decays slowly and is unchanged by padding."""
        input_weights = rng.normal(
            [[[0.2]], [[0.5]], [[0.0]]],
            [[[0.03]], [[0.1]], [[0.1]]],
            (3, 2 * _VOCAB_SIZE, hidden_size),
        )
        input_weights[_UPDATE, PAD::_VOCAB_SIZE] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(
            0, 0.1 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
        )
        weights = (
            input_weights,
            recurrent,
            rng.normal(0, 0.3, (2, num_labels, hidden_size)),
            np.zeros((num_labels, 1, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (label, step, batch). Padded positions are all zeros."""
        return self._read_out(self._states(_bidirectional_inputs(windows)), windows)

    def loss(self, windows: np.ndarray, labels: np.ndarray) -> float:
        """Return the mean cross-entropy over non-padded positions."""
        return _cross_entropy(self.probabilities(windows), windows, labels)

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "Network"]:
        """Compute the loss and its gradients using backpropagation through time."""
        inputs, cache = _bidirectional_inputs(windows), []
        states = self._states(inputs, cache)
        d_logits = self._read_out(states, windows)
        mask = windows != PAD
        batch_indices = np.arange(len(labels))
        loss = _cross_entropy(d_logits, windows, labels)
        d_logits[labels, :, batch_indices] -= mask.T
        d_logits /= mask.sum()

        d_directional_logits = np.stack([d_logits, d_logits[:, ::-1]]).transpose(
            2, 0, 3, 1
        )
        d_state_from_output = d_directional_logits @ self.output
        d_input_proj = np.empty((len(inputs), *cache[0][0].shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(inputs))):
            (gates, hidden_proj), state, d_gates = (
                cache[step],
                states[step],
                d_input_proj[step],
            )
            d_state = d_state + d_state_from_output[step]
            d_gates[_CANDIDATE] = (
                d_state * gates[_UPDATE] * (1 - gates[_CANDIDATE] ** 2)
            )
            d_gates[_UPDATE] = d_state * (gates[_CANDIDATE] - state)
            d_gates[_RESET] = d_gates[_CANDIDATE] * hidden_proj
            d_gates[:_CANDIDATE] *= (gates[:_CANDIDATE] > 0) & (gates[:_CANDIDATE] < 1)
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[_CANDIDATE] *= gates[_RESET]
            d_recurrent += state.swapaxes(-1, -2) @ d_hidden_proj
            d_state = d_state * (1 - gates[_UPDATE]) + (
                d_hidden_proj @ self.recurrent.swapaxes(-1, -2)
            ).sum(axis=0)

        d_by_unit = d_input_proj.transpose(1, 4, 0, 2, 3).reshape(-1, inputs.size)
        d_by_symbol = np.array(
            [np.bincount(inputs.ravel(), row, 2 * _VOCAB_SIZE) for row in d_by_unit],
            states.dtype,
        )
        d_output = (d_directional_logits.swapaxes(-1, -2) @ states[1:]).sum(axis=0)
        d_bias = d_logits.sum(axis=(1, 2), keepdims=True)
        d_input_weights = d_by_symbol.reshape(3, -1, 2 * _VOCAB_SIZE).swapaxes(1, 2)
        return loss, Network(d_input_weights, d_recurrent, d_output, d_bias)

    def _states(self, inputs: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the initial hidden state and the state after each step, with shape (step, direction, batch, unit)."""
        states = np.zeros(
            (len(inputs) + 1, *inputs.shape[1:], self.drive.shape[-1]), self.drive.dtype
        )
        for symbols, state, next_state in zip(inputs, states, states[1:]):
            gates = self.drive.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.clip(sigmoid_gates, 0, 1, out=sigmoid_gates)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += state
            if cache is not None:
                cache.append((gates, hidden_proj[_CANDIDATE]))
        return states

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        directional_logits = self.output @ states[1:].swapaxes(-1, -2)
        scores = np.add(
            (directional_logits[:, 0] + directional_logits[::-1, 1]).swapaxes(0, 1),
            self.bias,
            order="C",
        )
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (windows != PAD) / scores.sum(axis=0)
        return scores


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _cross_entropy(
    probabilities: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> float:
    return float(
        -np.log(
            probabilities[labels, :, np.arange(len(labels))].T[windows != PAD] + 1e-30
        ).mean()
    )


def train(
    network: Network, sample_batch: Callable[[], Batch], validation_batches: list[Batch]
) -> int:
    """Train in place with Adam on (windows, labels) batches from `sample_batch`, and return the number of steps.

    The learning rate is reduced whenever the validation loss plateaus. Training stops on a plateau at the lowest rate.
    """
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )

    def adam_step(step: int, learning_rate: float) -> None:
        _, gradients = network.gradients(*sample_batch())
        clip_divisor = max(
            1.0,
            float(np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))),
        )
        step_size = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.01 * (np.square(gradient / clip_divisor) - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)

    steps, best_loss = 0, np.inf
    for learning_rate in _LEARNING_RATES:
        plateau_checks = 0
        while plateau_checks < _EARLY_STOPPING_PATIENCE:
            for steps in range(steps + 1, steps + _STEPS_PER_CHECK + 1):
                adam_step(steps, learning_rate)
            loss = np.mean([network.loss(*batch) for batch in validation_batches])
            best_loss, plateau_checks = (
                (loss, 0)
                if loss < best_loss - _MIN_IMPROVEMENT
                else (best_loss, plateau_checks + 1)
            )
    return steps
