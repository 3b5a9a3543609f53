"""A bidirectional GRU that predicts a label for every byte of a window.

Windows are batched as the columns of a ``(position, window)`` matrix of byte values, with shorter
ones padded with ``PADDING``. Both directions are computed in the same NumPy calls.

The gate activation is ``x / sqrt(1 + x**2)``. It has the shape of tanh at a quarter of the cost,
which matters because it is evaluated about fifty times for every byte of a corpus.
"""

from typing import NamedTuple, Self

import numpy as np

PADDING = 256
_VOCAB_SIZE = 257


class ByteTagger(NamedTuple):
    """GRU weights. The three gates are update, reset and candidate, in that order."""

    inputs: np.ndarray  # shape: (gates, directions * vocab size, units)
    recurrent: np.ndarray  # shape: (gates, directions, units, units)
    readout: np.ndarray  # shape: (directions, labels, units)
    bias: np.ndarray  # shape: (labels, 1)

    @classmethod
    def untrained(cls, num_labels: int, units: int, rng: np.random.Generator) -> Self:
        inputs = rng.normal(0, 0.2, (3, 2 * _VOCAB_SIZE, units))
        # Bias update gates toward retaining state, and saturate them so that padding is a no-op.
        inputs[0] += np.linspace(0, 1.5, units)
        inputs[0, PADDING::_VOCAB_SIZE] = 1e9
        recurrent = rng.normal(0, 0.5 / units**0.5, (3, 2, units, units))
        readout = rng.normal(0, 1 / units**0.5, (2, num_labels, units))
        weights = inputs, recurrent, readout, np.zeros((num_labels, 1))
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with shape ``(position, label, window)``."""
        logits = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        state = self._blank_state(windows)
        for position, indices in enumerate(_bidirectional_indices(windows)):
            state, _, _ = self._step(indices, state)
            forward_logits, backward_logits = self.readout @ state.swapaxes(1, 2)
            logits[position] += forward_logits
            logits[-1 - position] += backward_logits
        return _softmax(logits)

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> Self:
        """Backpropagate the mean cross-entropy of all bytes against their window's label."""
        indices = _bidirectional_indices(windows)
        states, caches = [self._blank_state(windows)], []
        for step_indices in indices:
            state, *cache = self._step(step_indices, states[-1])
            states.append(state)
            caches.append(cache)
        outputs = np.stack(states[1:])
        directional_logits = self.readout @ outputs.swapaxes(2, 3)
        grad_logits = _softmax(
            directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        )
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        is_byte = windows != PADDING
        grad_logits *= is_byte[:, None] / is_byte.sum()
        grad_directional = np.stack((grad_logits, grad_logits[::-1]), axis=1)

        grad_outputs = grad_directional.swapaxes(2, 3) @ self.readout
        grad_gates = np.empty((3, *outputs.shape), outputs.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = 0
        recurrent_t = self.recurrent.swapaxes(2, 3).copy()
        for position in reversed(range(len(windows))):
            prev_state, ((update, reset, candidate), candidate_proj) = (
                states[position],
                caches[position],
            )
            grad_state = grad_state + grad_outputs[position]
            step_grads = grad_gates[:, position]
            step_grads[2] = (
                grad_state * (1 - update) * _activation_derivative(candidate)
            )
            step_grads[1] = (
                step_grads[2]
                * candidate_proj
                * _activation_derivative(2 * reset - 1)
                / 2
            )
            step_grads[0] = (
                grad_state
                * (prev_state - candidate)
                * _activation_derivative(2 * update - 1)
                / 2
            )
            grad_hidden_proj = step_grads.copy()
            grad_hidden_proj[2] *= reset
            grad_recurrent += prev_state.swapaxes(1, 2) @ grad_hidden_proj
            grad_state = grad_state * update + (grad_hidden_proj @ recurrent_t).sum(
                axis=0
            )

        units = self.inputs.shape[2]
        flat_indices = (indices[..., None] * units + np.arange(units)).ravel()
        grad_inputs = [
            np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
            for grad in grad_gates
        ]
        return ByteTagger(
            np.reshape(grad_inputs, self.inputs.shape),
            grad_recurrent,
            (grad_directional @ outputs).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _blank_state(self, windows: np.ndarray) -> np.ndarray:
        return np.zeros((2, windows.shape[1], self.inputs.shape[2]), self.inputs.dtype)

    def _step(self, indices: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the next state, the gate activations and the candidate's recurrent projection."""
        gates = self.inputs.take(indices, axis=1)
        hidden_proj = state @ self.recurrent
        update_and_reset = gates[:2]
        update_and_reset += hidden_proj[:2]
        _apply_activation(update_and_reset)
        update_and_reset += 1
        update_and_reset *= 0.5
        update, reset, candidate = gates
        candidate += reset * hidden_proj[2]
        _apply_activation(candidate)
        return candidate + update * (state - candidate), gates, hidden_proj[2]


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.04,
) -> ByteTagger:
    """Train a tagger on windows with one label each, using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    tagger = ByteTagger.untrained(labels.max() + 1, units, rng)
    first_moments = [np.zeros_like(weights) for weights in tagger]
    second_moments = [np.zeros_like(weights) for weights in tagger]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=batch_size)
        grads = tagger.gradient(windows[:, batch], labels[batch])
        clip_divisor = max(1, sum(np.square(grad).sum() for grad in grads) ** 0.5)
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(tagger, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * (np.square(grad / clip_divisor) - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return tagger


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return each step's row indices into ``inputs`` for the forward and backward directions."""
    return np.stack((windows, windows[::-1] + _VOCAB_SIZE), axis=1).astype(np.intp)


def _apply_activation(values: np.ndarray) -> None:
    scale = np.square(values)
    scale += 1
    values /= np.sqrt(scale, out=scale)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``_apply_activation`` from its output."""
    complement = np.maximum(1 - np.square(activations), 0)
    return complement * np.sqrt(complement)


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits
