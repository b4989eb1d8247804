"""A bidirectional gated recurrent unit (GRU) network that classifies each byte (Cho et al., 2014).

Byte windows are processed in batches, with arrays in time-major layout: ``[step, window]``.
"""

from typing import NamedTuple

import numpy as np

_RESET, _UPDATE, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. ``inputs[direction, gate, byte]`` is the input projection, including bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_hidden: int, n_classes: int, rng: np.random.Generator
    ) -> "Network":
        shapes = (
            (2, 3, 256, n_hidden),
            (2, 3, n_hidden, n_hidden),
            (2, n_classes, n_hidden),
            (n_classes, 1),
        )
        scales = 0.05, 0.5 * n_hidden**-0.5, n_hidden**-0.5, 0.0
        return cls(
            *(rng.normal(0, *args).astype(np.float32) for args in zip(scales, shapes))
        )

    def probabilities(self, windows: np.ndarray, tapes=(None, None)) -> np.ndarray:
        """Return probabilities as ``[class, step, window]``.

        If given, ``tapes`` record each direction's activations for backpropagation.
        """
        logits = self.bias
        for direction, order in enumerate(_DIRECTIONS):
            states = np.empty(
                (*windows.shape, self.output.shape[-1]), self.output.dtype
            )
            self._sweep(direction, windows[order], states[order], tapes[direction])
            logits = (
                logits + self.output[direction] @ states.reshape(windows.size, -1).T
            )
        exp_logits = np.exp(logits - logits.max(axis=0))
        return (exp_logits / exp_logits.sum(axis=0)).reshape(-1, *windows.shape)

    def _sweep(
        self, direction: int, windows: np.ndarray, states: np.ndarray, tape
    ) -> None:
        prev_state = np.zeros_like(states[0])
        for step_bytes, state in zip(windows, states):
            terms = self.inputs[direction].take(step_bytes, axis=1)
            hidden_proj = prev_state @ self.recurrent[direction]
            gates = terms[:_CANDIDATE]
            candidate = terms[_CANDIDATE]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is the fastest form in NumPy.
            gates += hidden_proj[:_CANDIDATE]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=state)
            state *= gates[_UPDATE]
            state += candidate
            if tape is not None:
                tape.append((prev_state, *terms, hidden_proj[_CANDIDATE], state))
            prev_state = state

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Network":
        """Compute gradients of position-weighted cross-entropy by backpropagation through time."""
        tapes = [], []
        d_logits = self.probabilities(windows, tapes)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= weights
        grads = Network(*map(np.zeros_like, self))
        grads.bias[:, 0] = d_logits.sum(axis=(1, 2))
        one_hot = np.eye(256, dtype=d_logits.dtype)
        for direction, order in enumerate(_DIRECTIONS):
            recurrent_t = self.recurrent[direction].transpose(0, 2, 1)
            d_terms = np.empty(
                (3, *windows.shape, recurrent_t.shape[-1]), d_logits.dtype
            )
            d_state = 0
            for step in reversed(range(len(windows))):
                prev_state, reset, update, candidate, hidden_proj, state = tapes[
                    direction
                ][step]
                d_step_logits = d_logits[:, order][:, step]
                grads.output[direction] += d_step_logits @ state
                d_state = d_state + d_step_logits.T @ self.output[direction]
                d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
                d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
                d_update = (
                    d_state * (prev_state - candidate) * 2 * update * (1 - update)
                )
                d_terms[:, step] = d_reset, d_update, d_candidate
                d_hidden_proj = d_terms[:, step].copy()
                d_hidden_proj[_CANDIDATE] *= reset
                grads.recurrent[direction] += prev_state.T @ d_hidden_proj
                d_state = d_state * update + (d_hidden_proj @ recurrent_t).sum(axis=0)
            encoded_inputs = one_hot[windows[order].ravel()]
            grads.inputs[direction] = encoded_inputs.T @ d_terms.reshape(
                3, windows.size, -1
            )
        return grads


def train(
    windows: np.ndarray,
    is_text: np.ndarray,
    labels: np.ndarray,
    n_hidden: int,
    n_steps: int,
    batch_size: int = 64,
    lr: float = 0.04,
) -> Network:
    """Train with Adam, linear learning rate decay and class-balanced sampling.

    Padding is excluded from the loss.
    """
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    network = Network.random(n_hidden, len(class_counts), rng)
    first_moments, second_moments = (
        list(map(np.zeros_like, network)) for _ in range(2)
    )
    inverse_freq = 1 / class_counts[labels]
    batches = rng.choice(
        len(labels), (n_steps, batch_size), p=inverse_freq / inverse_freq.sum()
    )
    for step, indices in enumerate(batches, 1):
        loss_weights = (is_text[:, indices] / is_text[:, indices].sum()).astype(
            np.float32
        )
        grads = network.gradients(windows[:, indices], labels[indices], loss_weights)
        step_size = (
            lr * (1 - (step - 1) / n_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
    return network
