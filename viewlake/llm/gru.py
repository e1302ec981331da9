"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, window), so that every operation is vectorized over
many windows and both directions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "keys": (hidden_size, 2 * hidden_size),
        "query": (1, hidden_size),
        "output": (1, 2 * hidden_size),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, training: bool = False
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Return one logit per window and a backward function. ``inputs`` has the shape (step, feature, window).

    The backward function maps the gradient of the logits to the gradients of the weights and the
    inputs. It is valid only if ``training`` is true.
    """
    n_steps, _, n_windows = inputs.shape
    hidden_size = weights["recurrent"].shape[-1]
    bidirectional_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    hidden = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
    activations = []
    for step in range(n_steps):
        input_proj = (
            weights["input"] @ bidirectional_inputs[step] + weights["gate_bias"]
        )
        hidden_proj = weights["recurrent"] @ hidden[step]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        update, reset = gates[:, :hidden_size], gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, 2 * hidden_size :] + reset * hidden_proj[:, 2 * hidden_size :]
        )
        hidden[step + 1] = candidate + update * (hidden[step] - candidate)
        if training:
            activations.append(
                (update, reset, candidate, hidden_proj[:, 2 * hidden_size :])
            )

    states = np.concatenate([hidden[1:, 0], hidden[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["keys"] @ states)
    scores = weights["query"] @ keys
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_scores = d_step_logits * (step_logits - pooled)
        d_keys = weights["query"].T * d_scores * (1 - keys**2)
        d_states = weights["output"].T * d_step_logits + weights["keys"].T @ d_keys
        d_outputs = np.stack(
            [d_states[:, :hidden_size], d_states[::-1, hidden_size:]], axis=1
        )

        d_input_proj = np.empty((n_steps, 2, 3 * hidden_size, n_windows), inputs.dtype)
        d_hidden_proj = np.empty_like(d_input_proj)
        d_hidden = 0
        for step, (update, reset, candidate, candidate_hidden_proj) in reversed(
            list(enumerate(activations))
        ):
            d_hidden = d_hidden + d_outputs[step]
            d_candidate = d_hidden * (1 - update) * (1 - candidate**2)
            d_update = d_hidden * (hidden[step] - candidate) * update * (1 - update)
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_input_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate], axis=1
            )
            d_hidden_proj[step] = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            d_hidden = d_hidden * update + weights["recurrent"].mT @ d_hidden_proj[step]

        step_gradients = {
            "input": d_input_proj @ bidirectional_inputs.mT,
            "recurrent": d_hidden_proj @ hidden[:-1].mT,
            "keys": d_keys @ states.mT,
            "query": d_scores @ keys.mT,
            "output": d_step_logits @ states.mT,
            "gate_bias": d_input_proj.sum(axis=-1, keepdims=True),
        }
        gradients = {
            name: values.sum(axis=0) for name, values in step_gradients.items()
        }
        d_inputs = weights["input"].mT @ d_input_proj
        return (
            gradients | {"output_bias": d_logits.sum(keepdims=True)},
            d_inputs[:, 0] + d_inputs[::-1, 1],
        )

    return pooled[0] + weights["output_bias"], backward


class AdamOptimiser:
    """Adam with one second moment per array, so updates to a rare feature's embedding scale with its gradient."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = dict.fromkeys(weights, 0.0)
        self._steps = 0

    def step(
        self, gradients: Weights, learning_rate: float, weight_decay: float
    ) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (
                float(np.mean(gradient**2)) - self._squares[name]
            )
            scale = (self._squares[name] / (1 - 0.99**self._steps)) ** 0.5 * (
                1 - 0.9**self._steps
            ) + 1e-8
            self._weights[name] -= learning_rate * (
                self._means[name] / scale + weight_decay * self._weights[name]
            )
