"""A bidirectional gated recurrent network (Cho et al., 2014) with attention pooling, in NumPy.

``inputs`` has shape (time, features, batch), so that each step works on long contiguous rows.
``mask`` has shape (time, batch) and is false for padding, which is zeroed and excluded from
attention. The two directions are computed together, along an axis of length two.
"""

from typing import NamedTuple

import numpy as np

from haulscope.llm.training import Weights, sigmoid


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize small random weights. Gate rows are in the order reset, update, candidate."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 / np.sqrt(shape[-1]), shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the log-odds of label 1 for each sequence."""
    return _forward(weights, inputs, mask).logits


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
    bidir_inputs, states, outputs, attention, pooled, log_odds = _forward(
        weights, inputs, mask
    )
    seq_len, _, hidden_size, batch_size = states[1:].shape

    d_logits = (sigmoid(log_odds) - labels) / batch_size
    d_pooled = weights["output"][:, None] * d_logits
    d_scores = attention * np.einsum("hb,thb->tb", d_pooled, outputs - pooled)
    d_outputs = (
        attention[:, None] * d_pooled
        + weights["attention"][:, None] * d_scores[:, None]
    )
    d_states = np.stack(
        [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
    )

    d_input_proj = np.empty((seq_len, 2, 3 * hidden_size, batch_size), inputs.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state = np.zeros_like(states[0])
    for step in reversed(range(seq_len)):
        reset, update, recurrent_term, candidate = _gates(
            weights, bidir_inputs[step], states[step]
        )
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - states[step]) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj[step] = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_hidden_proj[step] = np.concatenate(
            [d_reset, d_update, d_candidate * reset], axis=1
        )
        d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj[step]

    d_weights = {
        "input": (d_input_proj @ bidir_inputs.mT).sum(axis=0),
        "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "attention": np.einsum("tb,thb->h", d_scores, outputs),
        "output": pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_bidir_inputs = weights["input"].mT @ d_input_proj
    return d_weights, (d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]) * mask[:, None]


class _ForwardPass(NamedTuple):
    both_ways: np.ndarray
    states: np.ndarray
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


def _forward(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> _ForwardPass:
    seq_len, input_size, batch_size = inputs.shape
    bidir_inputs = np.empty((seq_len, 2, input_size, batch_size), inputs.dtype)
    np.multiply(inputs, mask[:, None], out=bidir_inputs[:, 0])
    bidir_inputs[:, 1] = bidir_inputs[::-1, 0]

    states = np.zeros(
        (seq_len + 1, 2, weights["recurrent"].shape[-1], batch_size), inputs.dtype
    )
    for step in range(seq_len):
        _, update, _, candidate = _gates(weights, bidir_inputs[step], states[step])
        np.add(states[step], update * (candidate - states[step]), out=states[step + 1])

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, outputs)
    log_odds = weights["output"] @ pooled + weights["output_bias"]
    return _ForwardPass(bidir_inputs, states, outputs, attention, pooled, log_odds)


def _gates(
    weights: Weights, inputs: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the reset gate, update gate, the candidate's recurrent term and the candidate state."""
    hidden_size = state.shape[1]
    input_proj = weights["input"] @ inputs
    input_proj += weights["gate_bias"]
    hidden_proj = weights["recurrent"] @ state
    gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
    reset = gates[:, :hidden_size]
    update = gates[:, hidden_size:]
    recurrent_term = hidden_proj[:, -hidden_size:]
    return (
        reset,
        update,
        recurrent_term,
        np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term),
    )
