"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have shape (step, window, feature). Internally, both directions are computed together and
the window (batch) axis is last, so that each gate is contiguous in memory.
"""

from collections.abc import Callable

import numpy as np

from lakewright.llm.training import sigmoid

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for ``hidden_size`` units in each direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size) / 2,
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": sample_normal(2 * hidden_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def init_detector_units(weights: Weights, feature_slice: slice) -> None:
    """Initialize the first unit of each direction to detect high values of the selected features.

    With purely random weights, the gradient of one informative step is diluted by the other steps.
    """
    hidden_size = weights["recurrent"].shape[2]
    weights["input"][:, ::hidden_size] = weights["recurrent"][:, ::hidden_size] = 0
    weights["input"][:, 2 * hidden_size, feature_slice] = 0.15
    weights["gate_bias"][:, hidden_size] = 2
    weights["attention"][::hidden_size] = weights["output"][::hidden_size] = 6
    weights["output_bias"][:] = -4


def window_logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return each window's logit. ``mask`` has shape (step, window) and is false for padding."""
    return _attention_pool(
        weights, _compute_hidden_states(weights, inputs, mask, lambda _: None), mask
    )[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute gradients of the mean cross-entropy with respect to the weights and inputs."""
    tape = []
    states = _compute_hidden_states(weights, inputs, mask, tape.append)
    logits, attn_weights, step_logits = _attention_pool(weights, states, mask)
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_step_logits = attn_weights * d_logits
    d_attn_scores = d_step_logits * (step_logits - (attn_weights * step_logits).sum(0))
    grads = {
        name: np.zeros_like(weights[name])
        for name in ("input", "recurrent", "gate_bias")
    }
    grads["attention"] = np.einsum("thw,tw->h", states, d_attn_scores)
    grads["output"] = np.einsum("thw,tw->h", states, d_step_logits)
    grads["output_bias"] = d_logits.sum(keepdims=True)
    d_states = weights["attention"][:, None] * d_attn_scores[:, None]
    d_states += weights["output"][:, None] * d_step_logits[:, None]
    d_states = _stack_directions(*np.split(d_states, 2, 1))

    stacked_inputs = _stack_directions(inputs, inputs)
    stacked_mask = _stack_directions(mask, mask)
    d_inputs = np.empty_like(stacked_inputs)
    d_state = 0
    for step in reversed(range(len(inputs))):
        prev_state, reset, update, recurrent_term, candidate = tape[step]
        d_state = d_state + d_states[step]
        d_gated = d_state * update * stacked_mask[step, :, None]
        d_candidate = d_gated * (1 - candidate**2)
        d_update = d_gated * (candidate - prev_state) * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], 1)
        d_hidden_proj = np.concatenate([d_reset, d_update, d_candidate * reset], 1)
        grads["input"] += d_input_proj @ stacked_inputs[step]
        grads["recurrent"] += d_hidden_proj @ prev_state.mT
        grads["gate_bias"] += d_input_proj.sum(2, keepdims=True)
        d_inputs[step] = d_input_proj.mT @ weights["input"]
        d_state = d_state - d_gated + weights["recurrent"].mT @ d_hidden_proj
    return grads, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], 1)


def _compute_hidden_states(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    save_activations: Callable[[tuple], None],
) -> np.ndarray:
    """Return both directions' states as (step, unit, window). Padding leaves the state unchanged."""
    hidden_size = weights["recurrent"].shape[2]
    inputs = _stack_directions(inputs, inputs)
    mask = _stack_directions(mask, mask).astype(inputs.dtype)
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    states = np.empty((len(inputs), 2 * hidden_size, inputs.shape[2]), inputs.dtype)
    for step in range(len(inputs)):
        input_proj = weights["input"] @ inputs[step].mT + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        recurrent_term = hidden_proj[:, -hidden_size:]
        candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
        save_activations((state, reset, update, recurrent_term, candidate))
        state = state + update * mask[step, :, None] * (candidate - state)
        states[step, :hidden_size], states[-1 - step, hidden_size:] = state
    return states


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the pooled window logits, the attention weights and the per-step logits."""
    attn_scores = np.where(mask, weights["attention"] @ states, -np.inf)
    attn_weights = np.exp(attn_scores - attn_scores.max(0))
    attn_weights /= attn_weights.sum(0)
    step_logits = weights["output"] @ states
    return (
        (attn_weights * step_logits).sum(0) + weights["output_bias"],
        attn_weights,
        step_logits,
    )
