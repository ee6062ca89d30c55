"""Batched exact inference in a linear-chain conditional random field."""

import numpy as np

from lakewright.llm.words import counts_to_offsets, ragged_indices


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the label marginals at each position and the expected transition counts.

    ``emissions`` has one row of label scores per position of the concatenated sequences. Rows are
    packed by time step, longest sequence first, so that one matrix product advances all sequences.
    """
    seq_idx, time_step = ragged_indices(lengths)
    batch_sizes = np.bincount(time_step)
    offsets = counts_to_offsets(batch_sizes)
    packed_idx = (
        offsets[time_step] + np.argsort(np.argsort(-lengths, kind="stable"))[seq_idx]
    )
    exp_emissions = np.empty_like(emissions)
    exp_emissions[packed_idx] = np.exp(emissions - emissions.max(1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(exp_transitions), 1), emissions.dtype)
    steps = list(zip(offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()))

    forward = exp_emissions.copy()
    for prev, curr, count in steps:
        alpha = forward[curr : curr + count]
        alpha *= forward[prev : prev + count] @ exp_transitions
        alpha /= alpha @ ones
    backward = np.ones_like(exp_emissions)
    for prev, curr, count in reversed(steps):
        beta = (
            backward[curr : curr + count] * exp_emissions[curr : curr + count]
        ) @ exp_transitions.T
        np.divide(beta, beta @ ones, out=backward[prev : prev + count])

    marginals = (forward * backward).take(packed_idx, 0)
    right_idx = np.flatnonzero(time_step)
    left = forward.take(packed_idx[right_idx - 1], 0)
    right = (backward * exp_emissions).take(packed_idx[right_idx], 0)
    left /= ((left @ exp_transitions) * right) @ ones
    return marginals / (marginals @ ones), exp_transitions * (left.T @ right)
