"""The forward-backward algorithm for a linear-chain conditional random field, vectorized over many sequences.

Sequences are concatenated and split into fixed-length blocks that are processed in lockstep, so the number of array
operations does not depend on the longest sequence. Each block starts from an estimate of its incoming message and is
recomputed whenever the previous block's outgoing message changes. The fixed point equals the sequential result.
Because the influence of earlier positions decays quickly, it converges in two or three passes.
"""

import numpy as np

_BLOCK_LENGTH = 128
_CONVERGENCE_TOLERANCE = 1e-12


class LinearChainPosterior:
    """The posterior distribution over labels at each position.

    ``emissions`` holds a log potential for each label and position, and ``transitions`` one for each pair of
    consecutive labels. ``is_start`` marks the first position of every sequence.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ):
        self._peaks = emissions.max(axis=0)
        self._begins = is_start
        self._potentials = np.exp(emissions - self._peaks)
        self._steps = np.exp(transitions)
        is_end = np.roll(is_start, -1)
        self._forward = (
            _compute_messages(self._potentials, self._steps.T, is_start)
            * self._potentials
        )
        self._backward = _compute_messages(
            self._potentials[:, ::-1], self._steps, is_end[::-1]
        )[:, ::-1]
        joint = self._forward * self._backward
        self._evidence = joint.sum(axis=0)
        self.marginals = joint / self._evidence

    def log_partition(self) -> float:
        """Return the log partition function, summed over all sequences."""
        return float(np.log(self._forward.sum(axis=0)).sum() + self._peaks.sum())

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = self._forward / self._forward.sum(axis=0)
        backward = self._potentials * self._backward * (~self._begins / self._evidence)
        return self._steps * (forward[:, :-1] @ backward[:, 1:].T)


def _compute_messages(
    potentials: np.ndarray, transition_matrix: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each position's incoming message: ``transition_matrix`` times the previous normalized belief."""
    n_labels, length = potentials.shape
    padding = -length % _BLOCK_LENGTH
    padded = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1.0)
    block_potentials = np.ascontiguousarray(
        padded.reshape(n_labels, -1, _BLOCK_LENGTH).transpose(2, 0, 1)
    )
    reset_mask = np.ascontiguousarray(
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(-1, _BLOCK_LENGTH)
        .T
    )
    messages = np.empty_like(block_potentials)
    incoming = np.ones_like(block_potentials[0])
    while True:
        message = incoming
        for position in range(_BLOCK_LENGTH):
            messages[position] = np.where(reset_mask[position], 1.0, message)
            belief = messages[position] * block_potentials[position]
            message = transition_matrix @ (belief / belief.sum(axis=0))
        next_incoming = np.roll(message, 1, axis=1)
        if not np.any(
            np.abs(next_incoming - incoming) > _CONVERGENCE_TOLERANCE * incoming
        ):
            return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :length]
        incoming = next_incoming
