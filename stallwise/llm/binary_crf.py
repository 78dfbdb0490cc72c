"""Forward-backward algorithm for binary linear-chain conditional random fields, batched over concatenated sequences.

With two tags, each message is a scalar (the odds of tag 1) and each step is the map x -> (a x + b) / (c x + 1). These
maps compose, so a prefix scan computes all messages in O(log n) array operations.
"""

from __future__ import annotations

import numpy as np

_MAX_LOG_POTENTIAL = 40.0


def forward_backward(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of tag 1 at each position and the expected transition counts over all sequences.

    ``emissions`` is the log-potential of tag 1 relative to tag 0, ``is_start`` marks the first position of each
    sequence, and ``transitions[i, j]`` is the log-potential of tag j following tag i.
    """
    odds = np.exp(np.clip(emissions, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL))
    potentials = np.exp(transitions)
    forward = _forward_messages(odds, is_start, potentials)
    backward = _forward_messages(odds[::-1], np.roll(is_start, -1)[::-1], potentials.T)[
        ::-1
    ]
    posterior = forward * backward / odds

    alpha = forward[:-1][~is_start[1:]]
    beta = backward[1:][~is_start[1:]]
    inv_norm = 1 / (
        potentials[0, 0]
        + potentials[0, 1] * beta
        + alpha * (potentials[1, 0] + potentials[1, 1] * beta)
    )
    pair_weights = [
        [inv_norm.sum(), inv_norm @ beta],
        [inv_norm @ alpha, (inv_norm * alpha) @ beta],
    ]
    return posterior / (1 + posterior), potentials * pair_weights


def _forward_messages(
    odds: np.ndarray, is_start: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Return the odds of tag 1 at each position, conditioned on its sequence up to that position."""
    (_, trans_01), (trans_10, trans_11) = potentials / potentials[0, 0]
    return _parallel_scan(
        odds * trans_11 * ~is_start,
        odds * np.where(is_start, 1.0, trans_01),
        trans_10 * ~is_start,
    )


def _parallel_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t - 1] + b[t]) / (c[t] x[t - 1] + 1) from x = 0 by recursively composing adjacent steps."""
    if len(b) < 2:
        return b
    even = slice(0, len(b) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty_like(b)
    x[odd] = _parallel_scan(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x[0], x[2::2] = b[0], (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
