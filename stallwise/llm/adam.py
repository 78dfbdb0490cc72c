"""Adam optimizer (Kingma and Ba, 2015), used to train the taggers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def minimize(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[int], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam. The learning rate decays linearly to zero over the last third of steps."""
    first_moments = [np.zeros_like(w) for w in weights]
    second_moments = [np.zeros_like(w) for w in weights]
    for step in range(steps):
        step_size = (
            rate
            * min(1, 3 * (1 - step / steps))
            * (1 - 0.99 ** (step + 1)) ** 0.5
            / (1 - 0.9 ** (step + 1))
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(step), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
