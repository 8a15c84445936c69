"""Gradient descent optimizer for training the small classifiers."""

import numpy as np

FIRST_MOMENT_DECAY = 0.9
SECOND_MOMENT_DECAY = 0.99


class Adam:
    """Adaptive moment estimation (Kingma and Ba, 2015). Parameters are updated in place."""

    def __init__(self, *parameters: np.ndarray):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        """Apply one optimization step, given a gradient for each parameter array."""
        self._steps += 1
        step_size = (
            learning_rate
            * (1 - SECOND_MOMENT_DECAY**self._steps) ** 0.5
            / (1 - FIRST_MOMENT_DECAY**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - FIRST_MOMENT_DECAY) * (gradient - first_moment)
            second_moment += (1 - SECOND_MOMENT_DECAY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
