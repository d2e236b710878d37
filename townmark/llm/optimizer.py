"""The Adam optimizer (Kingma and Ba, 2015) for small models trained in NumPy."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer that updates the given parameter arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], betas: tuple[float, float] = (0.9, 0.99)
    ):
        self.parameters = parameters
        self.decays = betas
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        beta1, beta2 = self.decays
        step_size = (
            learning_rate * (1 - beta2**self.steps) ** 0.5 / (1 - beta1**self.steps)
        )
        state = zip(self.parameters, gradients, self.means, self.squares, strict=True)
        for param, gradient, first_moment, second_moment in state:
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
