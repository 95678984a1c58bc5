"""Multiple-instance learning with a noisy-OR model (Viola, Platt and Zhang, 2005).

A bag is positive if any of its instances is. An instance is positive with probability
``sigmoid(bias + sum of its feature weights)``. A leak term accounts for unobserved causes, so a
mislabelled bag need not be attributed to any instance. Probabilities are combined as hazards,
``-log(1 - probability)``, which are additive over a bag.

The parameter vector holds one weight per feature, followed by the bias and the leak.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_FIRST_STEP, _LARGEST_STEP = 0.5, 1.5
_GROWTH, _SHRINKAGE = 1.3, 0.5


def chance(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def _softplus(logit: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logit)


class InstanceBags(NamedTuple):
    """Bags of consecutive instances with sparse features.

    ``sizes`` holds the instance count of each bag. Instance ``instances[i]`` has feature ``cues[i]``.
    """

    sizes: np.ndarray
    instances: np.ndarray
    cues: np.ndarray

    def hazards(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-instance and per-bag hazards."""
        bias, leak = parameters[-2:]
        instance_hazards = _softplus(
            bias + np.bincount(self.instances, parameters[self.cues], self.sizes.sum())
        )
        bag_indices = np.arange(len(self.sizes)).repeat(self.sizes)
        return instance_hazards, _softplus(leak) + np.bincount(
            bag_indices, instance_hazards, len(self.sizes)
        )

    def gradient(self, parameters: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood of the bag labels."""
        instance_hazards, bag_hazards = self.hazards(parameters)
        bag_grads = 1 - labels / chance(bag_hazards)
        instance_grads = bag_grads.repeat(self.sizes) * chance(instance_hazards)
        weight_grads = np.bincount(
            self.cues, instance_grads[self.instances], len(parameters) - 2
        )
        leak_grad = bag_grads.sum() * chance(_softplus(parameters[-1]))
        return np.append(weight_grads, [instance_grads.sum(), leak_grad])


def minimize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_parameters: np.ndarray,
    l2_penalties: np.ndarray,
    num_iterations: int,
) -> np.ndarray:
    """Minimise a loss with a per-weight L2 penalty, constraining weights to be non-negative.

    Resilient propagation (Rprop; Igel and Hüsken, 2000) gives each parameter its own step size,
    which grows while its gradient keeps the same sign. Rare and common features therefore
    converge in equally few iterations.
    """
    parameters = initial_parameters.copy()
    step_sizes = np.full(len(initial_parameters), _FIRST_STEP)
    prev_signs = 0
    is_weight = np.arange(len(initial_parameters)) < len(initial_parameters) - 2
    for _ in range(num_iterations):
        signs = np.sign(
            gradient_fn(parameters) + np.append(l2_penalties, [0, 0]) * parameters
        )
        signs[is_weight & (parameters == 0) & (signs > 0)] = 0
        sign_agreement = signs * prev_signs
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [_GROWTH, _SHRINKAGE], 1
        )
        step_sizes = np.minimum(step_sizes, _LARGEST_STEP)
        prev_signs = np.where(sign_agreement < 0, 0, signs)
        parameters = parameters - prev_signs * step_sizes
        parameters[is_weight] = np.maximum(parameters[is_weight], 0)
    return parameters
