"""Check analytic gradients against finite differences."""

import numpy as np
import pytest


def assert_gradients_match_numerical(
    weights: dict, logits_fn, gradients_fn, labels
) -> None:
    """Check cross-entropy gradients. ``logits_fn`` and ``gradients_fn`` both take the weights."""
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(0, 0.3, value.shape) for name, value in weights.items()
    }

    def compute_loss(name: str, delta: np.ndarray) -> float:
        logits = logits_fn(weights | {name: weights[name] + delta})
        return np.mean(np.logaddexp(0, logits) - logits * np.array(labels))

    gradients = gradients_fn(weights)
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert np.sum(gradient * step) == pytest.approx(
            central_difference, rel=1e-4
        ), name
