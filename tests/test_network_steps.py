"""Tests for a single neural network training step. All weights and gradients are synthetic."""

import math

import numpy as np

from textlens.models import layers
from textlens.models.networks import Adam


def test_adam_updates_weights_in_place_without_mutating_input():
    initial_weights, *gradients = np.random.default_rng(0).normal(size=(4, 1500, 32))
    optimizer = Adam({"wide": initial_weights}, 0.01)
    expected = initial_weights.copy()
    first_moment = 0
    second_moment = 0
    optimizer_weights = optimizer.weights["wide"]
    initial_snapshot = initial_weights.copy()
    for step, gradient in enumerate(gradients, 1):
        optimizer.step({"wide": gradient})
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        expected -= (
            0.01
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-7)
        )
    assert np.allclose(optimizer_weights, expected, rtol=0, atol=1e-12)
    assert np.array_equal(initial_weights, initial_snapshot)


def test_first_layer_skips_input_gradient():
    gradients = {}
    _, backward = layers.linear(
        np.array([[2.0, 3.0]]),
        {"first": np.ones((3, 1))},
        gradients,
        "first",
        is_first=True,
    )
    assert backward(np.array([[5.0]])) is None
    assert gradients["first"].tolist() == [[10], [15], [5]]
