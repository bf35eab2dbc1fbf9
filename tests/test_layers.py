"""Tests for the recurrent layer. All word vectors are synthetic."""

import numpy as np
import pytest

from textlens.models import layers


@pytest.mark.parametrize("cell", layers.CELLS)
def test_flushing_vanishing_gradients_avoids_underflow_and_preserves_result(
    cell, monkeypatch
):
    rng = np.random.default_rng(0)
    sequences = [
        rng.normal(size=(length, 5)).astype(np.float32) for length in (900, 301, 7, 0)
    ]
    weights = {
        "cell": rng.normal(0, 0.3, (10, 4 * layers.CELLS[cell][1])).astype(np.float32)
    }

    def compute_gradient() -> np.ndarray:
        state, backward = layers.run_recurrent_layer(
            sequences, weights, gradients := {}, "cell", cell
        )
        backward(np.ones_like(state))
        return gradients["cell"]

    with np.errstate(under="raise"):
        flushed = compute_gradient()
    monkeypatch.setattr(layers, "FADED_MARGIN", 0)
    assert np.array_equal(flushed, compute_gradient())
