"""Tests for summing values by key within a task."""

import numpy as np

from textlens.operators.summation import merge_keyed_sums


def compute_sums_by_key(*partial_sums: dict) -> list[tuple]:
    keys, sums = merge_keyed_sums(
        [
            (np.array([*part], np.int64), np.array([*part.values()], float))
            for part in partial_sums
        ]
    )
    return list(zip(keys.tolist(), sums.tolist()))


def test_sparse_keys_are_aggregated_without_argsort(monkeypatch):
    monkeypatch.delattr(np, "argsort")
    assert compute_sums_by_key({10**12: 1, -7: 2, 50: 3}, {50: -3, 10**12: 4}) == [
        (-7, 2),
        (10**12, 5),
    ]


def test_supports_keys_up_to_int64_max():
    assert compute_sums_by_key(
        {2**63 - 1: 1, 2**62: 2, 0: 3}, {2**63 - 1: 4}
    ) == [(0, 3), (2**62, 2), (2**63 - 1, 5)]
    assert compute_sums_by_key({}) == []
