"""Tests for term statistics within a single batch. All texts are synthetic."""

import numpy as np
import pyarrow as pa

from textlens.functions.terms import Ngrams


def test_small_batch_uses_32_bit_sort_keys(monkeypatch):
    item_sizes, original_unique = [], np.unique
    monkeypatch.setattr(
        np,
        "unique",
        lambda keys, **kwargs: item_sizes.append(keys.itemsize)
        or original_unique(keys, **kwargs),
    )
    (term_stats,) = Ngrams(pa.array(["abab", None, "ab"])).tallies([2])
    assert sorted(tuple(row.values()) for row in term_stats.to_pylist()) == [
        ("ab", 3, 2, 5),
        ("ba", 1, 1, 1),
    ]
    assert item_sizes == [4]


def test_large_batch_has_no_key_collisions():
    (term_stats,) = Ngrams(
        pa.array([["all", f"own{i}"] for i in range(2**16)])
    ).tallies([1])
    assert term_stats.slice(0, 1).to_pylist() == [
        {"term": "all", **dict.fromkeys(term_stats.schema.names[1:], 2**16)}
    ]
