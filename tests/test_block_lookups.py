"""Tests for the hashing, factorization and batching steps of block-wise vocabulary lookups. All keys are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from textlens.functions import sparse, terms
from textlens.operators import summation


def test_keys_are_hashed_eight_bytes_at_a_time(monkeypatch):
    sizes, original_scrambled = [], sparse._scrambled
    monkeypatch.setattr(
        sparse,
        "_scrambled",
        lambda numbers: sizes.append(len(numbers)) or original_scrambled(numbers),
    )
    keys = [
        "",
        "é",
        "12345678abcdefgh",
        "abcdefgh12345678",
        *("x" * length for length in range(1, 40)),
    ]
    hashes = sparse.key_hashes(pa.array(["before", *keys]).slice(1)).tolist()
    assert hashes == [
        sparse.key_hashes(pa.array([key])).item() for key in keys
    ] and len(set(hashes)) == len(keys)
    assert max(sizes) < sum(map(len, keys)) / 6


@pytest.mark.parametrize("start", range(9))
def test_hashes_are_uniform_for_keys_differing_at_any_offset(start):
    hashes = sparse.key_hashes(
        pa.array([f"{'x' * start}{number:04d} same" for number in range(8000)])
    )
    assert np.bincount(hashes.view(np.int64) % 16).tolist() == pytest.approx(
        [500] * 16, rel=0.2
    )


@pytest.mark.parametrize("largest", [3, 10**9, 2**62])
def test_factorize_assigns_codes_in_ascending_order(largest):
    codes, uniques = terms._factorize(np.array([largest, 2, 0, largest, 2]))
    assert (codes.tolist(), uniques.tolist()) == ([2, 1, 0, 2, 1], [0, 2, largest])


def test_only_batches_crossing_a_block_boundary_are_sliced(monkeypatch):
    sliced_batches = []
    original_slices = summation.slices
    monkeypatch.setattr(
        summation,
        "slices",
        lambda batches, size: sliced_batches.extend(batches)
        or original_slices(batches, size),
    )
    batches = [
        pa.record_batch({"key": np.arange(start, start + 1024)})
        for start in range(0, 5120, 1024)
    ]
    first, second = summation.blocks(batches, most_rows=3584)
    assert (first["key"].to_pylist(), second["key"].to_pylist()) == (
        list(range(3584)),
        list(range(3584, 5120)),
    )
    assert sliced_batches == [batches[3]]
