"""Tests for the tokenizer cache that a task retains between batches, using synthetic texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from textlens.functions import pieces
from textlens.functions.tokens import split_tokens
from textlens.operators.normalization import _AsciiStemCache


def test_cache_memory_stays_bounded_with_long_tokens():
    tokenizer = pieces.CachedPieceTokenizer(_AsciiStemCache(split_tokens))
    tokenizer.joined(pa.array(["ponies"]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for batch_id in range(60):
            long_tokens = [f"{'x' * 10_000}{batch_id}z{i}" for i in range(100)]
            stemmed = tokenizer.joined(
                pa.array([f"ponies {token}" for token in long_tokens])
            )
            assert stemmed.to_pylist() == [f"poni {token}" for token in long_tokens]
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 30 * 2**20


def test_evicted_pieces_are_retokenized(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 300)
    tokenizer = pieces.CachedPieceTokenizer(
        lambda piece: [piece, "!"] if int(piece) % 3 else []
    )
    for numbers in np.random.default_rng(0).integers(60, size=(30, 15)).tolist():
        expected = [
            token for number in numbers if number % 3 for token in (str(number), "!")
        ]
        assert tokenizer(pa.array([" ".join(map(str, numbers)), None])).to_pylist() == [
            expected,
            None,
        ]
    assert tokenizer.joined(pa.array([None], pa.string())).to_pylist() == [None]
