"""Tests for character n-gram vectors. All texts are synthetic."""

import pyarrow as pa
import pytest

from textlens.functions import sparse

TERMS = ["a😀", "ab", "aba", "b\0"]
TEXTS = ["ababa", None, "", "a", "b\0xa😀\U0010ffff"]
VECTORS = [([1, 2], [2, 2]), ([], []), ([], []), ([], []), ([0, 3], [1, 1])]


@pytest.mark.parametrize("hashed", [False, True])
def test_small_alphabet_direct_lookup_matches_hash_lookup(monkeypatch, hashed):
    if hashed:
        monkeypatch.setattr(sparse, "DIRECT_KEYS", 0)
    else:
        monkeypatch.delattr(sparse.pc, "index_in")
    vectors = sparse._make_term_vectorizer(pa.array(TERMS), sparse._raw_count_weights)(
        pa.array(TEXTS)
    )
    assert [tuple(vector.values()) for vector in vectors.to_pylist()] == VECTORS


def test_indices_beyond_32_bits_do_not_collide():
    vectors = sparse.build_count_vectors(
        pa.array([[0, 1, 1], [1]]), pa.array([5, 2**32 + 5])
    )
    assert [tuple(vector.values()) for vector in vectors.to_pylist()] == [
        ([5, 2**32 + 5], [1, 2]),
        ([2**32 + 5], [1]),
    ]
