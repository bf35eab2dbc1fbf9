"""Tests for hashing word n-grams into buckets. All texts are synthetic."""

import pyarrow as pa

from textlens.functions import terms


def test_words_are_hashed_once_for_all_ngram_sizes(monkeypatch):
    hash_calls = []
    original_key_hashes = terms.key_hashes
    expected_bucket = terms.Ngrams(pa.array([["a", "b"]])).buckets(2, 2**19).item()
    monkeypatch.setattr(
        terms,
        "key_hashes",
        lambda words: hash_calls.append(words.to_pylist())
        or original_key_hashes(words),
    )
    ngrams = terms.Ngrams(pa.array([["b", "a", "b"], [], ["a", "b"]]))
    bigrams, trigrams, seven_grams = (
        ngrams.buckets(size, 2**19).tolist() for size in (2, 3, 7)
    )
    assert (
        bigrams[0] != bigrams[1] == bigrams[2] == expected_bucket
        and len(trigrams) == 1
        and seven_grams == []
    )
    assert hash_calls == [["b", "a"]]
