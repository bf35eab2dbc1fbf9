"""Tests for extracting words from a batch of texts. All texts are synthetic and deliberately malformed."""

import random
import re

import pyarrow as pa
import pytest

from textlens.functions import terms

FUZZ_TEXTS = [
    "".join(random.Random(seed).choices("aaZ7_é😀 -\n\0", k=seed % 9))
    for seed in range(3000)
]


@pytest.mark.parametrize(("least_length", "stop_words"), [(1, ()), (2, ("aa", "Z7"))])
@pytest.mark.parametrize(
    "texts", [[], [None, ""], [" - "], ["ab", "", None, "cd", "e"], FUZZ_TEXTS]
)
def test_extracts_words_without_splitting_a_text_copy(
    monkeypatch, texts, least_length, stop_words
):
    monkeypatch.delattr(terms.pc, "ascii_split_whitespace")
    actual = terms.extract_ascii_words(
        pa.array(["before", *texts, "after"]).slice(1, len(texts)),
        least_length,
        stop_words,
    )
    matches_per_text = [
        re.findall(rf"\w{{{least_length},}}", text or "", re.ASCII) for text in texts
    ]
    assert actual.to_pylist() == [
        [word for word in matches if word not in stop_words]
        for matches in matches_per_text
    ]
