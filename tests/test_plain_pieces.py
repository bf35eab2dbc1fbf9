"""Tests for the tokenizer's fast paths. All inputs are synthetic and deliberately malformed."""

from itertools import product

from textlens.functions import tokens


def test_plain_words_and_numbers_bypass_full_regex(monkeypatch):
    monkeypatch.setattr(tokens, "PIECE_TOKEN", None)
    actual = [
        tokens.split_tokens(piece)
        for piece in ("note.", "$1,234.50,", "(10-k)", "8:30")
    ]
    assert actual == [
        ["note", "."],
        ["$", "1,234.50", ","],
        ["(", "10-k", ")"],
        ["8:30"],
    ]


def test_fast_paths_match_full_regex():
    alphabets = {4: "a7_é$(-./,:;?!%)'", 6: "a7-.,$"}
    pieces = {
        "".join(chars)
        for max_len in alphabets
        for size in range(max_len + 1)
        for chars in product(alphabets[max_len], repeat=size)
    }
    assert [
        piece
        for piece in pieces
        if tokens.split_tokens(piece) != tokens.PIECE_TOKEN.findall(piece)
    ] == []
