"""Treebank-style tokenizing, as one regular expression for whole columns and for single pieces of text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    concat_ws,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from textlens.functions.text import WHITE_SPACE

# Tokens of their own wherever they stand. A comma or colon before a digit stays inside its number.
SEPARATOR_PATTERN = r"[;@#$%&?!*()\[\]{}<>“”‘’«»]|[,:](?![0-9])|\.\.\.|--"
# What may be split off the end of a word: a contraction, then a closing apostrophe.
CLITIC_PATTERN = r"(?i:n't|'s|'m|'d|'ll|'re|'ve)?(?:(?<!')')?"
WORD_END_PATTERN = rf"(?:[{WHITE_SPACE}]|{SEPARATOR_PATTERN}|\z)"
OPENING_QUOTE_PATTERN = rf'"(?<![^{WHITE_SPACE}(\[{{<]")'

# Only single characters are repeated, so a run of any length is matched in linear time and without recursion.
TOKEN_PATTERN = "|".join(
    [
        rf"\w++(?= |\.?{WORD_END_PATTERN})",  # shortcut for the plain word
        SEPARATOR_PATTERN,
        rf"[^{WHITE_SPACE}.]+?(?={CLITIC_PATTERN}\.?{WORD_END_PATTERN})",  # a final period is split off,
        rf"[^{WHITE_SPACE}]+?(?={CLITIC_PATTERN}{WORD_END_PATTERN})",  # unless there is another, as in "e.g."
    ]
)

# The same patterns in Python's dialect, which has no Unicode properties.
EXPLICIT_WHITE_SPACE = (
    r"\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
PIECE_TOKEN, PIECE_OPENING_QUOTE = (
    re.compile(
        pattern.replace(WHITE_SPACE, EXPLICIT_WHITE_SPACE).replace(r"\z", r"\Z"),
        re.ASCII,
    )
    for pattern in (TOKEN_PATTERN, OPENING_QUOTE_PATTERN)
)
# A word, compound or number with at most one separator on either side, as in "$1,234.50," or "(10-k)".
SIMPLE_PIECE_PATTERN = re.compile(
    r"([$(]?)(\w++(?:(?:[-./]|[,:](?=[0-9]))\w++)*+)([,:;?!%)]?)", re.ASCII
)


def split_tokens(piece: str) -> list[str]:
    """`tokenize` for one string. No token depends on what lies beyond white space, so texts can be split there."""
    if piece.isalnum():
        return [piece]
    if piece.endswith(".") and piece[:-1].isalnum():
        return [piece[:-1], "."]
    if plain := SIMPLE_PIECE_PATTERN.fullmatch(piece):
        return [token for token in plain.groups() if token]
    return PIECE_TOKEN.findall(
        PIECE_OPENING_QUOTE.sub(" `` ", piece).replace('"', " '' ")
        if '"' in piece
        else piece
    )


def tokenize(text: Column) -> Column:
    """Words, contractions and punctuation in text order, keeping their case.

    A straight double quote becomes `` where it opens a quotation and '' where it closes one.
    """
    requoted = replace(
        regexp_replace(text, OPENING_QUOTE_PATTERN, " `` "), lit('"'), lit(" '' ")
    )
    return regexp_extract_all(
        when(text.contains('"'), requoted).otherwise(text),
        lit(rf"({TOKEN_PATTERN})\s*+"),
        1,
    )


def explode_token_windows(tokens: Column, size: int) -> Column:
    """A generator of one row per token: the token and its successors in `size` columns, null past the end."""
    later = (F.slice(tokens, start, array_size(tokens)) for start in range(2, size + 1))
    return inline(arrays_zip(tokens, *later))


def ngrams(tokens: Column, size: int, separator: str = " ") -> Column:
    """All runs of `size` neighbouring tokens, joined by `separator`. Pass a column or a bound value."""
    if size == 1:
        return tokens
    firsts = F.slice(tokens, 1, greatest(array_size(tokens) - (size - 1), lit(0)))
    return transform(
        firsts,
        lambda _, at: concat_ws(separator, *(tokens[at + k] for k in range(size))),
    )
