"""Scalar text metrics."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    contains,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    when,
)

# Body of a regex character class: Unicode whitespace and the four ASCII separator control characters.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
# The first alternative is a fast path that matches printable ASCII without a Unicode property lookup.
WORD_PATTERN = f"[!-~]+[^{WHITE_SPACE}]*|[^{WHITE_SPACE}]+"
# Matches a numbered paragraph such as "12. Please" at the start of a line and captures its number.
ENUMERATION_PATTERN = rf"\n([0-9]{{1,2}})\.[{WHITE_SPACE}][a-zA-Z]"


def unify_newlines(text: Column) -> Column:
    """Normalize CRLF and lone CR to LF. Most texts contain no CR, and checking first is cheaper than replacing."""
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return when(contains(text, lit("\r")), normalized).otherwise(text)


def words(text: Column) -> Column:
    """Split the text into whitespace-delimited words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN))


def word_density(num_chars: Column, num_words: Column) -> Column:
    """Return characters per word, adding 1 to the word count to avoid division by zero."""
    return num_chars / (num_words + 1)


def line_break_count(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit("\n")))


def extract_paragraph_numbers(text: Column) -> Column:
    """Extract the number of each numbered paragraph, as written in the text."""
    return regexp_extract_all(text, lit(ENUMERATION_PATTERN), 1)


def enumeration_count(text: Column) -> Column:
    return array_size(extract_paragraph_numbers(text))


def enumeration_repeated(text: Column) -> Column:
    """Return whether any paragraph number is duplicated, e.g. when a reply quotes the original comment."""
    return array_size(
        array_distinct(extract_paragraph_numbers(text))
    ) < enumeration_count(text)


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Return whether the text contains any of the phrases, using a case-insensitive literal match."""
    lowercase_text = lower(text)
    return reduce(
        operator.or_,
        (lowercase_text.contains(phrase.lower()) for phrase in phrases),
        lit(False),
    )
