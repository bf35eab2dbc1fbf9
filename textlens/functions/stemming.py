"""Porter stemmer, based on M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980."""

from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Suffix-to-replacement mappings from steps 1a, 2, 3 and 4 of the paper.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)
# Words that end in none of these suffixes match no rule.
ALL_SUFFIXES = (
    "ed",
    "ing",
    "y",
    "e",
    "ll",
    *PLURAL_SUFFIXES,
    *DOUBLE_SUFFIXES,
    *DERIVATIONAL_SUFFIXES,
    *RESIDUAL_SUFFIXES,
)
STEM_CACHE_SIZE = 2**17
CONSONANT_VOWEL_TABLE = bytes(
    ord("v" if byte in b"aeiou" else "c") for byte in range(256)
)


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to "v" and any other character to "c". A "y" after a consonant counts as a vowel."""
    if "y" not in word:
        return word.encode("ascii", "replace").translate(CONSONANT_VOWEL_TABLE).decode()
    letter_types, letter_type = [], "v"
    for letter in word:
        letter_type = (
            "v" if letter in "aeiou" or (letter == "y" and letter_type == "c") else "c"
        )
        letter_types.append(letter_type)
    return "".join(letter_types)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Return whether the word has measure 1 and ends in a closed syllable, as in "hop" and "fil"."""
    pattern = _consonant_vowel_pattern(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the remaining stem has a measure of at least `min_measure`."""
    if not word.endswith(tuple(replacements)):
        return word
    suffix = max(filter(word.endswith, replacements), key=len)
    stem = word[: -len(suffix)]
    return (
        stem + replacements[suffix]
        if min_measure == 0 or _measure(stem) >= min_measure
        else word
    )


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = (
        word[:-2] if word.endswith("ed") else word[:-3] if word.endswith("ing") else ""
    )
    pattern = _consonant_vowel_pattern(stem)
    if "v" not in pattern:
        return word
    if stem.endswith(("at", "bl", "iz")) or _is_short(stem):
        return stem + "e"
    ends_in_double_consonant = stem.endswith(stem[-1] * 2) and pattern[-1] == "c"
    return stem[:-1] if ends_in_double_consonant and stem[-1] not in "lsz" else stem


def porter_stem(word: str) -> str:
    """Return the stem of a lowercase token. Tokens shorter than three characters are returned unchanged."""
    if len(word) < 3 or not word.endswith(ALL_SUFFIXES):
        return word
    word = _strip_participle(_replace_suffix(word, PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(
        _replace_suffix(word, DOUBLE_SUFFIXES, 1), DERIVATIONAL_SUFFIXES, 1
    )
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, RESIDUAL_SUFFIXES, 2)
    if word.endswith("e") and _measure(word[:-1]) and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _join_stems(token_lists: pa.Array, stemmer: Callable[[str], str]) -> pa.Array:
    tokens = token_lists.values.dictionary_encode()
    stems = pa.array(map(stemmer, tokens.dictionary.to_pylist()), pa.string()).take(
        tokens.indices
    )
    joined = pc.binary_join(pa.ListArray.from_arrays(token_lists.offsets, stems), " ")
    return pc.if_else(token_lists.is_valid(), joined, None)


def joined_stems(tokens: Column) -> Column:
    """Stem an array of tokens and join the stems with single spaces.

    Each task keeps an LRU cache of stems, which gives the benefit of a lookup table without a shuffle.
    """
    stemmers = []

    def join_stems(token_lists: pa.Array) -> pa.Array:
        if not stemmers:
            stemmers.append(lru_cache(STEM_CACHE_SIZE)(porter_stem))
        return _join_stems(token_lists, *stemmers)

    return arrow_udf(join_stems, "string")(tokens)
