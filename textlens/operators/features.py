"""Scalar text features. Each feature is a named function that maps the text column to a value column."""

import operator
from collections.abc import Callable, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    explode,
    length,
    lit,
    lower,
    size,
    transform,
    transform_values,
)

from textlens.functions import text as T
from textlens.functions.arrays import evaluate_once, nested_literal
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY
from textlens.sources.store import quoted

TextFunction = Callable[[Column], Column]
Features = Mapping[str, TextFunction]

# SEC letterhead, response markers and comment letter boilerplate.
HEADER_PHRASES = (
    "united states securities and exchange commission",
    "washington, d.c. 20549-4628",
    "division of corporation finance",
)
RESPONSE_PHRASES = ("response :", "responses :")
COMMENT_PHRASES = (
    "we have reviewed your filing and have the following comments.",
    "after reviewing your response to these comments, we may have additional comments.",
)

# Phrases that indicate the ACAK, CL and FL categories. A flag is true only if all of its phrases match.
DEFENSE = "defense in any proceeding initiated by"
PERSON = "or any person under"
ACTION = "from taking any action"
MARKER_PHRASES = {
    "acak_1": [DEFENSE],
    "acak_2": [PERSON],
    "acak_3": [ACTION],
    "acak_1_2": [DEFENSE, PERSON],
    "acak_1_3": [DEFENSE, ACTION],
    "acak_all": [DEFENSE, PERSON, ACTION],
    "cl_2": ["financial statements"],
    "fl_0": ["branch chief"],
    "fl_1": ["chief financial"],
    "fl_2": ["financial officer"],
    "fl_3": ["10-k for"],
    "fl_4": ["form 10-k"],
}


def _contains_all(text: Column, phrases: list[str]) -> Column:
    return reduce(operator.and_, (T.contains_any(text, [phrase]) for phrase in phrases))


RAW_FEATURES: Features = {
    "letter_length": length,
    "word_count": T.word_count,
    "word_density": lambda text: T.word_density(length(text), T.word_count(text)),
    "enumeration_count": T.enumeration_count,
    "enumeration_presence": lambda text: T.enumeration_count(text) > 0,
    "enumeration_repeated": T.enumeration_repeated,
    "sec_header_presence": partial(T.contains_any, phrases=HEADER_PHRASES),
    "response_presence": partial(T.contains_any, phrases=RESPONSE_PHRASES),
    "cl_sentence_presence": partial(T.contains_any, phrases=COMMENT_PHRASES),
}

PHRASE_FLAGS: Features = {
    name: partial(_contains_all, phrases=phrases)
    for name, phrases in MARKER_PHRASES.items()
}

LAYOUT_FEATURES: Features = {
    "line_breaks": T.line_break_count,
    "longest_word": lambda text: coalesce(
        array_max(transform(T.words(text), lambda w: length(w))), lit(0)
    ),
    "distinct_words": lambda text: array_size(array_distinct(T.words(text))),
}


def make_udf_feature(func: Callable[[str], object], data_type: str) -> TextFunction:
    """Wrap a scalar Python function as an Arrow UDF feature. Prefer a native column expression where possible."""

    def feature(texts: pa.Array) -> pa.Array:
        return pa.array(
            [None if text is None else func(text) for text in texts.to_pylist()]
        )

    return arrow_udf(feature, data_type)


def add_features(texts: DataFrame, features: Features = RAW_FEATURES) -> DataFrame:
    """Add one column per feature, computed from `body` in a single projection to share common subexpressions."""
    return texts.select(
        "*", *(func(col("body")).alias(name) for name, func in features.items())
    )


def attach_features(letters: DataFrame, *features: DataFrame) -> DataFrame:
    """Left-join feature DataFrames to `letters` on the letter key. Missing values are null."""
    joined_df = reduce(
        lambda acc, feature_df: acc.join(feature_df, LETTER_GROUP_KEY, "left"),
        features,
        letters,
    )
    return joined_df.select(*KEY, *map(quoted, joined_df.drop(*KEY).columns))


def check_one_value_per_letter(features: DataFrame, letter_count: int) -> None:
    """Raise ValueError unless each of `letter_count` letters has exactly one non-null value of every feature."""
    feature_cols = [name for name in features.columns if name not in KEY]
    counts = features.agg(
        F.count("*"),
        count_distinct(*KEY),
        *(F.count(quoted(name)) for name in feature_cols),
    ).first()
    mismatches = {
        name: count
        for name, count in zip(["rows", "letters", *feature_cols], counts)
        if count != letter_count
    }
    if mismatches:
        raise ValueError(
            f"expected one value for each of {letter_count} letters, found {mismatches}"
        )


def match_phrase_lists(
    texts: DataFrame, phrase_lists: Mapping[str, list[str]]
) -> DataFrame:
    """Return one row per text and phrase list with the number of phrases found in `body`. Phrases must be lowercase."""
    phrase_map = nested_literal(dict(phrase_lists), "map<string, array<string>>")

    def count_matches(body: Column) -> Column:
        return transform_values(
            phrase_map,
            lambda _, phrases: size(F.filter(phrases, lambda p: body.contains(p))),
        )

    matches_df = texts.select(
        *KEY,
        explode(evaluate_once(lower("body"), count_matches)).alias(
            "feature", "matched"
        ),
    )
    return matches_df.withColumn("present", col("matched") > 0)
