"""Text normalization as Spark ML stages, which can be used alone, combined, and saved as part of a model."""

import string
from collections.abc import Callable
from functools import cached_property, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, arrow_udf, col, count, explode, lower

from textlens.functions.pieces import rewrite_pieces
from textlens.functions.stemming import STEM_CACHE_SIZE, joined_stems, porter_stem
from textlens.functions.tokens import split_tokens, tokenize
from textlens.operators.stage import SavableStage

NORMALIZED = "text_normalized"
IN_PLACE_PARAMS = {"inputCol": NORMALIZED, "outputCol": NORMALIZED}
MAX_CACHED_TOKEN_LENGTH = 40


class TextStage(SavableStage, HasInputCol, HasOutputCol):
    """Base class for stages that transform a text column. Input and output may be the same column."""

    def rewrite(self, text: Column) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), self.rewrite(col(self.getInputCol()))
        )


class LowerCase(TextStage):
    """Convert text to lowercase using Unicode rules."""

    def rewrite(self, text: Column) -> Column:
        return lower(text)


class RemoveStopWords(TextStage):
    """Tokenize, drop stop words and standalone ASCII punctuation marks, and join the remaining tokens with spaces."""

    stopWords = Param(
        Params._dummy(),
        "stopWords",
        "tokens to drop, compared exactly",
        TypeConverters.toListString,
    )

    def _kept_tokens(self) -> Callable[[str], list[str]]:
        stop_tokens = {*self.getOrDefault(self.stopWords), *string.punctuation}
        return lambda piece: [
            token for token in split_tokens(piece) if token not in stop_tokens
        ]

    def rewrite(self, text: Column) -> Column:
        return rewrite_pieces(text, self._kept_tokens())


class KeepAscii(TextStage):
    """Remove all non-ASCII characters."""

    def rewrite(self, text: Column) -> Column:
        # Use an Arrow UDF like the adjacent stages, so they all share one round trip to the Python worker.
        def strip_non_ascii(texts: pa.Array) -> pa.Array:
            return pc.replace_substring_regex(
                texts.cast(pa.binary()), r"[\x80-\xff]+", ""
            ).cast(pa.string())

        return arrow_udf(strip_non_ascii, "string")(text)


class Stem(TextStage):
    """Tokenize and replace each token with its Porter stem."""

    def rewrite(self, text: Column) -> Column:
        return rewrite_pieces(
            text, lambda piece: [porter_stem(token) for token in split_tokens(piece)]
        )


def _ascii_stems(token: str) -> tuple[str, ...]:
    return tuple(
        map(porter_stem, split_tokens(token.encode("ascii", "ignore").decode()))
    )


class _AsciiStemCache:
    """Stems the ASCII part of each token in a piece of text, using a task-local LRU cache for short tokens."""

    def __init__(self, tokenizer: Callable[[str], list[str]]):
        self.tokens_of = tokenizer

    @cached_property
    def _remembered(self) -> Callable[[str], tuple[str, ...]]:
        return lru_cache(STEM_CACHE_SIZE)(_ascii_stems)

    def __call__(self, piece: str) -> list[str]:
        stemmer = (
            self._remembered if len(piece) <= MAX_CACHED_TOKEN_LENGTH else _ascii_stems
        )
        return [stem for token in self.tokens_of(piece) for stem in stemmer(token)]


class StemContentWords(RemoveStopWords):
    """Apply RemoveStopWords, KeepAscii and Stem in one pass, splitting and rejoining the text only once."""

    def rewrite(self, text: Column) -> Column:
        return rewrite_pieces(text, _AsciiStemCache(self._kept_tokens()))


def normalizer(stop_words: list[str], input_col: str = "body") -> PipelineModel:
    """Build a pipeline that applies all four normalization steps to `input_col` and writes `text_normalized`."""
    lowercase = LowerCase(inputCol=input_col, outputCol=NORMALIZED)
    return PipelineModel(
        [lowercase, StemContentWords(stopWords=stop_words, **IN_PLACE_PARAMS)]
    )


def build_stem_table(letters: DataFrame, stop_words: list[str]) -> DataFrame:
    """Return each token stemmed during normalization, with its stem, its count and the number of forms of that stem."""
    lowercase = LowerCase(inputCol="body", outputCol=NORMALIZED)
    stages = [
        lowercase,
        RemoveStopWords(stopWords=stop_words, **IN_PLACE_PARAMS),
        KeepAscii(**IN_PLACE_PARAMS),
    ]
    unstemmed = PipelineModel(stages).transform(letters)
    tokens = unstemmed.select(explode(tokenize(col(NORMALIZED))).alias("token"))
    counts = tokens.groupBy("token").agg(count("*").alias("occurrences"))
    stems = counts.select(
        "token", joined_stems(array("token")).alias("stem"), "occurrences"
    )
    return stems.withColumn("forms", count("*").over(Window.partitionBy("stem")))
