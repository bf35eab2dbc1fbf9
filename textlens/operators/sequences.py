"""Word indexing, and encoding of letters as sequences of word IDs."""

import string
from collections.abc import Callable, Iterator
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    col,
    concat,
    desc,
    greatest,
    lit,
    size,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from textlens.functions.sparse import (
    to_list_array,
    get_parent_indices,
    get_string_buffers,
)
from textlens.operators.joins import KEYS, distinct_keys, map_with_lookup
from textlens.operators.normalization import NORMALIZED
from textlens.operators.ranking import add_row_index
from textlens.operators.summation import blocks

PADDING_ID = 0
# Words are delimited by spaces and by all ASCII punctuation except the apostrophe.
WORD_DELIMITERS = string.punctuation.replace("'", "").encode()
DELIMITERS_TO_SPACES = bytes.maketrans(WORD_DELIMITERS, b" " * len(WORD_DELIMITERS))
# Factor by which a text's memory footprint grows when it is split into words.
SPLIT_EXPANSION_FACTOR = 3


def _split_into_words(texts: pa.Array) -> pa.Array:
    """Split each text into words inside the task, since a string transfers much faster than an array of words."""
    offsets, content = get_string_buffers(texts)
    space_delimited = pa.py_buffer(content.tobytes().translate(DELIMITERS_TO_SPACES))
    tokens = pc.split_pattern(
        pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), space_delimited),
        " ",
    )
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return to_list_array(
        get_parent_indices(tokens)[non_empty],
        tokens.values.filter(non_empty),
        len(texts),
    )


def index_words(texts: DataFrame) -> DataFrame:
    """Assign word IDs starting at 1, ordered by descending frequency and then by code point."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, growth=SPLIT_EXPANSION_FACTOR):
            yield pa.record_batch(
                _split_into_words(block[NORMALIZED]).flatten().value_counts().flatten(),
                ["word", "occurrences"],
            )

    partial_counts = texts.select(NORMALIZED).mapInArrow(
        count_words, "word string, occurrences bigint"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    indexed_df = add_row_index(counts, [desc("occurrences"), "word"], "position")
    return indexed_df.selectExpr("word", "int(position + 1) AS word_id", "occurrences")


def _map_sequences(
    rows: DataFrame,
    source: Column,
    extract_items: Callable,
    word_index: DataFrame,
    key_col: str,
    value_col: str,
) -> DataFrame:
    """Map each letter's items from `key_col` to `value_col` of the index, preserving order and dropping unmatched items."""

    def extract_keys(sources: pa.Array) -> tuple[pa.Array, pa.Array]:
        return distinct_keys(extract_items(sources))

    def build_sequences(
        block: pa.RecordBatch, key_indices: pa.Array, lookup_values: pa.Array
    ) -> list:
        values = lookup_values.take(key_indices.flatten())
        row_indices = get_parent_indices(key_indices)[
            values.is_valid().to_numpy(zero_copy_only=False)
        ]
        return [
            *block.columns,
            to_list_array(row_indices, values.drop_null(), block.num_rows),
        ]

    output_field = StructField(
        f"{value_col}s", ArrayType(word_index.schema[value_col].dataType)
    )
    schema = StructType([*rows.drop(NORMALIZED).schema, output_field])
    keyed_df = rows.withColumn(KEYS, source).drop(NORMALIZED)
    return map_with_lookup(
        keyed_df,
        word_index.select(key_col, value_col),
        build_sequences,
        schema,
        extract_keys,
        SPLIT_EXPANSION_FACTOR,
    )


def encode(texts: DataFrame, word_index: DataFrame) -> DataFrame:
    """Replace each letter's text with `word_ids`, dropping out-of-vocabulary words."""
    return _map_sequences(
        texts, col(NORMALIZED), _split_into_words, word_index, "word", "word_id"
    )


def decode(sequences: DataFrame, word_index: DataFrame) -> DataFrame:
    """Add a `words` column decoded from `word_ids`, skipping padding."""
    return _map_sequences(
        sequences,
        array_remove("word_ids", PADDING_ID),
        lambda ids: ids,
        word_index,
        "word_id",
        "word",
    )


def compute_sequence_length(letters: DataFrame) -> int:
    """Return the target sequence length: the larger of the splits' mean `letter_length`, rounded half to even."""
    split_totals = (
        letters.groupBy(col("split") == "train")
        .agg(F.sum("letter_length"), F.count("*"))
        .collect()
    )
    return round(
        max((Fraction(total, count) for _, total, count in split_totals), default=0)
    )


def truncate_left(ids: Column, length: int) -> Column:
    return F.slice(ids, greatest(size(ids) - length, lit(0)) + 1, length)


def pad(ids: Column, length: int) -> Column:
    """Left-pad or left-truncate a sequence to exactly `length` IDs."""
    return concat(
        array_repeat(lit(PADDING_ID), length - size(ids)), truncate_left(ids, length)
    )
