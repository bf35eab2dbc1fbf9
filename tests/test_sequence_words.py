"""Tests for encoding text as word ID sequences. The texts are synthetic and deliberately malformed."""

import random
import string

import pyarrow as pa
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from tests.helpers import get_query_plan, collect_sorted_rows
from textlens.operators import sequences


def test_encode_splits_on_punctuation_without_spark_regex_extraction(spark):
    alphabet = string.punctuation + "ab7é😀' \n\t\0" * 4
    bodies = [
        None,
        *(
            "".join(random.Random(seed).choices(alphabet, k=seed % 20))
            for seed in range(500)
        ),
    ]
    texts_df = spark.createDataFrame(
        pa.table({"pk_id": range(len(bodies)), "text_normalized": bodies})
    )
    index_df = sequences.index_words(texts_df)
    encoded_df = sequences.encode(texts_df, index_df)
    assert "regexp_extract_all" not in get_query_plan(encoded_df, "extended")
    expected_words = regexp_extract_all(
        coalesce("text_normalized", lit("")), lit(r"['[^ \p{Punct}]]+"), 0
    )
    assert collect_sorted_rows(
        sequences.decode(encoded_df, index_df), "pk_id", "words"
    ) == collect_sorted_rows(texts_df.select("pk_id", expected_words))
