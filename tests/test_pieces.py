"""Tests for normalizing text by its distinct whitespace-delimited pieces. All texts are synthetic."""

import random
import sys

import pyarrow as pa
from pyspark.sql.functions import col

from tests.helpers import get_query_plan, collect_sorted_rows
from textlens.functions.pieces import CachedPieceTokenizer
from textlens.functions.tokens import split_tokens, tokenize
from textlens.operators.normalization import NORMALIZED, normalizer


def test_each_distinct_piece_is_tokenized_once():
    tokenized_pieces = []
    tokenizer = CachedPieceTokenizer(
        lambda piece: tokenized_pieces.append(piece) or split_tokens(piece)
    )
    assert tokenizer(pa.array(["a b, a", None, "", " b,\n"])).to_pylist() == [
        [*"ab,a"],
        None,
        [],
        [*"b,"],
    ]
    assert tokenizer(pa.array(["b,", "a a"]).slice(1)).to_pylist() == [["a", "a"]]
    assert sorted(filter(None, tokenized_pieces)) == ["a", "b,"]


def test_piece_tokenizer_matches_full_text_tokenizer(spark):
    whitespace = [char for char in map(chr, range(sys.maxunicode)) if char.isspace()]
    fragments = [
        *"aZ7_é٣😀.,:'\"([<-;“ \u200b\u180e\0",
        "n't",
        "'S",
        "'ſ",
        "'ll",
        "...",
        "--",
    ] * 4 + whitespace
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 20))
        for seed in range(5000)
    ]
    reference = (
        spark.createDataFrame(pa.table({"text": texts}))
        .select("text", tokenize(col("text")))
        .toArrow()
    )
    assert (
        CachedPieceTokenizer(split_tokens)(reference[0].combine_chunks()).to_pylist()
        == reference[1].to_pylist()
    )


def test_normalizer_does_not_materialize_token_arrays(spark):
    texts_df = spark.createDataFrame([("The café's meetings.",)], "body string")
    normalized_df = normalizer(["the"]).transform(texts_df)
    assert (
        "regexp_extract_all" not in get_query_plan(normalized_df)
        and get_query_plan(normalized_df).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(normalized_df, NORMALIZED) == [("caf 's meet",)]
