"""Compare single-pass normalization with its individual stages on synthetic, deliberately malformed text."""

import random

import pyarrow as pa
from pyspark.ml import PipelineModel

from tests.helpers import get_query_plan
from textlens.operators.normalization import (
    NORMALIZED,
    KeepAscii,
    LowerCase,
    RemoveStopWords,
    Stem,
    normalizer,
)


def test_single_pass_normalizer_matches_four_stage_pipeline(spark):
    fragments = [
        *"aZ7_éİ😀.,:'\"([-;“ \n\x1c\xa0\u200b\0",
        "n't",
        "'S",
        "...",
        "the",
        "Ponies",
        "running",
        " ",
    ]
    bodies = [
        None,
        *(
            "".join(random.Random(seed).choices(fragments, k=seed % 20))
            for seed in range(5000)
        ),
    ]
    texts_df = spark.createDataFrame(pa.table({"body": bodies}))
    column_params = {"inputCol": "steps", "outputCol": "steps"}
    lowercaser = LowerCase(inputCol="body", outputCol="steps")
    remover = RemoveStopWords(stopWords=["the", "a"], **column_params)
    normalized_df = normalizer(["the", "a"]).transform(texts_df)
    assert get_query_plan(normalized_df).count("rewritten(") == 1
    result = (
        PipelineModel(
            [lowercaser, remover, KeepAscii(**column_params), Stem(**column_params)]
        )
        .transform(normalized_df)
        .toArrow()
    )
    assert result[NORMALIZED].to_pylist() == result["steps"].to_pylist()
