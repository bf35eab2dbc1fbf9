"""Approximate word and bigram statistics, computed in a single pass with memory independent of corpus size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    spark_partition_id,
)

from textlens.functions.tokens import tokenize
from textlens.operators.frequencies import (
    BIGRAM_WORD_EXPRS,
    bigrams_of,
    explode_token_pairs,
)

# With 2^14 registers, distinct counts have a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# Frequent-item sketches are first merged in this many groups, so that no task receives one from every partition.
MERGE_GROUPS = 512


def estimate_vocabulary_sizes(texts: DataFrame, group_col: str) -> DataFrame:
    """Return exact file and token counts and HyperLogLog estimates of distinct words and bigrams for each group."""
    tokens = texts.select(group_col, tokenize(col("body")).alias("w1")).selectExpr(
        "*", "slice(w1, 2, size(w1)) AS w2"
    )
    hashed_df = tokens.selectExpr(
        group_col, "posexplode_outer(arrays_zip(w1, w2)) AS (position, pair)"
    ).selectExpr(
        group_col,
        "coalesce(position, 0) = 0 AS opens_file",
        "if(pair.w1 IS NULL, NULL, xxhash64(lower(pair.w1))) AS word",
        "if(pair.w2 IS NULL, NULL, xxhash64(lower(pair.w1), lower(pair.w2))) AS bigram",
    )
    return hashed_df.groupBy(group_col).agg(
        count_if("opens_file").alias("files"),
        count("word").alias("tokens"),
        hll_sketch_estimate(hll_sketch_agg("word", HLL_PRECISION_BITS)).alias(
            "distinct_words"
        ),
        hll_sketch_estimate(hll_sketch_agg("bigram", HLL_PRECISION_BITS)).alias(
            "distinct_bigrams"
        ),
    )


def estimate_frequent_bigrams(texts: DataFrame, inverse_support: int) -> DataFrame:
    """Return the bigrams that make up at least 1/`inverse_support` of the `total`, with an `estimate` of each count.

    The Misra-Gries sketch never underestimates, and with ten counters per requested item it overestimates by less than
    half the threshold.
    """
    num_counters = 10 * inverse_support
    bigrams = bigrams_of(explode_token_pairs(texts)).selectExpr(
        "w1 || ' ' || w2 AS bigram"
    )
    sketches = bigrams.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(bigram, {num_counters}) AS sketch"),
        expr("count(*) AS total"),
    )
    # Without a grouping key, empty partitions would emit empty sketches, which Spark can't merge.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(total) AS total"),
    )
    candidates = merged.selectExpr(
        "total",
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (term, estimate)",
    )
    return candidates.where(f"estimate * {inverse_support} >= total").selectExpr(
        *BIGRAM_WORD_EXPRS, "estimate", "total"
    )
