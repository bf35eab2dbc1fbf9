"""Word and bigram counts of letter bodies. All counts are pre-aggregated before the shuffle."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    make_valid_utf8,
    transform,
)

from textlens.functions.pieces import CachedPieceTokenizer
from textlens.functions.terms import TERM_STATS_SCHEMA, Ngrams
from textlens.functions.tokens import split_tokens, tokenize, explode_token_windows
from textlens.operators.ranking import top_n_per_group
from textlens.operators.summation import blocks

# Maps each hit count feature to the (kind, side) of the term list it matches against.
HIT_COUNTS = {
    "most_freq_words_count": ("word", "top"),
    "less_freq_words_count": ("word", "bottom"),
    "most_freq_bgs_count": ("bigram", "top"),
    "less_freq_bgs_count": ("bigram", "bottom"),
}
BIGRAM_WORD_EXPRS = [
    "substring_index(term, ' ', 1) AS w1",
    "substring_index(term, ' ', -1) AS w2",
]
BIGRAM_EXPANSION_FACTOR = 3


def _with_tokens(texts: DataFrame) -> DataFrame:
    return texts.withColumn("tokens", tokenize(col("body")))


def explode_token_pairs(texts: DataFrame) -> DataFrame:
    """Return one row per token `w1` with the next token `w2` (null at the end of the text), both lowercased."""
    pairs = _with_tokens(texts).select(
        explode_token_windows(col("tokens"), 2).alias("w1", "w2")
    )
    return pairs.withColumns({"w1": lower("w1"), "w2": lower("w2")})


def count_words(texts: DataFrame) -> DataFrame:
    tokens = texts.select(explode(tokenize(col("body"))).alias("token"))
    return tokens.groupBy(lower("token").alias("word")).agg(
        count("*").alias("occurrences")
    )


def count_pairs(texts: DataFrame) -> DataFrame:
    """Count (token, next token) pairs. The result is the input to both `bigrams_of` and `words_of`."""
    tokenizer = CachedPieceTokenizer(split_tokens)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, growth=BIGRAM_EXPANSION_FACTOR):
            ngrams = Ngrams(tokenizer(block["body"]))
            words = pa.concat_arrays([ngrams.alphabet, pa.nulls(1, pa.string())])
            next_codes = np.where(
                np.diff(ngrams.rows, append=-1) == 0,
                np.roll(ngrams.codes, -1),
                len(ngrams.alphabet),
            )
            pairs, counts = np.unique(
                ngrams.codes.astype(np.int64) * len(words) + next_codes,
                return_counts=True,
            )
            yield pa.record_batch(
                [*map(words.take, np.divmod(pairs, len(words))), counts],
                ["w1", "w2", "part"],
            )

    bodies = texts.select(make_valid_utf8("body").alias("body"))
    partials = bodies.mapInArrow(count_partition, "w1 string, w2 string, part bigint")
    return partials.groupBy(lower("w1").alias("w1"), lower("w2").alias("w2")).agg(
        F.sum("part").alias("occurrences")
    )


def bigrams_of(pairs: DataFrame) -> DataFrame:
    return pairs.where("w2 IS NOT NULL")


def words_of(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(col("w1").alias("word")).agg(
        F.sum("occurrences").alias("occurrences")
    )


def count_bigrams(texts: DataFrame) -> DataFrame:
    return bigrams_of(count_pairs(texts))


def _count_term_and_doc_frequencies(
    texts: DataFrame, terms: Column, *group_cols: str
) -> DataFrame:
    """Compute the term frequency (`occurrences`) and document frequency (`letters`) per group and `term`.

    Each text's distinct terms are appended to its term array, which avoids a shuffle of (letter, term) pairs.
    """
    arrays = texts.select(*group_cols, terms.alias("terms")).selectExpr(
        "*", "size(terms) AS length"
    )
    exploded = arrays.selectExpr(
        *group_cols,
        "length",
        "posexplode(concat(terms, array_distinct(terms))) AS (at, term)",
    )
    counts = expr("count_if(at < length) AS occurrences"), expr(
        "count_if(at >= length) AS letters"
    )
    return exploded.groupBy(*group_cols, "term").agg(*counts)


def count_words_with_doc_frequency(texts: DataFrame) -> DataFrame:
    """Count words as in `count_words`, adding each word's document frequency as `letters`."""
    lowercase_tokens = transform(tokenize(col("body")), lambda token: lower(token))
    return _count_term_and_doc_frequencies(texts, lowercase_tokens).withColumnRenamed(
        "term", "word"
    )


def count_bigrams_by_category(letters: DataFrame) -> DataFrame:
    """Compute the term and document frequency of each bigram in the lowercased bodies, per category."""
    tokenizer = CachedPieceTokenizer(split_tokens)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, growth=BIGRAM_EXPANSION_FACTOR):
            tokens = tokenizer(block["body"])
            for category in block["category"].unique():
                for stats in Ngrams(
                    tokens.filter(pc.equal(block["category"], category))
                ).tallies([2]):
                    yield stats.append_column(
                        "category", pa.repeat(category, stats.num_rows)
                    )

    bodies = letters.where("category IS NOT NULL").select(
        "category", lower("body").alias("body")
    )
    partials = bodies.mapInArrow(
        count_partition,
        f"{TERM_STATS_SCHEMA}, category {dict(bodies.dtypes)['category']}",
    )
    counts = partials.groupBy("category", "term").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "letters"))
    )
    return counts.selectExpr("category", *BIGRAM_WORD_EXPRS, "occurrences", "letters")


def update_word_counts(
    counts: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return each word's `old_count` and its `new_count` after applying the `added` and `removed` texts."""
    counts_and_deltas = (
        counts.selectExpr("word", "occurrences AS old", "occurrences AS new")
        .union(count_words(added).selectExpr("word", "0", "occurrences"))
        .union(count_words(removed).selectExpr("word", "0", "-occurrences"))
    )
    return counts_and_deltas.groupBy("word").agg(
        F.sum("old").alias("old_count"), F.sum("new").alias("new_count")
    )


def select_top_and_bottom_terms(
    words: DataFrame, bigrams: DataFrame, num_words: int, num_bigrams: int
) -> DataFrame:
    """Select the top and bottom words and bigrams by descending count, then code point; `place` is 1 at either end."""
    tables = {
        "word": (
            words.selectExpr("word AS w1", "string(NULL) AS w2", "occurrences"),
            num_words,
        ),
        "bigram": (bigrams, num_bigrams),
    }
    sort_orders = {
        "top": [desc("occurrences"), "w1", "w2"],
        "bottom": ["occurrences", desc("w1"), desc("w2")],
    }
    rankings = []
    for side, order in sort_orders.items():
        selected = [
            df.orderBy(order).limit(limit).withColumn("kind", lit(kind))
            for kind, (df, limit) in tables.items()
        ]
        ranked = top_n_per_group(
            reduce(DataFrame.union, selected),
            ["kind"],
            order,
            max(num_words, num_bigrams),
        )
        rankings.append(
            ranked.select(
                "kind", lit(side).alias("side"), "place", "w1", "w2", "occurrences"
            )
        )
    return reduce(DataFrame.union, rankings)


def add_hit_counts(texts: DataFrame, extreme_terms: DataFrame) -> DataFrame:
    """Add the number of terms each body contains from each `select_top_and_bottom_terms` list.

    Matching is case-sensitive: body tokens keep their case, while the term lists are lowercase.
    """
    term_rows = extreme_terms.selectExpr(
        "kind", "side", "concat_ws(' ', w1, w2) AS term"
    ).collect()
    term_lists = [
        [row.term.split(" ") for row in term_rows if (row.kind, row.side) == key]
        for key in HIT_COUNTS.values()
    ]
    tokenizer = CachedPieceTokenizer(split_tokens)

    def count_hits(bodies: pa.Array) -> pa.Array:
        ngrams = Ngrams(tokenizer(bodies))
        zeros = np.zeros(len(bodies), np.int32)
        hits = [sum(map(ngrams.holders, terms), zeros) for terms in term_lists]
        return pa.StructArray.from_arrays(hits, list(HIT_COUNTS), mask=bodies.is_null())

    count_hits_udf = arrow_udf(
        count_hits, ", ".join(f"{name} int" for name in HIT_COUNTS)
    )
    with_hits = texts.withColumn("_hits", count_hits_udf(make_valid_utf8("body")))
    return with_hits.withColumns(
        {name: col("_hits")[name] for name in HIT_COUNTS}
    ).drop("_hits")
