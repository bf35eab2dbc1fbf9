"""Compare operators that replace global sorts, skewed joins and large collects with brute-force results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, reverse, spark_partition_id, when

from tests.helpers import get_query_plan, collect_sorted_rows
from textlens.operators import joins
from textlens.operators.bounded import collect_at_most
from textlens.operators.labels import (
    in_validation,
    generate_permutations,
    assign_stratified_folds,
)
from textlens.operators.ranking import (
    collect_first,
    top_n_per_group,
    add_row_index,
    add_row_index_per_group,
)
from textlens.operators.summation import NUMBERS_PER_CHUNK, sum_over_partitions


@pytest.fixture
def letters(spark):
    """Return a skewed DataFrame in which half of the letters share one category."""
    category_expr = "if(id % 2 = 0, 'hot', string(id % 5)) AS category"
    columns = ["'train' AS split", "id * 7919 % 1000 - 500 AS pk_id", category_expr]
    return spark.range(1000).selectExpr(columns)


def test_row_index_is_contiguous_across_partitions(letters, many_partitions):
    indexed_df = add_row_index(letters, [desc("pk_id")], "number")
    assert indexed_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(indexed_df, "number", "pk_id") == list(
        enumerate(range(499, -501, -1))
    )


def test_row_index_restarts_for_groups_spanning_partitions(letters, many_partitions):
    indexed_rows = collect_sorted_rows(
        add_row_index_per_group(letters, "category", ["pk_id"], "number"),
        "category",
        "pk_id",
        "number",
    )
    for category in {row[0] for row in indexed_rows}:
        indices = [
            index for row_category, _, index in indexed_rows if row_category == category
        ]
        assert indices == list(range(len(indices)))


def test_row_index_handles_empty_input(letters):
    assert (
        add_row_index(letters.where("pk_id > 1000"), ["pk_id"], "number").count() == 0
    )


def test_top_n_limits_rows_before_shuffle(letters):
    top_df = top_n_per_group(letters, ["category"], ["pk_id"], 2)
    assert "Partial" in get_query_plan(top_df)
    assert collect_sorted_rows(top_df.where("category = 'hot'"), "place", "pk_id") == [
        (1, -500),
        (2, -498),
    ]
    assert sorted(
        row["pk_id"] for row in collect_first(letters, [desc("pk_id")], 3)
    ) == [497, 498, 499]


def test_folds_are_stratified_by_category(letters, many_partitions):
    fold_sizes_df = (
        letters.join(assign_stratified_folds(letters, 3), ["split", "pk_id"])
        .groupBy("category", "fold")
        .count()
    )
    assert max(
        collect_sorted_rows(
            fold_sizes_df.groupBy("category").agg(
                expr("max(count) - min(count) AS gap")
            ),
            "gap",
        )
    ) == (1,)


def test_validation_split_is_last_20_percent(letters, many_partitions):
    assert collect_sorted_rows(letters.where(in_validation(letters)), "pk_id") == [
        (pk_id,) for pk_id in range(300, 500)
    ]


def test_permutations_are_valid_and_independent_of_partitioning(
    letters, many_partitions
):
    rows = collect_sorted_rows(
        generate_permutations(letters, 1000, range(3)), "pk_id", "positions"
    )
    permutations = list(zip(*(positions for _, positions in rows)))
    assert [sorted(permutation) for permutation in permutations] == [
        list(range(1000))
    ] * 3
    assert len(set(permutations)) == 3
    assert (
        collect_sorted_rows(
            generate_permutations(letters.repartition(3), 1000, range(3)),
            "pk_id",
            "positions",
        )
        == rows
    )


@pytest.mark.parametrize("limit", [10**9, 2000, 1])
def test_lookup_table_matches_left_join_at_any_broadcast_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    word_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 'the' WHEN 2 THEN 'the' ELSE string(id % 700) END AS word"
    df = spark.range(3000).selectExpr("id", word_expr)
    lookup_df = (
        df.where("word != '5'")
        .groupBy("word")
        .count()
        .withColumn("entry", reverse("word"))
    )
    lookup = joins.LookupTable(lookup_df, "word", uses="count")
    columns = ["id", "word", "entry"]
    assert collect_sorted_rows(lookup.attach(df), *columns) == collect_sorted_rows(
        df.join(lookup_df, "word", "left"), *columns
    )
    if limit < 10**9:
        assert collect_sorted_rows(lookup.hot, "word") == (
            [("the",)] if limit > 1 else []
        )


def test_only_small_tables_get_broadcast_hint(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert "broadcast" in get_query_plan(
        joins.broadcast_if_small(spark.range(10)), "extended"
    )
    assert "broadcast" not in get_query_plan(
        joins.broadcast_if_small(spark.range(100)), "extended"
    )


def test_collect_at_most_returns_all_rows_or_raises(spark):
    assert len(collect_at_most(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="more than 4 things"):
        collect_at_most(spark.range(5), 4, "things")


def test_sum_over_partitions_handles_multi_chunk_arrays(spark):
    size = 2 * NUMBERS_PER_CHUNK + 3

    def compute_partial_sum(batches):
        return np.arange(size) * sum(batch.num_rows for batch in batches)

    assert np.array_equal(
        sum_over_partitions(spark.range(0, 5, 1, 8), compute_partial_sum, size),
        np.arange(size) * 5,
    )


def test_skew_aware_join_distributes_hot_key_and_preserves_rows(spark, many_partitions):
    df = spark.range(30_000).select(
        "id", when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = (
        df.where("key < 20000")
        .groupBy("key")
        .count()
        .withColumn("value", -col("key"))
        .hint("merge")
    )
    joined = joins.skew_aware_join(df, lookup_df, "key", "count", "left")
    joined = collect_sorted_rows(
        joined.select("id", "key", "value", spark_partition_id())
    )
    assert [row[0] for row in joined] == list(range(30_000))
    assert all(value == (-key if key < 20_000 else None) for _, key, value, _ in joined)
    assert max(Counter(row[3] for row in joined).values()) < 8_000


def test_lookup_table_distributes_unmatched_hot_key(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)
    lookup_df = spark.range(5000).selectExpr(
        "string(id) AS word", "1 AS uses", "id AS entry"
    )
    df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, 'unknown', string(id)) AS word"
    )
    joined_rows = (
        joins.LookupTable(lookup_df, "word", "uses")
        .attach(df)
        .select("entry", spark_partition_id())
        .collect()
    )
    assert (
        len(joined_rows) == 30_000
        and sum(entry is not None for entry, _ in joined_rows) == 2500
    )
    assert max(Counter(partition for _, partition in joined_rows).values()) < 8_000


@pytest.mark.parametrize(("limit", "bitmap_bytes"), [(10**9, 0), (1, 2**20), (1, 8)])
def test_key_set_filters_exactly_at_any_broadcast_threshold(
    spark, monkeypatch, limit, bitmap_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "BITMAP_BYTES", bitmap_bytes)
    df = spark.range(20_000).selectExpr("-id AS value", "id")
    key_set = joins.KeySet(spark.range(0, 30_000, 10))
    assert collect_sorted_rows(key_set.holders(df)) == sorted(
        (-n, n) for n in range(0, 20_000, 10)
    )
    assert collect_sorted_rows(key_set.others(df)) == sorted(
        (-n, n) for n in range(20_000) if n % 10
    )
