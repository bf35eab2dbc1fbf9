from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from textlens.llm.sharding import (
    assign_shards,
    jump_hash,
    assign_shard_slots,
    write_shards,
)


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 24, 100_000])
def test_jump_hash_matches_reference_implementation(shards):
    keys = [*range(-300, 300), 2**63 - 1, -(2**63)]
    assert jump_hash(np.array(keys), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    urls = spark.range(50_000).selectExpr("'page-' || id AS url")
    assignments = assign_shards(assign_shards(urls, 24, "url"), 25, "url", "grown")
    assignments = assignments.groupBy("shard", "grown").count().collect()
    assert all(row.grown in (row.shard, 24) for row in assignments)
    shard_sizes = Counter()
    for row in assignments:
        shard_sizes[row.grown] += row["count"]
    assert len(shard_sizes) == 25 and all(
        1_800 < size < 2_200 for size in shard_sizes.values()
    )


def test_slots_are_contiguous_and_ordered_by_key(spark, many_partitions):
    rows = [(doc_id, "text") for doc_id in range(500)] + [
        (key, text) for key in (None, 7) for text in EDGE_CASE_TEXTS * 2
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (8, "long " * 500_000)]), "shard", "slot"
    )
    keys_by_shard = defaultdict(list)
    for shard, slot, key, passthrough in collect_sorted_rows(
        assign_shard_slots(docs, 5, ties=("text",)), "shard", "slot", "doc_id", "row"
    ):
        assert (shard, slot, passthrough) == (
            reference_jump_hash(key or 0, 5),
            len(keys_by_shard[shard]),
            "other",
        )
        keys_by_shard[shard].append(-1 if key is None else key)
    assert sum(map(len, keys_by_shard.values())) == len(rows) + 1 and all(
        keys == sorted(keys) for keys in keys_by_shard.values()
    )


def test_writes_shards_as_partition_directories(spark, tmp_path):
    write_shards(
        documents(spark, [(doc_id, "text") for doc_id in range(40)]),
        str(tmp_path / "shards"),
        3,
    )
    actual = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards" / "shard=2")), "doc_id"
    )
    assert actual == [
        (doc_id,) for doc_id in range(40) if reference_jump_hash(doc_id, 3) == 2
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shard_slots(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(documents(spark, []), 0)
