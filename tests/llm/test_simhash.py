import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from textlens.llm.simhash import (
    SimHashConfig,
    build_near_duplicate_edges,
    drop_near_duplicates,
    cluster_by_simhash,
)


def plain_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: dict) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    ]


def test_clusters_match_brute_force(spark):
    base = generate_text(0, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base.upper(),
        generate_text(1, 70_000),
        *(generate_text(seed, 40) for seed in range(2, 30)),
    ]
    texts += [
        replace_words(base, *range(start, start + start // 40 + 1))
        for start in range(0, 500, 10)
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 30 < len(set(components.values())) < len(texts) - 20
    clustered_df = cluster_by_simhash(
        with_conflicting_columns(
            documents(spark, enumerate(texts)), "fingerprint", "component_id"
        )
    )
    assert collect_sorted_rows(clustered_df) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(bucket_size=16),
        SimHashConfig(key_blocks=1, bucket_size=16),
    ],
)
def test_skewed_buckets_preserve_connected_components(spark, settings):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    variants = {
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(400)
    }
    fingerprints = {value - 2**63: value - 2**63 for value in variants}
    edges_df = build_near_duplicate_edges(
        spark.createDataFrame([(value,) for value in fingerprints], "node bigint"),
        settings,
    )
    assert reference_connected_components(
        fingerprints, collect_sorted_rows(edges_df)
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (5, second),
        (None, first),
        (None, third),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + [(doc_id, first) for doc_id in range(10, 700)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == {
        (5, first),
        (5, second),
        (None, third),
        (8, None),
    }
    assert deduplicated_df.count() == 4
    components = collect_sorted_rows(
        cluster_by_simhash(docs_df), "doc_id", "component_id"
    )
    assert (
        components[:7]
        == [(None, None), (None, 5), (5, 5), (5, 5), (5, 5), (8, 8), (9, 8)]
        and len(components) == 697
    )


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).count() == 0
