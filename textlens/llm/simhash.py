"""Near-duplicate detection by SimHash fingerprints and pigeonhole blocks (Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lower,
    lpad,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from textlens.functions.arrays import nested_literal
from textlens.llm.batches import iter_batch_slices, flatten_values, make_text_udf
from textlens.llm.components import (
    EDGES_SCHEMA,
    build_star_edges,
    with_component_representatives,
)
from textlens.operators.joins import broadcast_if_small, skew_aware_join
from textlens.session import checkpoint

SEED = 42
SHINGLE_BATCH_SIZE = 2**16
PAIR_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class SimHashConfig:
    shingle_words: int = 3
    # Maximum Hamming distance at which two fingerprints are near-duplicates.
    max_distance: int = 3
    # Fingerprints are split into max_distance + key_blocks blocks, so near-duplicates match on at least key_blocks. The
    # defaults give 20 keys of about 32 bits, which keeps random collisions rare among billions of fingerprints.
    key_blocks: int = 3
    # Buckets with more distinct fingerprints than this are split on additional blocks.
    bucket_size: int = 1024


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the fingerprint as little-endian bytes. Lowercasing and whitespace splitting on bytes are ASCII-only."""
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def fingerprint(spark: SparkSession, text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text` as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return make_text_udf(spark, compute_fingerprints, "bigint")(text.cast("binary"))


def _extend_masks(mask: int, max_distance: int, key_blocks: int) -> list[int]:
    """Extend `mask` so that fingerprints within `max_distance` that match on it also match on at least one extension.

    The unmasked bits are split into `max_distance + key_blocks` blocks, of which at most `max_distance` can differ.
    """
    unmasked_bits = [
        bit for bit in (*(1 << i for i in range(63)), -(1 << 63)) if not mask & bit
    ]
    blocks = [
        sum(unmasked_bits[start :: max_distance + key_blocks])
        for start in range(max_distance + key_blocks)
    ]
    return [
        mask | sum(selected_blocks)
        for selected_blocks in combinations(blocks, key_blocks)
    ]


def _iter_candidate_buckets(
    nodes: DataFrame, config: SimHashConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of bounded-size buckets, such that every near-duplicate pair shares at least one bucket.

    Oversized buckets are split by reapplying the pigeonhole principle. This terminates after a few levels, because
    n unmasked bits allow only 2^n distinct fingerprints.
    """
    max_bucket_size = max(config.bucket_size, 2**config.max_distance)
    bucket_keys = ["bits", "mask"]
    masks = _extend_masks(0, config.max_distance, config.key_blocks)
    pending = nodes.select(
        "node", explode(nested_literal(masks, "array<bigint>")).alias("mask")
    )
    while True:
        keyed = pending.withColumn("bits", col("node").bitwiseAND(col("mask")))
        oversized = broadcast_if_small(
            keyed.groupBy(*bucket_keys).count().where(col("count") > max_bucket_size)
        )
        buckets = (
            keyed.join(oversized, bucket_keys, "anti")
            .groupBy(*bucket_keys)
            .agg(collect_list("node").alias("nodes"))
        )
        yield buckets.where(size("nodes") > 1).select("nodes")
        extended_masks = [
            (row.mask, mask)
            for row in oversized.select("mask").distinct().collect()
            for mask in _extend_masks(row.mask, config.max_distance, 1)
        ]
        if not extended_masks:
            return
        extended_masks = broadcast(
            nodes.sparkSession.createDataFrame(
                extended_masks, "mask bigint, wider bigint"
            )
        )
        rebucketed = (
            keyed.join(oversized, bucket_keys, "semi")
            .join(extended_masks, "mask")
            .select("node", col("wider").alias("mask"))
        )
        pending = checkpoint(rebucketed.distinct())


def build_near_duplicate_edges(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build edges between distinct fingerprints (`node`), preserving connected components without emitting every pair."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["nodes"].value_lengths().to_numpy().astype(np.int64)
            for batch_slice in iter_batch_slices(sizes**2 // 2, PAIR_BATCH_SIZE):
                fingerprints, offsets = flatten_values(batch["nodes"][batch_slice])
                left = np.arange(len(fingerprints))
                bucket_ends = np.repeat(offsets[1:], sizes[batch_slice])
                pairs = []
                for gap in range(1, sizes[batch_slice].max()):
                    left = left[left + gap < bucket_ends[left]]
                    matches = left[
                        np.bitwise_count(
                            (fingerprints[left] ^ fingerprints[left + gap]).view(
                                np.uint64
                            )
                        )
                        <= max_distance
                    ]
                    pairs.append(
                        np.stack([fingerprints[matches], fingerprints[matches + gap]])
                    )
                yield build_star_edges(*np.hstack(pairs))

    max_distance = config.max_distance
    return reduce(DataFrame.union, _iter_candidate_buckets(nodes, config)).mapInArrow(
        verify_candidates, EDGES_SCHEMA
    )


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's sort key (`place`), fingerprint (`node`) and the smallest sort key in its component (`leader`)."""
    node_col = fingerprint(docs.sparkSession, col("text"), config.shingle_words).alias(
        "node"
    )
    fingerprinted = checkpoint(docs.select(_document_sort_key(), node_col))
    nodes = checkpoint(
        fingerprinted.groupBy("node").agg(
            F.min("place").alias("first"), count("*").alias("copies")
        )
    )
    duplicate_nodes = (
        with_component_representatives(nodes, build_near_duplicate_edges(nodes, config))
        .where("copies > 1 OR leader != first")
        .drop("first")
    )
    clustered = skew_aware_join(
        fingerprinted, checkpoint(duplicate_nodes), "node", "copies", "left"
    )
    return clustered.withColumn("leader", coalesce("leader", "place"))


def _document_sort_key() -> Column:
    """Build a sort key that orders by id, nulls last, with a text hash to break ties between duplicate ids."""
    return struct(
        isnull("doc_id").alias("nameless"), "doc_id", xxhash64("text").alias("version")
    ).alias("place")


def cluster_by_simhash(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (16 hex digits) and `component_id` (smallest id in its component).

    Text is split on ASCII whitespace and only A-Z is lowercased. Text shorter than a shingle forms a single shingle.
    Null or blank text has fingerprint zero and is clustered like any other. Texts are never truncated, and duplicate
    rows are preserved. Rows with a null id still connect their neighbours, but non-null ids take priority as `component_id`.
    """
    hex_fingerprint = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return _assign_components(docs, config).select(
        "place.doc_id", hex_fingerprint, col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per `cluster_by_simhash` cluster, choosing one with the smallest id."""
    representatives = (
        _assign_components(docs, config).where("place = leader").select("place")
    )
    keyed_docs = docs.select(_document_sort_key(), struct("*").alias("row"))
    return (
        keyed_docs.join(representatives.hint("merge"), "place", "semi")
        .dropDuplicates(["place"])
        .select("row.*")
    )
