"""Substring deduplication: remove passages that also appear in a document with a smaller id.

Paragraphs are sketched with MinHash and joined on their LSH bands. Candidates are verified by the exact Jaccard
similarity of their shingles, and in each connected component all paragraphs outside the first document are duplicates.
Each line is one paragraph. A short one is removed only if it reaches passage length together with adjacent duplicates.

Paragraph similarity misses passages that sit inside a longer paragraph or span several short ones. Texts are therefore
also split into overlapping content-defined chunks (`HashedWords.stretches`). Chunks are bucketed by anchor, as
paragraphs are by band, and verified with sliding-window hashes.

Paragraphs and chunks are both called segments. Identical segments are collapsed into one `node` before comparison, so
the number of copies doesn't matter, and shingles or windows are shuffled only for segments with a bucket collision.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from textlens.llm.batches import (
    flatten_values,
    list_array,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
)
from textlens.llm.components import (
    EDGES_SCHEMA,
    build_star_edges,
    with_component_representatives,
)
from textlens.llm.tiling import build_tiles
from textlens.llm.word_hashes import HashedWords, tune_bands
from textlens.operators.joins import KeySet, skew_aware_join
from textlens.session import checkpoint

DOCUMENT_KEY_COLUMNS = ["doc", "version"]
SEGMENTS_SCHEMA = "doc bigint, version int, start int, stop int, is_paragraph boolean, node bigint, buckets array<bigint>"
SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
CLEANED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_words": pa.int32(),
        "removed_spans": pa.list_(SPAN_TYPE),
    }
)
WORD_PATTERN = re.compile(r"\S+", re.ASCII)
MAX_DOC_ID = 2**63 - 1
SHINGLE_BATCH_SIZE = 4096
BUCKET_SHUFFLE_PASSES = 4


@dataclass(frozen=True)
class PassageDedupConfig:
    # Shorter duplicates, such as standalone headings and stock phrases, are kept unless adjacent to other duplicates.
    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    # Minimum collision probability for two paragraphs at exactly `similarity`; more similar pairs collide more often.
    recall: float = 0.999
    max_hashes: int = 128
    # Shorter anchors give fewer, longer chunks but more spurious collisions. This does not affect the result.
    anchor_words: int = 16
    # Block size for pairwise comparison: a task compares this many paragraphs with as many others at once.
    cell_size: int = 512

    def __post_init__(self):
        if self.min_words < max(self.shingle_words, self.anchor_words, 2):
            raise ValueError(
                "min_words must be at least 2, shingle_words and anchor_words"
            )


def _document_key() -> list[Column]:
    """Return the key columns: the id used for ordering (nulls last), and a hash to distinguish texts sharing an id."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)).alias("doc"),
        F.hash("text").alias("version"),
    ]


def _extract_segments(texts: DataFrame, settings: PassageDedupConfig) -> DataFrame:
    """Extract all paragraphs and chunks with their word offsets and bucket keys."""
    num_bands, rows_per_band = tune_bands(
        settings.similarity, settings.recall, settings.max_hashes
    )

    def sketch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = HashedWords(batch["text"])
            lines = np.stack([words.line_offsets[:-1], words.line_offsets[1:]])
            has_shingles = np.diff(words.line_offsets) >= settings.shingle_words
            shingled_lines = lines[:, has_shingles]
            paragraphs = *shingled_lines, words.band_keys(
                *shingled_lines, settings.shingle_words, num_bands, rows_per_band
            )
            # Lines shorter than a shingle match only exact duplicates, which already share a node.
            short_lines = *lines[:, ~has_shingles], np.empty(0, np.uint64)
            chunks = words.stretches(settings.min_words, settings.anchor_words)
            segment_types = (
                (True, paragraphs, num_bands),
                (True, short_lines, 0),
                (False, chunks, 1),
            )
            for is_paragraph, (start, stop, keys), keys_per_segment in segment_types:
                row_idx = np.searchsorted(words.text_offsets, start, "right") - 1
                columns = {
                    name: batch[name].take(row_idx) for name in DOCUMENT_KEY_COLUMNS
                } | {
                    "start": (start - words.text_offsets[row_idx]).astype(np.int32),
                    "stop": (stop - words.text_offsets[row_idx]).astype(np.int32),
                    "is_paragraph": np.full(len(row_idx), is_paragraph),
                    "node": words.of_run(start, stop).view(np.int64) ^ is_paragraph,
                    "buckets": list_array(
                        keys.ravel().view(np.int64),
                        np.arange(len(row_idx) + 1) * keys_per_segment,
                    ),
                }
                yield pa.record_batch(columns)

    return map_text_batches(texts, sketch_segments, SEGMENTS_SCHEMA)


def _find_bucket_collisions(segments: DataFrame) -> DataFrame:
    """Return each `node` that shares a bucket with another node, along with its shared `buckets`.

    A short line's bucket keys are larger than its text, so the buckets are shuffled in several sequential passes.
    """

    def find_pass_collisions(pass_idx: int) -> DataFrame:
        entries = segments.select("node", explode("buckets").alias("bucket"))
        entries = entries.where(pmod("bucket", lit(BUCKET_SHUFFLE_PASSES)) == pass_idx)
        shared = (
            entries.groupBy("bucket")
            .agg((F.min("node") < F.max("node")).alias("is_shared"))
            .where("is_shared")
        )
        colliding = KeySet(checkpoint(shared.select("bucket"))).holders(entries)
        return checkpoint(
            colliding.groupBy("node").agg(collect_set("bucket").alias("buckets"))
        )

    collisions = reduce(
        DataFrame.union, map(find_pass_collisions, range(BUCKET_SHUFFLE_PASSES))
    )
    return collisions.groupBy("node").agg(
        flatten(collect_list("buckets")).alias("buckets")
    )


def _hash_candidate_segments(
    candidates: DataFrame, texts: DataFrame, settings: PassageDedupConfig
) -> DataFrame:
    """Compute the `hashes` of each candidate paragraph's shingles and each candidate chunk's windows, in text order."""

    def hash_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, segments = HashedWords(batch["text"]), batch["wanted"].flatten()
            row_idx = np.repeat(
                np.arange(batch.num_rows), batch["wanted"].value_lengths()
            )
            start, stop = (
                words.text_offsets[row_idx] + segments.field(bound).to_numpy()
                for bound in ("start", "stop")
            )
            ngram_size = np.where(
                segments.field("is_paragraph"),
                settings.shingle_words,
                settings.min_words,
            )
            counts = stop - start - ngram_size + 1
            starts = concat_ranges(start, counts)
            hashes = words.of_run(starts, starts + np.repeat(ngram_size, counts)).view(
                np.int64
            )
            columns = {
                name: segments.field(name) for name in ("node", "is_paragraph")
            } | {"doc": batch["doc"].take(row_idx)}
            yield pa.record_batch(
                columns | {"hashes": list_array(hashes, lengths_to_offsets(counts))}
            )

    segment_list = collect_list(struct("node", "is_paragraph", "start", "stop")).alias(
        "wanted"
    )
    candidate_texts = texts.join(
        candidates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(segment_list),
        DOCUMENT_KEY_COLUMNS,
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return map_text_batches(
        candidate_texts,
        hash_segments,
        "node bigint, is_paragraph boolean, doc bigint, hashes array<bigint>",
    )


def _find_similar_pairs(
    shingles: pa.ListArray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of shingle sets whose Jaccard similarity is at least `threshold`."""
    values, offsets = flatten_values(shingles)
    sizes = np.diff(offsets)
    _, col_idx, frequencies = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = frequencies[col_idx] > 1
    row_idx = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    col_idx = np.cumsum(frequencies > 1)[col_idx[is_shared]] - 1
    intersection, (batch_ids, col_idx) = np.zeros((len(sizes), len(sizes))), np.divmod(
        col_idx, SHINGLE_BATCH_SIZE
    )
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sizes), col_idx[in_batch].max() + 1), np.float32)
        incidence[row_idx[in_batch], col_idx[in_batch]] = 1
        intersection += incidence @ incidence.T
    return np.nonzero(
        np.triu(intersection / (sizes[:, None] + sizes - intersection) >= threshold, 1)
    )


def _build_paragraph_edges(
    paragraphs: DataFrame, shingles: DataFrame, settings: PassageDedupConfig
) -> DataFrame:
    """Build edges that give the same connected components as linking every similar pair in every bucket.

    Each paragraph is first verified against its bucket's pivot, the member with the most copies. This resolves a group
    of near-duplicates with one comparison each. Only members that don't match the pivot are compared with all others.
    """
    members = paragraphs.select("node", "copies", explode("buckets").alias("bucket"))
    pivot = F.max(struct("copies", "node"))["node"].alias("pivot")
    pivots = checkpoint(members.groupBy("bucket").agg(pivot, count("*").alias("size")))
    pairs = (
        skew_aware_join(members, pivots, "bucket", "size")
        .where("node != pivot")
        .groupBy("node", "pivot")
    )
    pairs = pairs.agg(collect_list("bucket").alias("buckets")).join(shingles, "node")
    pivot_shingles = (
        pivots.groupBy("pivot")
        .agg(F.sum("size").alias("uses"))
        .join(shingles.toDF("pivot", "others"), "pivot")
    )
    intersection = size(array_intersect("shingles", "others"))
    matches_pivot = (
        intersection / (size("shingles") + size("others") - intersection)
        >= settings.similarity
    ).alias("settled")
    verified = skew_aware_join(
        pairs, checkpoint(pivot_shingles), "pivot", "uses"
    ).select("node", "pivot", "buckets", matches_pivot)
    verified = checkpoint(verified)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for tile in batch["members"]:
                pairs = _find_similar_pairs(
                    tile.values.field("shingles"), settings.similarity
                )
                edges.append(tile.values.field("node").to_numpy()[np.stack(pairs)])
            yield build_star_edges(*np.hstack(edges))

    tile_assignments = build_tiles(
        verified.select(explode("buckets").alias("bucket"), "node", "settled"),
        settings.cell_size,
    )
    tiles = tile_assignments.join(shingles, "node").groupBy("bucket", "tile")
    tiles = tiles.agg(collect_list(struct("node", "shingles")).alias("members"))
    pivot_edges = verified.where("settled").select("node", col("pivot").alias("parent"))
    return pivot_edges.union(
        tiles.select("members").mapInArrow(compare_tiles, EDGES_SCHEMA)
    )


def _find_duplicate_windows(chunks: DataFrame) -> DataFrame:
    """Return the `offsets` of each chunk's windows that also occur before the chunk's first document."""
    windows = chunks.select("node", "doc", posexplode("hashes").alias("offset", "run"))
    aggregations = (
        F.min("doc").alias("earliest"),
        F.max("doc").alias("latest"),
        count("*").alias("uses"),
    )
    shared_windows = checkpoint(
        windows.groupBy("run")
        .agg(*aggregations)
        .where("earliest < latest")
        .drop("latest")
    )
    duplicates = skew_aware_join(windows, shared_windows, "run", "uses").where(
        "doc > earliest"
    )
    return duplicates.groupBy("node").agg(collect_list("offset").alias("offsets"))


def _find_removal_spans(texts: DataFrame, settings: PassageDedupConfig) -> DataFrame:
    """Return the possibly overlapping word spans (`cuts`) of each document that may contain a duplicate passage."""
    segments = checkpoint(_extract_segments(texts, settings))
    collisions = _find_bucket_collisions(segments)
    first_occurrence = F.min(
        struct(*DOCUMENT_KEY_COLUMNS, "start", "stop", "is_paragraph")
    ).alias("first")
    nodes = segments.groupBy("node").agg(first_occurrence, count("*").alias("copies"))
    nodes = checkpoint(nodes.select("node", "copies", "first.*"))
    candidates = checkpoint(nodes.join(collisions, "node"))
    segment_hashes = checkpoint(_hash_candidate_segments(candidates, texts, settings))

    paragraphs = candidates.where("is_paragraph")
    shingles = segment_hashes.where("is_paragraph").select(
        "node", array_distinct("hashes").alias("shingles")
    )
    edges = _build_paragraph_edges(paragraphs, shingles, settings)
    near_duplicates = with_component_representatives(
        paragraphs.select("node", col("doc").alias("first")), edges
    ).where("leader < first")
    matches = near_duplicates.drop("first").unionByName(
        _find_duplicate_windows(segment_hashes.where("NOT is_paragraph")), True
    )
    duplicates = nodes.join(matches, "node", "left").where(
        "copies > 1 OR leader IS NOT NULL OR offsets IS NOT NULL"
    )
    duplicates = checkpoint(
        duplicates.select(
            "node", "copies", coalesce("leader", "doc").alias("keeper"), "offsets"
        )
    )

    def to_window_span(offset: Column) -> Column:
        start = col("start") + offset
        return struct(start.alias("start"), (start + settings.min_words).alias("stop"))

    full_span = when(col("doc") > col("keeper"), array(struct("start", "stop")))
    span = explode(coalesce(full_span, transform("offsets", to_window_span))).alias(
        "cut"
    )
    spans = skew_aware_join(
        segments.select("node", *DOCUMENT_KEY_COLUMNS, "start", "stop"),
        duplicates,
        "node",
        "copies",
    ).select(*DOCUMENT_KEY_COLUMNS, span)
    word_count = F.sum(col("cut.stop") - col("cut.start")).alias("words")
    spans = spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_set("cut")).alias("cuts"), word_count
    )
    return checkpoint(spans.where(col("words") >= settings.min_words).drop("words"))


def _remove_spans(text: str, word_spans: list[tuple[int, int]], min_words: int) -> dict:
    """Remove sorted word spans along with their trailing whitespace, or their leading whitespace at the end of a line.

    Adjacent or overlapping spans are merged first. Merged spans shorter than `min_words` words are left in the text.
    """
    merged = []
    for start, stop in word_spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    merged = [(start, stop) for start, stop in merged if stop - start >= min_words]
    word_offsets = np.fromiter(
        (word.span() for word in WORD_PATTERN.finditer(text)), (np.int32, 2)
    )
    kept_parts, removed_spans, position = [], [], 0
    for word_start, word_stop in merged:
        start, end = int(word_offsets[word_start, 0]), int(
            word_offsets[word_stop - 1, 1]
        )
        stop = (
            int(word_offsets[word_stop, 0])
            if word_stop < len(word_offsets)
            else len(text)
        )
        if word_start and (word_stop == len(word_offsets) or "\n" in text[end:stop]):
            start, stop = int(word_offsets[word_start - 1, 1]), end
        kept_parts.append(text[position:start])
        removed_spans.append({"start": start, "stop": stop})
        position = stop
    removed_words = sum(word_stop - word_start for word_start, word_stop in merged)
    return {
        "text": "".join(kept_parts) + text[position:],
        "removed_words": removed_words,
        "removed_spans": removed_spans,
    }


def remove_repeated_passages(
    docs: DataFrame, settings: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return every row with deduplicated `text`, a `removed_words` count and `removed_spans` (original char offsets).

    A line is a duplicate if a chain of identical or similar lines connects it to a document with a smaller id. So is
    any window of `min_words` consecutive words that also occurs in such a document. Duplicates are removed wherever
    they cover `min_words` consecutive words, so a passage of short lines is removed but a standalone heading is kept.
    Words are split on ASCII whitespace and compared by 64-bit hash, with A-Z lowercased.

    Null, empty and short texts are returned unchanged; a later copy of a long text becomes empty. Texts are never
    truncated. Rows with the same id are never deduplicated against each other, so duplicate rows get identical results,
    and text repeated only within one document is kept. Rows with a null id rank last.
    """

    @arrow_udf(from_arrow_type(CLEANED_TEXT_TYPE))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        def clean_text(text: pa.StringScalar, spans: pa.ListScalar) -> dict:
            return _remove_spans(
                text.as_py(),
                np.stack(spans.values.flatten(), axis=1).tolist(),
                settings.min_words,
            )

        return pa.array(
            (
                clean_text(text, spans) if spans.is_valid else None
                for text, spans in zip(texts, span_lists)
            ),
            CLEANED_TEXT_TYPE,
        )

    removals = _find_removal_spans(docs.select(*_document_key(), "text"), settings)
    base_docs = docs.drop("removed_words", "removed_spans")
    rows = base_docs.select(*_document_key(), struct("*").alias("row")).join(
        removals, DOCUMENT_KEY_COLUMNS, "left"
    )
    rows = rows.withColumn(
        "cut", remove_spans_udf(when(isnotnull("cuts"), col("row.text")), "cuts")
    )
    return rows.withColumn(
        "row", col("row").withField("text", coalesce("cut.text", "row.text"))
    ).select(
        "row.*",
        coalesce("cut.removed_words", lit(0)).alias("removed_words"),
        coalesce("cut.removed_spans", array()).alias("removed_spans"),
    )
