"""Row indexing and top-k operators that never load an entire table or group into a single task."""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
)
from pyspark.sql.types import StructType

from textlens.functions.arrays import nested_literal
from textlens.operators.joins import broadcast_if_small
from textlens.operators.parcels import (
    MESSAGE_SCHEMA,
    batch_to_messages,
    serialize_batch,
    unpack_rows,
)
from textlens.operators.summation import MAX_BUFFERED_SUMS, blocks, slices
from textlens.session import checkpoint, core_count

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
POSITION_BITS = 33
# Sample one candidate range boundary (a "mark") per BYTES_PER_MARK bytes of partial string counts.
BYTES_PER_MARK = 2**19
MARKS_PER_RANGE = 64
LONGEST_MARK = 256
STRINGS_PER_PAGE = 2**13


def add_row_index(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add a zero-based row index according to `order`, which should have no ties.

    Rows are range-partitioned, sorted and checkpointed, so executor loss can't move them between the two passes. One
    count per partition is collected, and each index is the partition's offset plus the row's position within it.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [0]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    return sorted_df.withColumn(
        name,
        nested_literal(offsets, "array<bigint>")[partition_id]
        + col(name) % 2**POSITION_BITS,
    )


def _compute_range_bounds(marks: DataFrame) -> pa.Array:
    """Return sorted bounds that split the sampled `marks` into enough even ranges to use all cores and fit in task memory."""
    samples = marks.toArrow().column(0).combine_chunks().cast(pa.binary()).sort()
    num_ranges = max(
        math.ceil(len(samples) / MARKS_PER_RANGE),
        min(core_count(marks.sparkSession), len(samples)),
        1,
    )
    return samples.take(np.arange(1, num_ranges) * len(samples) // num_ranges).unique()


def _find_range_indices(strings: pa.Array, bounds: pa.Array) -> np.ndarray:
    """Binary-search the sorted `bounds` for the number of bounds less than or equal to each string."""
    strings, indices = strings.cast(pa.binary()), np.zeros(len(strings), np.int64)
    for bit in reversed(range(len(bounds).bit_length())):
        candidates = np.minimum(indices + 2**bit, len(bounds))
        at_or_above_bound = pc.greater_equal(
            strings, bounds.take(candidates - 1)
        ).to_numpy(zero_copy_only=False)
        indices = np.where(at_or_above_bound, candidates, indices)
    return indices


def aggregate_and_index_strings(
    rows: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Sum the per-partition string counts from `count_fn` and index the strings, which must not be null.

    `schema` names the string, its total count and its zero-based index in code point order. Counts are shuffled once,
    as serialized batches range-partitioned by string, and each range is aggregated and sorted in the same task. Only
    the sampled boundary candidates and one size per range are collected to the driver.
    """
    string_col, count_col, index_col = StructType.fromDDL(schema).names

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (row for batch in batches for row in batch.to_pylist())

    def sample_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, count_fn(batches)):
            sample_indices = np.random.default_rng(batch.nbytes).integers(
                len(batch), size=math.ceil(batch.nbytes / BYTES_PER_MARK)
            )
            samples = [
                sample[:LONGEST_MARK]
                for sample in batch[string_col]
                .take(sample_indices)
                .cast(pa.binary())
                .to_pylist()
            ]
            yield pa.record_batch(
                {"marks": [samples], "packed": [serialize_batch(batch)]}
            )

    partial_counts = checkpoint(
        rows.mapInArrow(sample_and_serialize, "marks array<binary>, packed binary")
    )
    bounds = _compute_range_bounds(partial_counts.select(explode("marks")))

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(
            slices(map(unpack_rows, iter_rows(batches)), STRINGS_PER_PAGE),
            MAX_BUFFERED_SUMS,
        ):
            yield from batch_to_messages(
                block, _find_range_indices(block[string_col], bounds), asks=False
            )

    def aggregate_and_sort(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for range_id, range_messages in groupby(
            iter_rows(batches), itemgetter("address")
        ):
            sums = pa.Table.from_batches(map(unpack_rows, range_messages)).group_by(
                string_col, use_threads=False
            )
            sums = (
                sums.aggregate([(count_col, "sum")])
                .select([string_col, f"{count_col}_sum"])
                .rename_columns([string_col, count_col])
            )
            sorted_sums = (
                sums.combine_chunks()
                .sort_by(string_col)
                .to_struct_array()
                .combine_chunks()
            )
            for page_start in range(0, len(sorted_sums), STRINGS_PER_PAGE):
                entries = sorted_sums.slice(page_start, STRINGS_PER_PAGE)
                page = pa.ListArray.from_arrays([0, len(entries)], entries)
                yield pa.record_batch(
                    {"address": [range_id], "first": [page_start], "entries": page}
                )

    partition_id = col("address").cast("int")
    messages = (
        partial_counts.select("packed")
        .mapInArrow(partition_by_range, MESSAGE_SCHEMA)
        .repartitionById(len(bounds) + 1, partition_id)
    )
    page_schema = f"address bigint, first bigint, entries array<struct<{string_col}: string, {count_col}: bigint>>"
    pages = checkpoint(
        messages.sortWithinPartitions("address").mapInArrow(
            aggregate_and_sort, page_schema
        )
    )
    partition_sizes = dict(
        pages.groupBy(partition_id).agg(F.sum(size("entries"))).collect()
    )
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in range(len(bounds))), initial=0)
    )
    page_offset = nested_literal(offsets, "array<bigint>")[partition_id] + col("first")
    entries = pages.select(
        page_offset.alias("start"), posexplode("entries").alias("place", "entry")
    )
    return entries.select("entry.*", (col("start") + col("place")).alias(index_col))


def add_row_index_per_group(
    rows: DataFrame, group_col: str, order: list[Column | str], name: str
) -> DataFrame:
    """Like `add_row_index`, but restart from 0 in each group. Groups can be any size; the key must not be null."""
    indexed_df = add_row_index(rows, [group_col, *order], name)
    group_offsets = broadcast_if_small(
        indexed_df.groupBy(group_col).agg(F.min(name).alias("_first"))
    )
    return (
        indexed_df.join(group_offsets, group_col)
        .withColumn(name, col(name) - col("_first"))
        .drop("_first")
    )


def top_n_per_group(
    rows: DataFrame, group_cols: list[str], order: list[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with their one-based rank in `place`.

    Spark applies the limit within each partition before the shuffle, so no task receives a large group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", rank).where(col("place") <= count)


def collect_first(rows: DataFrame, order: list[Column | str], count: int) -> list[dict]:
    """Collect the top `count` rows as an unordered list. Each core keeps `count` candidates; an executor merges them."""
    top_rows = rows.coalesce(core_count(rows.sparkSession)).orderBy(*order).limit(count)
    return top_rows.agg(collect_list(struct("*"))).toArrow().column(0)[0].as_py()
