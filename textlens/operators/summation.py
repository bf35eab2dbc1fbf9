"""Distributed summation of dense or sparse arrays computed per partition."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

NUMBERS_PER_CHUNK = 8192
BYTES_PER_BLOCK = 32 * 2**20
ROWS_PER_STEP = 256
MAX_BUFFERED_SUMS = 2**21

# Parallel arrays of integer keys and their numeric values.
KeyedSums = tuple[np.ndarray, np.ndarray]


def slices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def blocks(
    batches: Iterable[pa.RecordBatch], most_rows: int = 2**16, growth: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about BYTES_PER_BLOCK, capped at `most_rows` rows, regardless of input batch size.

    `growth` is the factor by which rows expand during processing; the target block size is divided by it.
    """
    buffer, num_rows, num_bytes = [], 0, 0
    for input_batch in filter(len, batches):
        fits = (
            num_rows + input_batch.num_rows <= most_rows
            and num_bytes + growth * input_batch.nbytes < BYTES_PER_BLOCK
        )
        for batch in (
            [input_batch]
            if fits
            else slices([input_batch], min(ROWS_PER_STEP, most_rows))
        ):
            if num_rows + batch.num_rows > most_rows or num_bytes >= BYTES_PER_BLOCK:
                block = pa.concat_batches(buffer)
                buffer = []
                num_rows = 0
                num_bytes = 0
                yield block
            buffer.append(batch)
            num_rows = num_rows + batch.num_rows
            num_bytes = num_bytes + growth * batch.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def sum_over_partitions(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `partition_fn` to each partition and return the element-wise sum of its arrays of `size` values.

    The arrays are split into chunks that are summed on different executors, so only the total is collected to the
    driver, regardless of the number of partitions.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offsets = np.arange(0, size, NUMBERS_PER_CHUNK)
        chunks = pa.ListArray.from_arrays(
            np.append(offsets, size), partition_fn(batches).astype(np.float64).ravel()
        )
        yield pa.record_batch({"start": offsets, "numbers": chunks})

    partial_sums = rows.mapInArrow(
        compute_chunks, "start bigint, numbers array<double>"
    )
    total = vector_to_array(Summarizer.sum(array_to_vector(col("numbers")))).alias(
        "numbers"
    )
    table = partial_sums.groupBy("start").agg(total).toArrow().sort_by("start")
    return (
        np.array(table["numbers"].combine_chunks().flatten())
        if table.num_rows
        else np.zeros(size)
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )


def _sort_by_key(keys: np.ndarray, numbers: np.ndarray) -> KeyedSums:
    """Sort both arrays by key. If a key and its index fit in one int64, sorting them packed is faster than argsort."""
    index_bits = len(keys).bit_length()
    if not len(keys) or int(keys.max()) - int(min_key := keys.min()) >= 2 ** (
        63 - index_bits
    ):
        order = np.argsort(keys, kind="stable")
        return keys[order], numbers[order]
    packed = np.subtract(keys, min_key, dtype=np.int64)
    packed <<= index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return (packed >> index_bits) + min_key, numbers.take(packed & 2**index_bits - 1)


def merge_keyed_sums(partial_sums: list[KeyedSums]) -> KeyedSums:
    """Merge partial sums into sorted distinct keys and their totals, dropping keys that sum to zero."""
    keys, numbers = (
        partial_sums[0]
        if len(partial_sums) == 1
        else map(np.concatenate, zip(*partial_sums))
    )
    if len(keys) and np.ptp(keys) < 4 * len(keys):
        min_key = keys.min()
        sums = np.bincount(keys - min_key, numbers)
        nonzero_indices = np.flatnonzero(sums != 0)
        return nonzero_indices + min_key, sums[nonzero_indices]
    keys, numbers = _sort_by_key(keys, numbers)
    starts = find_run_starts(keys)
    keys = keys[starts].astype(np.int64, copy=False)
    sums = np.add.reduceat(numbers, starts, dtype=np.float64)
    return (keys, sums) if sums.all() else (keys[sums != 0], sums[sums != 0])


def _combine_partial_sums(
    partial_sums: Iterable[KeyedSums], flush_threshold: float
) -> Iterator[KeyedSums]:
    """Merge `partial_sums` incrementally, flushing when a merge has at least `flush_threshold` keys or the input ends."""
    buffer, remaining_capacity = [], MAX_BUFFERED_SUMS
    for partial_sum in partial_sums:
        buffer.append(partial_sum)
        remaining_capacity -= len(partial_sum[0])
        if remaining_capacity <= 0:
            buffer = [merge_keyed_sums(buffer)]
            remaining_capacity = max(MAX_BUFFERED_SUMS, len(buffer[0][0]))
            if len(buffer[0][0]) >= flush_threshold:
                remaining_capacity = MAX_BUFFERED_SUMS
                yield buffer.pop()
    if buffer:
        yield merge_keyed_sums(buffer)


def sum_by_key(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyedSums]],
    group_fn: Callable[[np.ndarray], np.ndarray],
    finalize_fn: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sum by key the values that `partition_fn` emits per partition; `finalize_fn` converts a group's sums to rows.

    Sums are combined map-side and shuffled as one compressed array per key group, which costs a few bytes per key
    instead of a full row. The distinct keys of a group should fit in a task's memory.
    """

    def combine_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sums in _combine_partial_sums(
            partition_fn(batches), MAX_BUFFERED_SUMS // 2
        ):
            order = np.argsort(groups := group_fn(keys), kind="stable")
            starts = find_run_starts(groups[order])
            group_indices = np.split(order, starts)[1:]
            payloads = [
                np.append(np.diff(keys[idx], prepend=0), sums[idx].view(np.int64))
                for idx in group_indices
            ]
            compressed = pa.array(
                [pa.compress(payload, "zstd", asbytes=True) for payload in payloads],
                pa.binary(),
            )
            sizes = pa.array([payload.nbytes for payload in payloads], pa.int64())
            yield pa.record_batch(
                {"part": groups[order[starts]], "size": sizes, "packed": compressed}
            )

    def deserialize(row: dict) -> KeyedSums:
        key_deltas, sums = np.frombuffer(
            pa.decompress(row["packed"], row["size"], "zstd"), np.int64
        ).reshape(2, -1)
        return key_deltas.cumsum(), sums.view(np.float64)

    def reduce_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("part")
        ):
            for keys, sums in _combine_partial_sums(map(deserialize, group), np.inf):
                yield finalize_fn(keys, sums)

    partial_sums = rows.mapInArrow(
        combine_and_serialize, "part bigint, size bigint, packed binary"
    )
    return (
        partial_sums.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(reduce_groups, schema)
    )
