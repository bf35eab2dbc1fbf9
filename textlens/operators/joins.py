"""Joins that handle key skew and measure a table's size before broadcasting it."""

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    getbit,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from textlens.functions.sparse import to_list_array, key_hashes, get_parent_indices
from textlens.operators.parcels import (
    MESSAGE_SCHEMA,
    batch_to_messages,
    serialize_batch,
    unpack_rows,
)
from textlens.operators.summation import blocks, find_run_starts
from textlens.session import checkpoint, core_count

KEYS = "_keys"
BROADCAST_BYTES = 16 * 2**20
MAX_HOT_KEYS = 50_000
HOT_KEY_BYTES = 300
ROWS_PER_SALT = 256
BITS_PER_KEY = 32
BITMAP_BYTES = 256 * 2**20
BUCKET_BYTES, BUCKETS_PER_TASK = 32 * 2**20, 2
ENTRIES_AT_A_TIME = 2**20


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of a row in bytes."""
    size_exprs = [str(8 + 8 * len(table.columns))]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8 * coalesce(array_size(`{field.name}`), 0)")
    return expr(" + ".join(size_exprs)).cast("double")


def _estimate_table_size(table: DataFrame) -> tuple[int, float]:
    return table.agg(
        count("*"), coalesce(F.sum(_estimate_row_bytes(table)), lit(0))
    ).first()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint `table` and add a broadcast hint if it is small, to avoid shuffling the other side of a join."""
    table = checkpoint(table)
    return (
        broadcast(table) if _estimate_table_size(table)[1] <= BROADCAST_BYTES else table
    )


def skew_aware_join(
    rows: DataFrame, table: DataFrame, key: str, uses: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a checkpointed `table` with unique keys, whose `uses` column holds each key's count in `rows`.

    Keys with more than 1/MAX_HOT_KEYS of the total count are salted: their entry is replicated and their rows are
    spread across the replicas. This requires broadcasting the hot keys, so only those up to HOT_KEY_BYTES long
    qualify. There are at most MAX_HOT_KEYS of them.
    """
    rows_per_salt = max(
        ROWS_PER_SALT, (table.agg(F.sum(uses)).first()[0] or 0) / MAX_HOT_KEYS
    )
    num_salts = greatest(ceil(col(uses) / rows_per_salt), lit(1))
    hot_keys = table.where(
        (num_salts > 1) & (octet_length(col(key).cast("string")) <= HOT_KEY_BYTES)
    )
    hot_keys = hot_keys.select(key, num_salts.alias("_ways"))
    salt = pmod(xxhash64(*rows.columns), coalesce("_ways", lit(1)))
    salted = rows.join(broadcast(hot_keys), key, "left").select(
        *rows.columns, salt.alias("_salt")
    )
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0).cast("bigint"), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


class KeySet:
    """A set of keys for filtering a much larger table of wide rows without shuffling the whole table.

    Small key sets are broadcast. For large ones, a bitmap of the key hashes is broadcast as a prefilter, and only rows
    whose bit is set are shuffled into an exact join. The keys should already be saved or checkpointed.
    """

    def __init__(self, keys: DataFrame):
        num_keys, size_bytes = _estimate_table_size(keys)
        self.keys = broadcast(keys) if size_bytes <= BROADCAST_BYTES else keys
        self.bits = (
            None
            if size_bytes <= BROADCAST_BYTES
            else min(BITS_PER_KEY * num_keys, 8 * BITMAP_BYTES)
        )

    def _screened(self, rows: DataFrame) -> DataFrame:
        """Flag candidate matches in `_suspect`. There may be a few false positives, but no false negatives."""
        hash_slot = pmod(xxhash64(*self.keys.columns), lit(self.bits)) + 1
        page = bitmap_bucket_number(hash_slot).alias("_page")
        bit = bitmap_bit_position(hash_slot)
        pages = self.keys.groupBy(page).agg(bitmap_construct_agg(bit).alias("_bitmap"))
        byte = conv(
            F.hex(substring("_bitmap", (bit / 8).cast("int") + 1, 1)), 16, 10
        ).cast("int")
        is_candidate = (
            getbit(byte, (bit % 8).cast("int")).eqNullSafe(1).alias("_suspect")
        )
        return (
            rows.select("*", page)
            .join(broadcast(pages), "_page", "left")
            .select(*rows.columns, is_candidate)
        )

    def holders(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        candidates = self._screened(rows).where("_suspect") if self.bits else rows
        return candidates.join(self.keys, self.keys.columns, "left_semi").select(
            rows.columns
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set. The bitmap path reads `rows` twice, so pass a plain scan."""
        if not self.bits:
            return rows.join(self.keys, self.keys.columns, "left_anti").select(
                rows.columns
            )
        flagged = self._screened(rows)
        false_positives = flagged.where("_suspect").join(
            self.keys, self.keys.columns, "left_anti"
        )
        return (
            flagged.where("NOT _suspect").unionByName(false_positives).drop("_suspect")
        )


class LookupTable:
    """A lookup table with one row per key, for joins with a heavily skewed (Zipfian) key distribution.

    A small table is broadcast. For a large one, only the hot keys are broadcast: those with at least 1/n of the total
    frequency, of which there are at most n. The remaining rows are shuffled, and salted if their key is frequent among
    them, which can happen for keys missing from the table. `uses` names the key frequency column. The table should
    already be saved or checkpointed.
    """

    def __init__(self, table: DataFrame, key: str, uses: str):
        self.key, self.entries = key, table.drop(uses)
        row_bytes = _estimate_row_bytes(self.entries)
        totals = table.agg(
            F.sum(row_bytes), F.sum(uses), F.sum(row_bytes * col(uses))
        ).first()
        table_bytes, total_frequency, weighted_bytes = (value or 0 for value in totals)
        self.hot = None
        if table_bytes > BROADCAST_BYTES:
            # The threshold bounds size as well as count: keys above it total at most BROADCAST_BYTES.
            hot_key_threshold = max(
                total_frequency / MAX_HOT_KEYS, weighted_bytes / BROADCAST_BYTES
            )
            self.hot = table.where(col(uses) > hot_key_threshold).drop(uses)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left join `rows` to the lookup table, evaluating `rows` only once."""
        if self.hot is None:
            return rows.join(broadcast(self.entries), self.key, "left")
        flagged = checkpoint(
            rows.join(
                broadcast(self.hot.withColumn("_hot", lit(True))), self.key, "left"
            )
        )
        is_resolved = isnotnull("_hot") | isnull(self.key)
        unresolved = flagged.where(~is_resolved).select(rows.columns)
        lookup = unresolved.groupBy(self.key).agg(count("*").alias("_uses"))
        lookup = checkpoint(
            lookup.join(self.entries.hint("merge"), self.key, "left")
        ).hint("merge")
        return (
            flagged.where(is_resolved)
            .drop("_hot")
            .unionByName(
                skew_aware_join(unresolved, lookup, self.key, "_uses").drop("_uses")
            )
        )


def distinct_keys(lists: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Dictionary-encode lists of keys, returning the lists of indices and the distinct keys."""
    encoded = lists.flatten().dictionary_encode(null_encoding="encode")
    return (
        to_list_array(get_parent_indices(lists), encoded.indices, len(lists)),
        encoded.dictionary,
    )


def _process_lookup_requests(
    messages: DataFrame, entries: pa.Schema, handler: Callable, schema: StructType | str
) -> DataFrame:
    """Call `handler(lookup, requests)` for each address with its table of entries and an iterator of request batches.

    All messages with the same address must be in the same partition.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, address_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("address"),
        ):
            lookup = entries.empty_table()
            for is_request, group in groupby(address_rows, itemgetter("asks")):
                if is_request:
                    yield from handler(lookup, map(unpack_rows, group))
                else:
                    lookup = pa.Table.from_batches(
                        map(unpack_rows, group)
                    ).combine_chunks()

    return messages.sortWithinPartitions("address", "asks").mapInArrow(
        process_partition, schema
    )


def _fetch_entries_by_block(
    serialized_blocks: DataFrame, table: DataFrame, buckets: int
) -> DataFrame:
    """Return messages addressed to each `block` with the entries for its serialized `keys`, identified by key index.

    Keys and entries are co-partitioned into hash buckets. A task holds one bucket's entries in memory and streams the
    keys against them.
    """

    def bucket_by_key(
        batch: pa.RecordBatch, is_request: bool
    ) -> Iterator[pa.RecordBatch]:
        return batch_to_messages(
            batch, key_hashes(batch["key"]).view(np.int64) % buckets, is_request
        )

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, ENTRIES_AT_A_TIME):
            yield from bucket_by_key(block, is_request=False)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys = unpack_rows(row)["key"]
            reply_to = {
                "block": np.full(len(keys), row["block"]),
                "place": np.arange(len(keys), dtype=np.int32),
            }
            yield from bucket_by_key(
                pa.record_batch({"key": keys, **reply_to}), is_request=True
            )

    def handle_requests(
        lookup: pa.Table, requests: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks(requests, ENTRIES_AT_A_TIME):
            match_indices = pc.index_in(batch["key"], lookup["key"].combine_chunks())
            batch = batch.filter(match_indices.is_valid())
            match_indices = match_indices.drop_null()
            block_ids = batch["block"].to_numpy()
            for row_indices in np.split(
                np.arange(len(block_ids)), find_run_starts(block_ids)
            )[1:]:
                entries = (
                    lookup["entry"]
                    .take(match_indices.take(row_indices))
                    .combine_chunks()
                )
                response = pa.record_batch(
                    {"key": batch["place"].take(row_indices), "entry": entries}
                )
                yield from batch_to_messages(
                    response, block_ids[row_indices], asks=False
                )

    request_messages = serialized_blocks.selectExpr(
        "block", "keys AS packed"
    ).mapInArrow(emit_requests, MESSAGE_SCHEMA)
    messages = table.mapInArrow(emit_entries, MESSAGE_SCHEMA).union(request_messages)
    num_partitions = math.ceil(buckets / BUCKETS_PER_TASK)
    partition_id = (col("address") / BUCKETS_PER_TASK).cast("int")
    return _process_lookup_requests(
        messages.repartitionById(num_partitions, partition_id),
        to_arrow_schema(table.schema),
        handle_requests,
        MESSAGE_SCHEMA,
    )


def map_with_lookup(
    rows: DataFrame,
    table: DataFrame,
    build_columns: Callable[[pa.RecordBatch, pa.Array, pa.Array], list],
    schema: StructType,
    encode_keys: Callable[[pa.Array], tuple[pa.Array, pa.Array]] = distinct_keys,
    growth: int = 1,
) -> DataFrame:
    """Look up each row's KEYS array in a saved or checkpointed `table` with two columns: a unique key and its entry.

    `build_columns(block, indices, entries)` returns the columns of `schema` for a block of rows. `entries` has one
    element per distinct key in the block (null if missing from the table), and `indices` maps each row's keys into it.
    KEYS may hold other data, from which `encode_keys` derives the indices and keys; see `blocks` for `growth`.

    A small table is broadcast. A large one is joined to the distinct keys of each block, so rows are never exploded
    and even the most frequent key is shuffled only once per block.
    """
    table = table.toDF("key", "entry")
    arrow_schema = to_arrow_schema(schema)
    table_schema = to_arrow_schema(table.schema)
    table_bytes = _estimate_table_size(table)[1]

    def encode_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
        for block in blocks(batches, growth=growth):
            indices, keys = encode_keys(block[KEYS])
            yield block.drop_columns(KEYS).append_column(KEYS, indices), keys

    def map_block(
        block: pa.RecordBatch, keys: pa.Array, lookup: pa.Table
    ) -> pa.RecordBatch:
        entries = (
            lookup["entry"]
            .take(pc.index_in(keys, lookup["key"].combine_chunks()))
            .combine_chunks()
        )
        columns = build_columns(block.drop_columns(KEYS), block[KEYS], entries)
        return pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    if table_bytes <= BROADCAST_BYTES:
        broadcast_table = rows.sparkSession.sparkContext.broadcast(table.toArrow())
        return rows.mapInArrow(
            lambda batches: (
                map_block(*encoded, broadcast_table.value)
                for encoded in encode_blocks(batches)
            ),
            schema,
        )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, keys in encode_blocks(batches):
            key_batch = pa.record_batch(
                {"key": keys.cast(table_schema.field("key").type)}
            )
            yield pa.record_batch(
                {
                    "packed": [serialize_batch(block)],
                    "keys": [serialize_batch(key_batch)],
                }
            )

    def resolve_blocks(
        lookup: pa.Table, requests: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in requests:
            indices = np.arange(block[KEYS].flatten().to_numpy().max(initial=-1) + 1)
            yield map_block(block, pa.array(indices).cast(lookup["key"].type), lookup)

    serialized = rows.mapInArrow(serialize_blocks, "packed binary, keys binary")
    serialized = checkpoint(
        serialized.withColumn("block", monotonically_increasing_id())
    )
    buckets = max(
        math.ceil(table_bytes / BUCKET_BYTES),
        BUCKETS_PER_TASK * core_count(rows.sparkSession),
    )
    request_messages = serialized.selectExpr(
        "block AS address", "true AS asks", "packed"
    )
    messages = _fetch_entries_by_block(serialized, table, buckets).union(
        request_messages
    )
    return _process_lookup_requests(
        messages.repartition(max(serialized.count(), 1), "address"),
        table_schema,
        resolve_blocks,
        schema,
    )
