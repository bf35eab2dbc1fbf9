"""Sharding by jump consistent hashing (Lamping and Veach, 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, struct, when, xxhash64
from pyspark.sql.types import IntegralType

from textlens.operators.ranking import add_row_index_per_group
from textlens.session import checkpoint

# The multiplier of the published algorithm's linear congruential generator.
JUMP_HASH_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key. Each key jumps to higher shard ids until the next is out of range."""
    state = keys.astype(np.uint64)
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        state = state * np.uint64(JUMP_HASH_MULTIPLIER) + np.uint64(1)
        next_shard = (shard_ids[active] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shard[in_range]
    return shard_ids


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a shard id in [0, `num_shards`) that depends only on the row's key and the number of shards.

    Adding a shard moves about 1 / (`num_shards` + 1) of the rows, all to the new shard. Integer keys are used directly;
    other types are cast to string and hashed with XXH64. Rows with equal keys share a shard; null keys are treated as 0.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def compute_shard_ids(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.fill_null(0).to_numpy(), num_shards))

    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    numeric_key = (
        col(key).cast("bigint") if is_integer else xxhash64(col(key).cast("string"))
    )
    return df.withColumn(name, compute_shard_ids(when(isnotnull(key), numeric_key)))


def assign_shard_slots(
    df: DataFrame, num_shards: int, key: str = "doc_id", ties: tuple[str, ...] = ()
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous 0-based row index within each shard, in ascending key order.

    Null keys sort first. Rows with equal keys are ordered by the `ties` columns and each get a distinct slot.
    Rows are indexed per range partition, so no task holds a whole shard. This shuffles rows, so drop wide columns first.
    """
    sort_cols = [
        col(column).alias(f"order_{i}") for i, column in enumerate((key, *ties))
    ]
    sharded = (
        assign_shards(df, num_shards, key)
        .drop("slot")
        .select("shard", *sort_cols, struct("*").alias("row"))
    )
    indexed = add_row_index_per_group(
        checkpoint(sharded), "shard", sharded.columns[1:-1], "slot"
    )
    return indexed.select("row.*", "slot")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by ascending key."""
    sharded = (
        assign_shards(df, num_shards, key)
        .repartitionByRange("shard", key)
        .sortWithinPartitions("shard", key)
    )
    sharded.write.parquet(path, partitionBy="shard")
