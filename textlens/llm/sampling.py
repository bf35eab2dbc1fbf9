"""Deterministic hash-based sampling, so that a retried task selects the same rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

MANTISSA_BITS = 53
OVERSAMPLE_ROWS = 50


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 64 - MANTISSA_BITS) / float(
        2**MANTISSA_BITS
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest hashes. A prefilter limits the sort to about twice that many."""
    hashed = df.withColumn("_draw", deterministic_uniform(*df.columns))
    candidates = hashed.where(
        col("_draw") < (2 * max_rows + OVERSAMPLE_ROWS) / max(df.count(), 1)
    )
    return candidates.orderBy("_draw").limit(max_rows).drop("_draw")
