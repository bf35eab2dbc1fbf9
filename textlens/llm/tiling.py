"""Skew-resistant pairwise comparisons: split large buckets into tiles that can be distributed across the cluster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from textlens.operators.joins import skew_aware_join
from textlens.session import checkpoint


def build_tiles(members: DataFrame, cell_size: int) -> DataFrame:
    """Assign the members (`bucket`, `node`, `settled`) of arbitrarily large buckets to tiles of bounded size.

    Each bucket is hash-partitioned into cells of about `cell_size` members, and a tile holds one or two cells. Any two
    members of a bucket share a tile, unless both are settled. Returns `bucket`, `tile`, `cell` and `node`.
    """
    sizes = members.groupBy("bucket").agg(
        count("*").alias("size"), count_if(~col("settled")).alias("open")
    )
    with_sizes = skew_aware_join(
        members, checkpoint(sizes.where("size > 1 AND open > 0")), "bucket", "size"
    )
    open_cells = ceil(col("open") / cell_size)
    settled_cells = ceil((col("size") - col("open")) / cell_size)
    node_hash = xxhash64("node")
    settled = col("settled")
    cell = when(settled, open_cells + pmod(node_hash, settled_cells)).otherwise(
        pmod(node_hash, open_cells)
    )
    partner_cells = sequence(
        lit(0).cast("bigint"),
        open_cells + when(settled, 0).otherwise(settled_cells) - 1,
    )
    replicated = with_sizes.select(
        "bucket", "node", cell.alias("cell"), explode(partner_cells).alias("partner")
    )
    tile = shiftleft(least("cell", "partner"), 32) + greatest("cell", "partner")
    return replicated.select("bucket", tile.alias("tile"), "cell", "node")
