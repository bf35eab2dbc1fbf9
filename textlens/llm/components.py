"""Connected components of a graph stored as a DataFrame of edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from textlens.operators.joins import skew_aware_join
from textlens.operators.summation import slices
from textlens.session import checkpoint

EDGES_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 500_000


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same components, linking each node to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _contract_edges(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    """Contract each chunk of edges into star graphs."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in slices(batches, edges_per_task):
            chunk.append(np.stack([batch["node"], batch["parent"]]))
            num_edges += batch.num_rows
            if num_edges >= edges_per_task:
                yield build_star_edges(*np.hstack(chunk))
                chunk, num_edges = [], 0
        if chunk:
            yield build_star_edges(*np.hstack(chunk))

    edges_df = checkpoint(edges_df)
    return checkpoint(
        edges_df.coalesce(math.ceil(edges_df.count() / edges_per_task) or 1).mapInArrow(
            contract_partition, EDGES_SCHEMA
        )
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its component's root (the smallest node) as `parent`.

    Each task contracts its local edges. Both endpoints of every edge then move to their smallest neighbours, which
    halves all path lengths. This repeats until every component is a star graph.
    """
    while True:
        edges_df = _contract_edges(edges_df, edges_per_task)
        endpoints_df = edges_df.unionByName(
            edges_df.select(col("parent").alias("node")), allowMissingColumns=True
        )
        degrees_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("lowest"), count("*").alias("uses")
        )
        internal_df = checkpoint(degrees_df.where("lowest IS NOT NULL AND uses > 1"))
        if internal_df.isEmpty():
            return edges_df
        new_node = when(col("lowest") < col("parent"), col("lowest")).otherwise(
            col("node")
        )
        edges_df = skew_aware_join(
            edges_df, internal_df, "node", "uses", "left"
        ).select(new_node.alias("node"), "parent")
        edges_df = skew_aware_join(
            edges_df,
            internal_df.withColumnRenamed("node", "parent"),
            "parent",
            "uses",
            "left",
        )
        edges_df = edges_df.select(
            "node", coalesce("lowest", "parent").alias("parent")
        ).distinct()


def with_component_representatives(
    nodes_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Add a `leader` column to `nodes_df` (`node`, `first`): the minimum `first` in each node's connected component."""
    rooted_df = nodes_df.join(connected_components(edges_df), "node", "left")
    rooted_df = checkpoint(rooted_df.withColumn("parent", coalesce("parent", "node")))
    components_df = rooted_df.groupBy("parent").agg(
        F.min("first").alias("leader"), count("*").alias("_members")
    )
    joined_df = skew_aware_join(
        rooted_df,
        checkpoint(components_df.where("_members > 1")),
        "parent",
        "_members",
        "left",
    )
    return joined_df.select(
        *nodes_df.columns, coalesce("leader", "first").alias("leader")
    )
