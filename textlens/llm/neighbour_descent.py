"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector is a node with a list of its nearest neighbours found so far: `links` at or above the similarity
threshold, then `near` entries below it. A neighbour of a neighbour is likely to be a neighbour, so each iteration runs
a local join: a node's forward and reverse neighbours are compared within its bucket, and each keeps its best matches.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from textlens.functions.arrays import evaluate_once
from textlens.llm.batches import (
    iter_batch_slices,
    flatten_values,
    list_array,
    lengths_to_offsets,
)
from textlens.llm.components import (
    EDGES_SCHEMA,
    build_star_edges,
    with_component_representatives,
)
from textlens.llm.sampling import deterministic_uniform
from textlens.llm.tiling import build_tiles
from textlens.llm.vectors import to_unit_vectors, is_normalizable
from textlens.operators.joins import skew_aware_join
from textlens.session import checkpoint

log = logging.getLogger(__name__)

NEIGHBOUR_LISTS_SCHEMA = "node bigint, links array<bigint>, near array<struct<distance: float, node: bigint>>"
SIGN_BITS = 40
PAIR_BATCH_SIZE = 2**20
AUDIT_VALUES_PER_BATCH = 2**22


@dataclass(frozen=True)
class NeighbourDescentConfig:
    threshold: float = 0.93
    # Initial neighbour list capacity. It is doubled as needed until it exceeds the node's link count.
    list_size: int = 8
    # Neighbours sampled per node and iteration; the node and each sampled neighbour join each other's buckets. While
    # the audited recall is below 1, a node with fewer links than this uses its whole list.
    visits: int = 3
    # Seeding uses random-hyperplane LSH partitions with cells of about `seed_cell` nodes. `seed_partitions` of them
    # are processed per pass, and a group gets more if `target_recall` requires it.
    seed_partitions: int = 12
    seed_cell: int = 64
    # Once an iteration adds at most this fraction of the links, every later iteration is reseeded.
    tolerance: float = 1e-6
    # Minimum probability that one seeding finds a pair exactly at the threshold; also the audited recall to reach.
    target_recall: float = 0.999
    max_iterations: int = 12
    # The recall audit runs an exact search for about `audit_size` nodes, adding more until `audit_linked` have a link.
    audit_size: int = 512
    audit_linked: int = 128
    # Block size for pairwise comparison: a task compares this many nodes with as many others at once.
    cell_size: int = 256


def partitions_needed(num_planes: int, settings: NeighbourDescentConfig) -> int:
    """Return the LSH partitions needed for a pair at the threshold to collide with probability >= `target_recall`.

    A random hyperplane separates two vectors with probability angle / pi.
    """
    collision_prob = (
        1 - math.acos(np.clip(settings.threshold, -1, 1)) / math.pi
    ) ** num_planes
    if collision_prob == 1:
        return 1
    return max(
        settings.seed_partitions,
        math.ceil(math.log1p(-settings.target_recall) / math.log1p(-collision_prob)),
    )


def _hyperplane_count(settings: NeighbourDescentConfig) -> Column:
    """Return the hyperplanes per partition for a node's group. Only an unsplit group guarantees full recall."""
    if settings.target_recall >= 1 or settings.threshold <= -1:
        return lit(0)
    return greatest(F.round(log2(col("group_size") / settings.seed_cell)), lit(0)).cast(
        "int"
    )


def _seed_meetings(nodes: DataFrame, partitions: range, seed: int) -> DataFrame:
    """Bucket nodes by group and `planes`-bit LSH signature, for each partition below the group's `needed` count."""

    @arrow_udf("array<bigint>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        signatures = np.zeros((len(vectors), len(partitions)), np.int64)
        for dim in np.unique(dims):
            unit_vectors = to_unit_vectors(vectors.filter(dims == dim))
            rng = np.random.default_rng([seed, partitions.start])
            for partition in range(len(partitions)):
                signs = unit_vectors @ rng.standard_normal((dim, SIGN_BITS)) > 0
                signatures[dims == dim, partition] = signs @ (1 << np.arange(SIGN_BITS))
        return list_array(
            signatures.ravel(), np.arange(len(signatures) + 1) * len(partitions)
        )

    hashed = nodes.where(col("needed") > partitions.start)
    hashed = hashed.select(
        "node",
        "group",
        "planes",
        "needed",
        posexplode(compute_signatures("vector")).alias("partition", "code"),
    )
    hashed = hashed.where(col("partition") + partitions.start < col("needed"))
    cell = col("code") % F.pow(lit(2), "planes").cast("bigint")
    return hashed.select(xxhash64("group", "partition", cell).alias("bucket"), "node")


def _build_candidate_buckets(
    graph: DataFrame, settings: NeighbourDescentConfig, iteration: int, thorough: bool
) -> DataFrame:
    """Build a bucket per node containing the node, a sample of its neighbours, and the nodes that sampled it.

    All nodes sample by the same hash, links first. Nodes with similar lists therefore pick the same neighbours, so a
    dense cluster lands in a few buckets instead of one per member. A low-degree node has no such cluster through which
    to find its other neighbours, so it uses its whole list in a `thorough` iteration.
    """

    def sort_by_hash(neighbours: Column) -> Column:
        hashed = transform(
            neighbours,
            lambda node: struct(xxhash64(node, lit(iteration)), node.alias("node")),
        )
        return sort_array(hashed)["node"]

    all_neighbours = concat(sort_by_hash(col("links")), sort_by_hash(col("near.node")))
    use_all_neighbours = lit(thorough) & (size("links") < settings.visits)
    sampled = when(use_all_neighbours, all_neighbours).otherwise(
        F.slice(all_neighbours, 1, settings.visits)
    )
    pairs = graph.select("node", explode(sampled).alias("other"))
    assignments = [("other", "node"), ("node", "other"), ("node", "node")]
    assignments = [
        struct(col(bucket_col).alias("bucket"), col(node_col).alias("node"))
        for bucket_col, node_col in assignments
    ]
    return pairs.select(inline(array(*assignments))).distinct()


def _propose_neighbours(
    tiles: pa.ListArray, settings: NeighbourDescentConfig
) -> pa.RecordBatch:
    """Return all links and the nearest below-threshold neighbours of each node within its tile."""
    members = tiles.flatten()
    nodes = members.field("node").to_numpy()
    cells = members.field("cell").to_numpy()
    unit_vectors = to_unit_vectors(members.field("vector"))
    links = []
    link_counts = np.zeros(len(nodes), int)
    near = np.zeros((len(nodes), settings.list_size), np.int64)
    near_cosines = np.full(near.shape, -np.inf)
    for start, stop in pairwise(
        lengths_to_offsets(tiles.value_lengths().to_numpy()).tolist()
    ):
        tile = slice(start, stop)
        cosines = unit_vectors[tile] @ unit_vectors[tile].T
        is_cross_cell = cells[tile, None] != cells[tile]
        np.fill_diagonal(cosines, -np.inf)
        if is_cross_cell.any():
            cosines[~is_cross_cell] = -np.inf
        is_linked = cosines >= settings.threshold
        links.append(nodes[tile][np.nonzero(is_linked)[1]])
        link_counts[tile], cosines[is_linked] = is_linked.sum(axis=1), -np.inf
        top_k = np.argsort(-cosines, axis=1)[:, : settings.list_size]
        near[tile, : top_k.shape[1]] = nodes[tile][top_k]
        near_cosines[tile, : top_k.shape[1]] = cosines[
            np.arange(len(top_k))[:, None], top_k
        ]
    is_valid = np.isfinite(near_cosines)
    entries = pa.StructArray.from_arrays(
        [np.float32(1 - near_cosines[is_valid]), near[is_valid]], ["distance", "node"]
    )
    links = list_array(np.concatenate(links), lengths_to_offsets(link_counts))
    return pa.record_batch(
        {
            "node": nodes,
            "links": links,
            "near": list_array(entries, lengths_to_offsets(is_valid.sum(axis=1))),
        }
    )


def _checkpoint_without_stats(rows: DataFrame) -> DataFrame:
    """Drop Spark's size estimate from an already checkpointed DataFrame.

    Joins multiply size estimates and checkpoints propagate them. The estimate's digit count would triple every
    iteration, until query planning takes longer than the search.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.javaRDD(), rows._jdf.schema()),
        spark,
    )


def _compare_candidates(
    candidates: DataFrame, nodes: DataFrame, settings: NeighbourDescentConfig
) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(
                batch["members"].value_lengths().to_numpy() ** 2, PAIR_BATCH_SIZE
            ):
                yield _propose_neighbours(batch["members"][chunk], settings)

    tile_assignments = build_tiles(
        _checkpoint_without_stats(checkpoint(candidates)).withColumn(
            "settled", lit(False)
        ),
        settings.cell_size,
    )
    members = sort_array(collect_list(struct("node", "cell", "vector"))).alias(
        "members"
    )
    tiles = (
        tile_assignments.join(nodes.select("node", "vector"), "node")
        .groupBy("bucket", "tile")
        .agg(members)
    )
    return tiles.select("members").mapInArrow(compare_tiles, NEIGHBOUR_LISTS_SCHEMA)


def _merge_neighbour_lists(
    neighbour_lists: DataFrame, settings: NeighbourDescentConfig
) -> DataFrame:
    """Merge each node's neighbour lists, keeping the best entries and growing the capacity when links fill it."""

    def deduplicate_sorted(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["node"].eqNullSafe(get(entries, i - 1)["node"]),
        )

    merged = neighbour_lists.groupBy("node").agg(
        array_distinct(flatten(collect_list("links"))).alias("links"),
        evaluate_once(
            sort_array(flatten(collect_list("near"))), deduplicate_sorted
        ).alias("near"),
    )
    doublings = greatest(ceil(log2((size("links") + 1) / settings.list_size)), lit(0))
    free_slots = (settings.list_size * F.pow(lit(2), doublings)).cast("int") - size(
        "links"
    )
    return checkpoint(
        merged.withColumn(
            "near", F.slice("near", 1, least(free_slots, lit(settings.list_size)))
        )
    )


def _seed_graph(
    graph: DataFrame, nodes: DataFrame, settings: NeighbourDescentConfig, seed: int
) -> DataFrame:
    """Seed the graph from all LSH partitions each group needs, in multiple passes to bound the shuffle size."""
    nodes = nodes.withColumn("planes", _hyperplane_count(settings))
    max_planes = nodes.agg(F.max("planes")).first()[0] or 0
    partition_counts = [
        partitions_needed(num_planes, settings) for num_planes in range(max_planes + 1)
    ]
    nodes = nodes.withColumn("needed", get(lit(partition_counts), "planes"))
    partitions = range(max(partition_counts))
    for start in partitions[:: settings.seed_partitions]:
        candidates = _seed_meetings(
            nodes, partitions[start : start + settings.seed_partitions], seed
        )
        graph = _merge_neighbour_lists(
            graph.union(_compare_candidates(candidates, nodes, settings)), settings
        )
    return graph


def _count_exact_edges(
    sample: DataFrame, vectors: DataFrame, threshold: float
) -> dict[int, int]:
    """Count the exact links to all `vectors` for each node in a bounded `sample`, omitting nodes with none."""
    sample_broadcast = vectors.sparkSession.sparkContext.broadcast(sample.toArrow())

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_nodes = sample_broadcast.value["node"].to_numpy()
        sample_groups = sample_broadcast.value["group"].to_numpy()
        sample_vectors = sample_broadcast.value["vector"].combine_chunks()
        counts = np.zeros(len(sample_nodes), np.int64)
        for batch in batches:
            groups = batch["group"].to_numpy()
            for group in np.intersect1d(sample_groups, groups):
                sample_idx = np.flatnonzero(sample_groups == group)
                candidates = batch.filter(groups == group)
                sample_matrix = to_unit_vectors(sample_vectors.take(sample_idx))
                candidate_matrix = to_unit_vectors(candidates["vector"]).T
                for chunk in iter_batch_slices(
                    np.full(len(sample_idx), len(candidates)), PAIR_BATCH_SIZE
                ):
                    is_other_node = (
                        sample_nodes[sample_idx[chunk], None]
                        != candidates["node"].to_numpy()
                    )
                    counts[sample_idx[chunk]] += (
                        (sample_matrix[chunk] @ candidate_matrix >= threshold)
                        & is_other_node
                    ).sum(axis=1)
        yield pa.record_batch(
            {"node": sample_nodes[counts > 0], "links": counts[counts > 0]}
        )

    counts = dict(
        vectors.mapInArrow(count_links, "node bigint, links bigint")
        .groupBy("node")
        .sum("links")
        .collect()
    )
    sample_broadcast.unpersist()
    return counts


def _sample_exact_edge_counts(
    nodes: DataFrame, settings: NeighbourDescentConfig
) -> dict[int, int]:
    """Return exact link counts for a sample of linked nodes, as ground truth for the recall audit.

    Isolated nodes say nothing about recall, so the sample grows until it has enough linked nodes or covers all nodes.
    """
    vectors = nodes.select("node", "group", "vector")
    sample_key = deterministic_uniform("node")
    node_count, value_count = vectors.agg(F.count("*"), F.sum(size("vector"))).first()
    counts, coverage = {}, 0.0
    while node_count and coverage < 1 and len(counts) < settings.audit_linked:
        fraction = min(
            max(max(settings.audit_size, 1) / node_count, 3 * coverage),
            AUDIT_VALUES_PER_BATCH / value_count,
        )
        sample = vectors.where(
            (sample_key >= coverage) & (sample_key < coverage + fraction)
        )
        counts |= _count_exact_edges(sample, vectors, settings.threshold)
        coverage += fraction
    return counts


def _audit_recall(
    graph: DataFrame, true_counts: dict[int, int]
) -> tuple[int, float | None]:
    """Return the link count over all lists, and the mean recall of the audited nodes (None if none has links)."""
    audited = when(
        col("node").isin(list(true_counts)),
        struct("node", size("links").alias("found")),
    )
    link_count, found_counts = graph.agg(
        F.sum(size("links")), collect_list(audited)
    ).first()
    recall_sum = sum(min(1, count / true_counts[node]) for node, count in found_counts)
    return link_count or 0, recall_sum / len(true_counts) if true_counts else None


def build_neighbour_graph(
    nodes: DataFrame, settings: NeighbourDescentConfig
) -> tuple[DataFrame, float | None]:
    """Return neighbour lists for `nodes` (`node`, `group`, `group_size`, `vector`) and the audited recall, if known.

    An isolated pair can't be reached through neighbours, and the audit sample may not contain any missed pair. Once
    the descent stalls, the graph is therefore reseeded until no links are added and the audit meets `target_recall`.
    """
    true_counts = _sample_exact_edge_counts(nodes, settings)
    graph = _seed_graph(
        nodes.sparkSession.createDataFrame([], NEIGHBOUR_LISTS_SCHEMA).limit(0),
        nodes,
        settings,
        0,
    )
    (link_count, recall), stalled = _audit_recall(graph, true_counts), False
    for iteration in range(1, settings.max_iterations + 1):
        candidates = _build_candidate_buckets(
            graph, settings, iteration, thorough=recall is not None and recall < 1
        )
        graph = _merge_neighbour_lists(
            graph.union(_compare_candidates(candidates, nodes, settings)), settings
        )
        if stalled:
            graph = _seed_graph(graph, nodes, settings, iteration)
        prev_link_count, (link_count, recall) = link_count, _audit_recall(
            graph, true_counts
        )
        log.info(
            "iteration %d: %d links, audited recall %s",
            iteration,
            link_count // 2,
            recall,
        )
        if (
            stalled
            and link_count == prev_link_count
            and (recall is None or recall >= settings.target_recall)
        ):
            break
        stalled = (
            stalled or link_count - prev_link_count <= settings.tolerance * link_count
        )
    else:
        log.warning(
            "the descent ran out of iterations at an audited recall of %s", recall
        )
    return graph, recall


def _iter_spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges that preserve connectivity, to avoid materializing every pair in a dense cluster."""
    for batch in batches:
        for chunk in iter_batch_slices(
            batch["links"].value_lengths().to_numpy(), PAIR_BATCH_SIZE
        ):
            neighbours, offsets = flatten_values(batch["links"][chunk])
            yield build_star_edges(
                np.repeat(batch["node"][chunk].to_numpy(), np.diff(offsets)), neighbours
            )


def cluster_embeddings(
    vectors: DataFrame,
    settings: NeighbourDescentConfig = NeighbourDescentConfig(),
    within: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall` per row.

    Two rows are linked if their `within` values are equal and non-null and the cosine similarity of their `embedding`s,
    in double precision, meets the threshold. `n_links` counts the other directly linked rows, `component_id` is the
    smallest id in the connected component, and a row is kept if that is its own id. `audited_recall` covers the whole
    search, and is null if no two distinct vectors are linked, since there is nothing to measure it on.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked, nor are vectors of
    different dimensions. Identical vectors are deduplicated for the search; duplicate rows are linked to each other
    and each get an output row. A row with a null id can be linked, but is never kept.
    """
    label = col(within) if within else lit(0)
    vector = col("embedding")
    group = when(
        is_normalizable(vector) & isnotnull(label), xxhash64(label, size(vector))
    )
    rows = vectors.select("vec_id", group.alias("group"), vector.alias("vector"))
    rows = rows.withColumn(
        "node", when(isnotnull("group"), xxhash64("group", "vector"))
    )
    deduplicated = rows.where("node IS NOT NULL").groupBy("node", "group", "vector")
    deduplicated = checkpoint(
        deduplicated.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    group_sizes = checkpoint(
        deduplicated.groupBy("group").agg(F.count("*").alias("group_size"))
    )
    nodes = checkpoint(
        skew_aware_join(deduplicated, group_sizes, "group", "group_size")
    )

    graph, recall = build_neighbour_graph(nodes, settings)
    copy_counts = nodes.select("node", "first", "copies")
    adjacency = graph.select("node", "links").where(size("links") > 0)
    duplicated_nodes = adjacency.join(copy_counts.where("copies > 1"), "node")
    linked_row_counts = adjacency.select("node", size("links").alias("rows")).union(
        duplicated_nodes.select(explode("links"), col("copies") - 1)
    )
    degrees = linked_row_counts.groupBy("node").agg(F.sum("rows").alias("linked"))
    components = with_component_representatives(
        copy_counts, adjacency.mapInArrow(_iter_spanning_edges, EDGES_SCHEMA)
    ).join(degrees, "node", "left")
    component_id = coalesce("leader", "vec_id")
    return skew_aware_join(
        rows.select("vec_id", "node"), checkpoint(components), "node", "copies", "left"
    ).select(
        "vec_id",
        expr("coalesce(copies - 1, 0) + coalesce(linked, 0)").alias("n_links"),
        component_id.cast("bigint").alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )
