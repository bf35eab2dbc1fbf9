"""Maximum inner product search with a permutation index (Chávez et al., 2008; Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots. Vectors with similar rankings, as measured by Spearman's
footrule, are likely to be close. The index is partitioned into segments of bounded size, each with one posting list per
pivot, so dense clusters of vectors cannot cause task skew. Queries are joined to the segments in blocks, scan the
posting lists of their own pivots, and rerank the top candidates by exact inner product.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from textlens.llm.batches import list_array, lengths_to_offsets, cache_per_worker
from textlens.llm.sampling import bounded_sample
from textlens.llm.vectors import (
    to_unit_vectors,
    is_normalizable,
    norms_and_unit_vectors,
    matrix,
)
from textlens.operators.ranking import top_n_per_group
from textlens.session import checkpoint

# A sampled vector above this cosine similarity to an existing pivot adds no information to the ranking.
REDUNDANT_COSINE = 0.95
QUERY_BATCH_SIZE = 512
SEARCH_RESULTS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PermutationIndexConfig:
    pivots: int = 1024
    # Number of distinct vectors sampled for pivot selection.
    sample_size: int = 4096
    # Number of nearest pivots used to represent a vector.
    prefix: int = 96
    segment_rows: int = 4096
    # Number of candidates reranked per query in each segment.
    shortlist: int = 384
    # Target number of queries in each block that is joined to a segment.
    block_queries: int = 16_384


class Pivots:
    """Encodes pivot rankings as weights: `prefix` for the nearest pivot, down to 1, and 0 for all other pivots.

    The footrule distance between two rankings is the sum of their absolute weight differences. This equals a constant
    minus twice the sum of the minimum weights of their shared pivots, so only those pivots' posting lists are needed.
    """

    def __init__(self, rows: np.ndarray, prefix: int):
        self.rows = rows
        self.prefix = min(prefix, len(rows))
        self.farthest = self.prefix * (self.prefix + 1)
        postings = self.inverted_files(rows)
        distances = np.sort(
            self.footrule(postings, len(rows), postings, len(rows)), axis=None
        )
        unique_distances, first_indices = np.unique(distances, return_index=True)
        # Lookup from footrule distance to cosine, calibrated on the pivots themselves. Decreases with distance.
        self.cosine_at = np.interp(
            np.arange(self.farthest + 1),
            unique_distances,
            -np.sort(-rows @ rows.T, axis=None)[first_indices],
        )

    def inverted_files(self, unit_vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Build one posting list per pivot: vector indices (`holders`) and their `weights`, delimited by `offsets`."""
        nearest_pivots = np.argsort(-unit_vectors @ self.rows.T, axis=1)[
            :, : self.prefix
        ].ravel()
        vector_indices, ranks = np.divmod(
            np.argsort(nearest_pivots, kind="stable").astype(np.int32), self.prefix
        )
        offsets = lengths_to_offsets(
            np.bincount(nearest_pivots, minlength=len(self.rows))
        ).astype(np.int32)
        return {
            "offsets": offsets,
            "holders": vector_indices,
            "weights": self.prefix - ranks,
        }

    def footrule(
        self,
        query_postings: dict,
        query_count: int,
        vector_postings: dict,
        vector_count: int,
    ) -> np.ndarray:
        overlap = np.zeros(query_count * vector_count, np.int32)
        for pivot in np.flatnonzero(np.diff(query_postings["offsets"])):
            query_slice, vector_slice = (
                slice(*postings["offsets"][pivot : pivot + 2])
                for postings in (query_postings, vector_postings)
            )
            pair_indices = (
                query_postings["holders"][query_slice, None].astype(np.intp)
                * vector_count
                + vector_postings["holders"][vector_slice]
            )
            overlap[pair_indices] += np.minimum.outer(
                query_postings["weights"][query_slice],
                vector_postings["weights"][vector_slice],
            )
        return self.farthest - 2 * overlap.reshape(query_count, vector_count)


def _select_farthest_first_pivots(
    sample: pa.Array, dimension: int, num_pivots: int
) -> np.ndarray:
    """Select pivots by farthest-first traversal, padding with random unit vectors if the sample lacks diversity."""
    pivots = norms_and_unit_vectors(
        np.random.default_rng(0).standard_normal((num_pivots, dimension))
    )[1]
    if len(sample):
        candidates = to_unit_vectors(sample)
        max_similarity = np.full(len(sample), -1.0)
        for i in range(num_pivots):
            if max_similarity.min() > REDUNDANT_COSINE:
                break
            pivots[i] = candidates[max_similarity.argmin()]
            max_similarity = np.maximum(max_similarity, candidates @ pivots[i])
    return pivots


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(
        isnotnull("vec_id") & is_normalizable(col("embedding"))
    )
    return valid_vectors.select(col("vec_id").cast("bigint"), "embedding")


def _pack_vector_blocks(vectors: DataFrame, num_blocks: int, name: str) -> DataFrame:
    """Deduplicate by id and hash-partition into up to `num_blocks` rows (`<name>_number`, `<name>`), each sorted by id."""
    block_col = f"{name}_number"
    partitioned = vectors.withColumn(
        block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    ).repartition(block_col)
    deduplicated = partitioned.groupBy(block_col, "vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return deduplicated.groupBy(block_col).agg(
        sort_array(collect_list(struct("vec_id", "embedding"))).alias(name)
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to `k` largest values, breaking ties by lowest index."""
    threshold = np.partition(values, -k)[-k] if k < len(values) else -np.inf
    candidates = np.flatnonzero(values >= threshold)
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


@dataclass(frozen=True)
class PermutationIndex:
    settings: PermutationIndexConfig
    pivots: np.ndarray
    segments: DataFrame
    segment_count: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        config: PermutationIndexConfig = PermutationIndexConfig(),
    ) -> "PermutationIndex":
        """Build an index over the valid rows of `vectors` (`vec_id`, `embedding`).

        Rows with a null id are skipped, as are vectors that are null or zero, contain null or non-finite components,
        or differ from the most common dimension. For duplicate ids, the vector that sorts first is kept.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        dimension_counts = valid_vectors.groupBy(
            size("embedding").alias("width")
        ).count()
        dimension, row_count = dimension_counts.orderBy(
            desc("count"), "width"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.where(size("embedding") == dimension)
        sample = bounded_sample(
            valid_vectors.select("embedding").distinct(), config.sample_size
        ).toArrow()
        pivot_vectors = _select_farthest_first_pivots(
            sample["embedding"].combine_chunks(), dimension, config.pivots
        )
        get_pivots = cache_per_worker(
            vectors.sparkSession, Pivots, pivot_vectors, config.prefix
        )

        @arrow_udf("offsets array<int>, holders array<int>, weights array<int>")
        def build_postings(segments: pa.Array) -> pa.Array:
            segment_postings = [
                get_pivots().inverted_files(to_unit_vectors(segment.values))
                for segment in segments
            ]
            fields = {
                name: [postings[name] for postings in segment_postings]
                for name in ("offsets", "holders", "weights")
            }
            arrays = [
                list_array(
                    np.concatenate(chunks), lengths_to_offsets(list(map(len, chunks)))
                )
                for chunks in fields.values()
            ]
            return pa.StructArray.from_arrays(arrays, list(fields))

        segment_count = math.ceil(row_count / config.segment_rows) or 1
        segments = _pack_vector_blocks(
            valid_vectors, segment_count, "segment"
        ).withColumn("files", build_postings("segment.embedding"))
        return cls(config, pivot_vectors, checkpoint(segments), segment_count)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score` (exact inner product).

        Queries (`vec_id`, `embedding`) are filtered and deduplicated like indexed rows, and never match their own id.
        Ties are broken by smallest id. With fewer than `k` candidates, all are returned; an empty index yields no rows.
        """
        get_pivots = cache_per_worker(
            queries.sparkSession, Pivots, self.pivots, self.settings.prefix
        )

        def estimate_by_footrule(
            query_vectors: np.ndarray,
            segment_vectors: np.ndarray,
            postings: pa.StructScalar,
        ) -> np.ndarray:
            """Estimate scores from footrule distance. Rankings ignore magnitude, so scale by each vector's norm."""
            query_postings = get_pivots().inverted_files(
                norms_and_unit_vectors(query_vectors)[1]
            )
            segment_postings = {
                name: postings[name].values.to_numpy() for name in query_postings
            }
            distances = get_pivots().footrule(
                query_postings,
                len(query_vectors),
                segment_postings,
                len(segment_vectors),
            )
            return (
                get_pivots().cosine_at[distances]
                * norms_and_unit_vectors(segment_vectors)[0]
            )

        return self._nearest(queries, k, estimate_by_footrule)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run an exact brute-force search, with the same rules and output schema as `search`."""
        return self._nearest(
            queries,
            k,
            lambda query_vectors, segment_vectors, postings: query_vectors
            @ segment_vectors.T,
        )

    def recall(
        self, queries: DataFrame, results: DataFrame, k: int, sample_size: int = 256
    ) -> float:
        """Compute recall@k of `results` against exact search, over a sample of `sample_size` queries."""
        ground_truth = self.search_exactly(
            bounded_sample(_filter_valid_vectors(queries), sample_size), k
        ).select("query_id", "vec_id")
        joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
        return joined.agg(
            coalesce(avg(isnotnull("rank").cast("double")), lit(1.0))
        ).first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, estimate_scores: Callable
    ) -> DataFrame:
        num_candidates = max(self.settings.shortlist, 2 * k)

        def rerank(
            block: pa.StructArray, segment: pa.StructArray, postings: pa.StructScalar
        ) -> pa.RecordBatch:
            query_vectors = matrix(block.field("embedding"))
            segment_vectors = matrix(segment.field("embedding"))
            ids = segment.field("vec_id").to_numpy()
            estimates = estimate_scores(query_vectors, segment_vectors, postings)
            results = []
            for query_id, query, query_estimates in zip(
                block.field("vec_id").to_numpy(), query_vectors, estimates
            ):
                candidates = np.sort(_top_k_indices(query_estimates, num_candidates))
                candidates = candidates[ids[candidates] != query_id]
                scores = (segment_vectors[candidates] * query).sum(axis=1)
                top_k = _top_k_indices(scores, k)
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
            return pa.record_batch(
                list(map(np.concatenate, zip(*results))),
                ["query_id", "vec_id", "score"],
            )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair in (pair for batch in batches for pair in batch.to_struct_array()):
                block = pair["block"].values
                for start in range(0, len(block), QUERY_BATCH_SIZE):
                    yield rerank(
                        block.slice(start, QUERY_BATCH_SIZE),
                        pair["segment"].values,
                        pair["files"],
                    )

        valid_queries = _filter_valid_vectors(queries).where(
            size("embedding") == self.pivots.shape[1]
        )
        block_count = (
            math.ceil(valid_queries.count() / self.settings.block_queries) or 1
        )
        segment_numbers, block_numbers = (
            sequence(lit(0), lit(n - 1)) for n in (self.segment_count, block_count)
        )
        blocks = _pack_vector_blocks(valid_queries, block_count, "block").withColumn(
            "segment_number", explode(segment_numbers)
        )
        segments = self.segments.withColumn("block_number", explode(block_numbers))
        segment_results = segments.join(
            blocks.hint("merge"), ["segment_number", "block_number"]
        ).mapInArrow(search_partition, SEARCH_RESULTS_SCHEMA)
        ranked = top_n_per_group(
            segment_results, ["query_id"], [desc("score"), "vec_id"], k
        )
        return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")
