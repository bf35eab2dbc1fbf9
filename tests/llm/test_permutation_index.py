import numpy as np
import pytest

from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpus import EMBEDDINGS_SCHEMA, with_conflicting_columns
from textlens.llm.permutation_index import (
    PermutationIndex,
    PermutationIndexConfig,
    Pivots,
)
from textlens.llm.vectors import norms_and_unit_vectors


def test_computes_footrule_distance_from_inverted_files():
    pivots, vectors = np.split(
        norms_and_unit_vectors(np.random.default_rng(0).standard_normal((60, 8)))[1], 2
    )
    ranks = np.minimum(np.argsort(np.argsort(-vectors @ pivots.T, axis=1), axis=1), 6)
    index = Pivots(pivots, 6)
    distances = index.footrule(
        index.inverted_files(vectors[:7]), 7, index.inverted_files(vectors), 30
    )
    assert np.array_equal(distances, np.abs(ranks[:7, None] - ranks).sum(axis=2))


@pytest.mark.parametrize("kind", ["unit", "scaled", "crowded"])
def test_recall_against_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    matrix = norms_and_unit_vectors(rng.standard_normal((3000, 48)))[1]
    if kind == "scaled":
        matrix *= rng.lognormal(0, 0.5, (3000, 1))
    if kind == "crowded":
        matrix[::3] = matrix[0] + 0.02 * rng.standard_normal((1000, 48))
    matrix = matrix.astype(np.float32).astype(np.float64)
    vectors = spark.createDataFrame(
        [(i, row, 0) for i, row in enumerate(matrix.tolist())], EMBEDDINGS_SCHEMA
    )
    index = PermutationIndex.build(
        vectors,
        PermutationIndexConfig(segment_rows=1000, shortlist=94, block_queries=25),
    )
    queries = vectors.where("vec_id % 50 = 0")
    result = index.search(queries, 10)
    assert "Cartesian" not in get_query_plan(
        result
    ) and "Broadcast" not in get_query_plan(result)

    actual = np.array(collect_sorted_rows(result)).reshape(60, 10, 4)
    ids = actual[:, :, 2].astype(int)
    dot_products = matrix[::50] @ matrix.T
    dot_products[np.arange(60), np.arange(0, 3000, 50)] = -np.inf
    assert (actual[:, :, 1] == np.arange(1, 11)).all() and (
        np.diff(actual[:, :, 3]) <= 0
    ).all()
    assert np.allclose(
        actual[:, :, 3], np.take_along_axis(dot_products, ids, axis=1), rtol=1e-12
    )
    recall = np.mean(
        [
            np.isin(true_ids, retrieved_ids)
            for true_ids, retrieved_ids in zip(np.argsort(-dot_products)[:, :10], ids)
        ]
    )
    assert recall >= 0.9 and index.recall(queries, result, 10) == pytest.approx(recall)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [(i, vector, None) for i, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 1.0], 0)
    ]
    rows += [
        (10, [1.0, 0.0], 0),
        (10, [1.0, 0.0], 0),
        (11, [-2.0, 1.0], None),
        (12, [3.0, 4.0], 0),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "rank", "score", "query_id"
    )
    actual = collect_sorted_rows(
        PermutationIndex.build(vectors).search(
            vectors.where("vec_id IS NULL OR vec_id <= 10"), 20
        )
    )
    assert actual == [(10, 1, 12, 3.0), (10, 2, 11, -2.0)]


def test_breaks_ties_by_smallest_id(spark):
    vectors = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3], 0) for vec_id in range(900, -1, -1)],
        EMBEDDINGS_SCHEMA,
    )
    index = PermutationIndex.build(
        vectors, PermutationIndexConfig(segment_rows=300, shortlist=20)
    )
    assert collect_sorted_rows(
        index.search(vectors.where("vec_id = 1"), 3), "rank", "vec_id"
    ) == [(1, 0), (2, 2), (3, 3)]


def test_empty_index_returns_no_results(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    query = spark.createDataFrame([(1, [1.0], 0)], EMBEDDINGS_SCHEMA)
    index = PermutationIndex.build(empty_df)
    assert (
        index.search(query, 5).collect() == []
        and index.recall(empty_df, index.search(empty_df, 5), 5) == 1
    )
