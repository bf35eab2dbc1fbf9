from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    reference_connected_components,
    with_conflicting_columns,
)
from textlens.llm import neighbour_descent
from textlens.llm.neighbour_descent import NeighbourDescentConfig, cluster_embeddings


def make_synthetic_vectors() -> list[tuple]:
    """Generate random vectors, borderline pairs, near duplicates, a loose cluster and a chain, some under two labels."""
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((500, 32))
    borderline = base_vectors[:80] + 0.36 * rng.standard_normal((80, 32))
    near_duplicates = base_vectors[100] + 0.05 * rng.standard_normal((150, 32))
    loose_cluster = base_vectors[101] + 0.3 * rng.standard_normal((100, 32))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * base_vectors[102] + np.sin(angles) * base_vectors[103]
    vectors = (
        np.vstack(
            [
                base_vectors,
                borderline,
                near_duplicates,
                loose_cluster,
                3 * chain,
                near_duplicates[:20],
            ]
        )
        .astype(np.float32)
        .tolist()
    )
    return [(i, vector, 0) for i, vector in enumerate(vectors)] + [
        (2000 + i, vector, 1) for i, vector in enumerate(vectors[570:600])
    ]


def make_isolated_pairs(n_pairs: int, n_singletons: int) -> list[tuple]:
    """Generate vector pairs just above the similarity threshold, followed by vectors with no neighbours."""
    vectors = np.random.default_rng(1).standard_normal((2 * n_pairs + n_singletons, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    left = vectors[:n_pairs]
    right = vectors[n_pairs : 2 * n_pairs]
    right -= (right * left).sum(axis=1, keepdims=True) * left
    right[:] = 0.931 * left + np.sqrt(1 - 0.931**2) * right / np.linalg.norm(
        right, axis=1, keepdims=True
    )
    return [
        (i, vector, 0) for i, vector in enumerate(vectors.astype(np.float32).tolist())
    ]


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return [
        (vec_id, degree, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def collect_embedding_groups(vectors, *settings) -> list[tuple]:
    return collect_sorted_rows(
        cluster_embeddings(vectors, *settings),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )


@pytest.mark.parametrize(
    "settings", [NeighbourDescentConfig(), NeighbourDescentConfig(cell_size=30)]
)
def test_degrees_and_components_match_brute_force(spark, settings):
    rows = make_synthetic_vectors()
    assert collect_embedding_groups(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), settings
    ) == brute_force_groups(rows)


def test_descent_improves_on_seed_recall_and_audit_is_accurate(spark):
    vectors = spark.createDataFrame(make_synthetic_vectors(), EMBEDDINGS_SCHEMA)
    true_degrees = np.array(
        [row[1] for row in brute_force_groups(make_synthetic_vectors())]
    )
    low_recall_config = NeighbourDescentConfig(
        seed_partitions=2, seed_cell=2, target_recall=0
    )

    def measure_recall(settings: NeighbourDescentConfig) -> float:
        rows = collect_sorted_rows(
            cluster_embeddings(vectors, settings), "vec_id", "n_links", "audited_recall"
        )
        _, degrees, audited_recall = np.array(rows).T
        recall = (degrees[true_degrees > 0] / true_degrees[true_degrees > 0]).mean()
        assert (degrees <= true_degrees).all() and audited_recall[0] == pytest.approx(
            recall, abs=0.05
        )
        return recall

    seed_recall = measure_recall(replace(low_recall_config, max_iterations=0))
    final_recall = measure_recall(low_recall_config)
    assert seed_recall < 0.8 and final_recall > seed_recall + 0.1
    assert final_recall > 0.95


def test_seeding_alone_finds_isolated_pairs_with_many_hyperplanes(spark):
    vectors = spark.createDataFrame(make_isolated_pairs(1000, 0), EMBEDDINGS_SCHEMA)
    # `seed_cell=1` needs as many hyperplanes as the default cell size would for a label with 128,000 vectors.
    actual = collect_embedding_groups(
        vectors, NeighbourDescentConfig(seed_cell=1, max_iterations=0)
    )
    assert np.mean([row[1] for row in actual]) >= 0.995


def test_audit_sample_grows_to_detect_rare_edges(spark):
    vectors = spark.createDataFrame(make_isolated_pairs(10, 3000), EMBEDDINGS_SCHEMA)
    low_recall_config = NeighbourDescentConfig(
        seed_partitions=2, seed_cell=2, target_recall=0, max_iterations=0, audit_size=16
    )
    degrees, audited_recall = np.array(
        collect_sorted_rows(
            cluster_embeddings(vectors, low_recall_config), "n_links", "audited_recall"
        )
    ).T
    assert 0 < degrees.sum() < 20 and audited_recall[0] == pytest.approx(
        degrees.sum() / 20
    )


def test_reseeds_and_reports_null_recall_when_no_edges_exist(spark):
    vectors = spark.createDataFrame(make_isolated_pairs(0, 50), EMBEDDINGS_SCHEMA)
    with patch.object(
        neighbour_descent, "_seed_meetings", wraps=neighbour_descent._seed_meetings
    ) as seed_spy:
        assert (
            collect_sorted_rows(
                cluster_embeddings(vectors), "n_links", "audited_recall"
            )
            == [(0, None)] * 50
        )
    assert len({call.args[-1] for call in seed_spy.call_args_list}) == 2


def test_isolates_invalid_vectors_and_clusters_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    rows += [
        (22, [1.0, 0.0, 0.0], 0),
        (30, [1e38, 0.0], 0),
        (30, [1e38, 0.0], 0),
        (None, [1e-40, 0.0], 0),
    ]
    rows += [(vec_id, [1.0, 0.0], 0) for vec_id in range(100, 700)]
    actual = collect_embedding_groups(
        with_conflicting_columns(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "kept", "n_links"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22)]
    assert actual[:18] == [
        (None, 602, 30, False),
        *singletons,
        (30, 602, 30, True),
        (30, 602, 30, True),
    ]
    assert actual[18:] == [(vec_id, 602, 30, False) for vec_id in range(100, 700)]


def test_handles_empty_input(spark):
    assert collect_embedding_groups(spark.createDataFrame([], EMBEDDINGS_SCHEMA)) == []
