"""Test quantiles, kernel density estimates, sketches and projections against exact NumPy or SQL results."""

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows, run_sql
from textlens.operators import distributions, frequencies, projection, sketches
from textlens.plans import sql
from textlens.plans.ngrams import jobs as ngrams
from textlens.plans.vectors import jobs as vectors


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def size_values(data_dir: str, *group_cols: str) -> dict[tuple, np.ndarray]:
    values = run_sql(data_dir, sql.load_statement("size_values")).to_pandas()
    return {
        key: np.sort(group["value"].to_numpy())
        for key, group in values.groupby([*group_cols, "feature"])
    }


def assert_kde_matches_reference(
    curves_df, samples: dict[tuple, np.ndarray], group_cols: list[str]
) -> None:
    curves_by_key = dict(
        list(
            curves_df.toPandas()
            .sort_values("grid_point")
            .groupby([*group_cols, "feature"])
        )
    )
    assert set(curves_by_key) == {
        key for key, sample in samples.items() if sample[0] < sample[-1]
    }
    for key, curve in curves_by_key.items():
        sample = samples[key]
        bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
        grid = np.linspace(sample[0] - 3 * bandwidth, sample[-1] + 3 * bandwidth, 100)
        expected = (
            np.exp(-(((grid[:, None] - sample) / bandwidth) ** 2) / 2).mean(axis=1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        assert np.allclose(curve["bandwidth"], bandwidth) and np.allclose(
            curve["x"], grid
        )
        assert np.abs(curve["density"] - expected).max() <= 0.001 * expected.max()


def assert_pca_projection(points: np.ndarray, matrix: np.ndarray) -> None:
    variances = np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False)[
        :2
    ] ** 2 / len(matrix)
    assert np.allclose(points.var(axis=0), variances, rtol=0.001)
    assert np.allclose(points.mean(axis=0), 0, atol=1e-9)


def test_quantiles_are_exact_for_skewed_and_tightly_clustered_values(spark):
    rng = np.random.default_rng(0)
    samples = {
        "hot": np.concatenate([np.full(700, 5.0), rng.lognormal(1, 2, 1301)]),
        "crowded": 1000 + rng.random(500) / 100,
        "two": np.array([0.0, 1e9]),
        "one": np.array([3.0]),
    }
    rows = [
        (name, float(value)) for name, sample in samples.items() for value in sample
    ]
    counts = distributions.value_counts(
        spark.createDataFrame(rows, "name string, size double"), ["size"], ["name"]
    )
    probabilities = {"least": 0.0, "q30": 0.3, "median": 0.5, "q99": 0.99, "most": 1.0}
    actual = {
        name: values
        for name, *values in collect_sorted_rows(
            distributions.compute_exact_quantiles(counts, probabilities),
            "name",
            *probabilities,
        )
    }
    for name, sample in samples.items():
        assert actual[name] == pytest.approx(
            np.quantile(sample, list(probabilities.values())), rel=1e-12
        )


def test_approx_vocabulary_size_is_within_five_percent(spark, data_dir):
    statement = """
        SELECT master_tree, count(DISTINCT (split, pk_id)), count(w1), count(DISTINCT $unicode_lower(w1)),
            count(DISTINCT $unicode_lower(w1) || ' ' || $unicode_lower(w2))
        FROM (
            SELECT master_tree, split, pk_id, unnest(tokens) AS w1, unnest(tokens[2:] || [NULL]) AS w2
            FROM (SELECT *, $treebank_tokens(body) AS tokens FROM letter_files WHERE body IS NOT NULL)
        ) GROUP BY ALL
    """
    reference_rows = run_sql(data_dir, sql.complete(statement)).to_pylist()
    expected = {origin: counts for origin, *counts in map(dict.values, reference_rows)}
    actual = {
        origin: counts
        for origin, *counts in ngrams.approx_vocabulary_size(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for origin, counts in actual.items():
        assert counts[:2] == expected[origin][:2]
        assert counts[2:] == pytest.approx(expected[origin][2:], rel=0.05)


def assert_heavy_hitters(
    estimates: list, exact_counts: dict[tuple, int], inverse_support: int
) -> None:
    total = sum(exact_counts.values())
    assert {row.total for row in estimates} == {total}
    assert {(row.w1, row.w2) for row in estimates} >= {
        bigram
        for bigram, count in exact_counts.items()
        if count * inverse_support >= total
    }
    for row in estimates:
        assert (
            abs(row.estimate - exact_counts[row.w1, row.w2])
            <= total / inverse_support / 2
            <= exact_counts[row.w1, row.w2]
        )


def test_frequent_bigrams_with_full_sketches_and_empty_partitions(
    spark, many_partitions
):
    ids_df = spark.range(0, 30_000, 1, 3)
    texts_df = ids_df.selectExpr(
        "concat_ws(' ', 'dear', int(sqrt(id % 90)), id, id * 7) AS body"
    )
    exact_counts = {
        (w1, w2): count
        for w1, w2, count in frequencies.count_bigrams(texts_df).collect()
    }
    assert_heavy_hitters(
        sketches.estimate_frequent_bigrams(texts_df, 50).collect(), exact_counts, 50
    )


def test_invalid_embeddings_get_null_coordinates(spark, odd_dir):
    projected = collect_sorted_rows(vectors.embedding_projection(spark, odd_dir))
    assert [row[2:] for row in projected[4:]] == [(None, None)] * 6
    assert projected[1][2:] == projected[2][2:]
    assert_pca_projection(
        np.array([row[2:] for row in projected[:4]]),
        np.array([[1, 0, 0], [3, 1, 0], [3, 1, 0], [0, 5, 1]]),
    )


@pytest.mark.parametrize(
    ("arrays", "spread"),
    [
        ([[1e6 + step, 1e6 + 2 * step] for step in range(3)], [5**0.5, 0, 5**0.5]),
        ([[1.0], [3.0]], [1, 1]),
        ([[0.1, 0.7]] * 3, [0, 0, 0]),
        ([[2.0, 3.0]], [0]),
    ],
)
def test_missing_principal_component_projects_to_zero(spark, arrays, spread):
    df = spark.createDataFrame(list(enumerate(arrays)), "id int, vector array<double>")
    projected = collect_sorted_rows(projection.project_array_column(df, "vector"))
    assert [abs(x) for _, x, _ in projected] == pytest.approx(spread, abs=1e-6)
    assert {y for _, _, y in projected} == {0}
