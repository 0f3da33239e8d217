import math

import numpy as np
import pytest

from closebook.llm.collisions import SearchConfig
from closebook.llm.embeddings import find_near_duplicates
from tests.llm.support import collect_sorted_by_id, find_connected_components
from tests.support.metrics import steps_run

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_df(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("cell_rows", [2048, 40])
def test_links_and_components_match_brute_force(spark, as_if_large, cell_rows):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((60, 32))
    dense_cluster = centroids[0] + 0.18 * rng.standard_normal((600, 32))
    scattered = centroids[rng.integers(60, size=300)] + 0.25 * rng.standard_normal(
        (300, 32)
    )
    vectors = np.concatenate(
        [dense_cluster, scattered, scattered[:40], 3 * dense_cluster[:5]]
    )
    labels = rng.integers(2, size=len(vectors))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )

    search = SearchConfig(recall=1 - 1e-7, cell_rows=cell_rows)
    rows = collect_sorted_by_id(
        find_near_duplicates(make_embeddings_df(spark, vectors, labels), search=search)
    )
    expected = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert [row.n_links for row in rows] == (adjacency.sum(axis=1) - 1).tolist()
    assert [(r.component_id, r.kept) for r in rows] == [
        (c, c == n) for n, c in expected.items()
    ]


@pytest.mark.parametrize(
    ("cosine", "least", "most"), [(0.9301, 0.995, 1), (0.9299, 0, 0)]
)
def test_high_recall_just_above_threshold_and_no_links_below(
    spark, cosine, least, most
):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.standard_normal((3000, 64)))
    noise = rng.standard_normal((3000, 64))
    orthogonal = normalize_vectors(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )
    vectors = np.concatenate(
        [base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal]
    )
    result = find_near_duplicates(
        make_embeddings_df(spark, vectors, np.zeros(6000, int))
    )
    assert least <= result.agg({"n_links": "avg"}).first()[0] <= most


def test_large_duplicate_cluster_avoids_row_explosion(spark):
    rng, size = np.random.default_rng(2), 20_000
    vectors = rng.standard_normal(16) + 0.01 * rng.standard_normal((size, 16))
    df = make_embeddings_df(spark, vectors, np.zeros(size, int))
    with steps_run(spark) as steps:
        result = find_near_duplicates(df, search=SearchConfig(cell_rows=100))
        assert result.select("n_links", "component_id").distinct().collect() == [
            (size - 1, 0)
        ]
    assert max(step.rows for step in steps) <= 2 * size


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 2.0], None)] * 2
    rows += [([1.0, 2.0], 1), ([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1)]
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], SCHEMA)
    assert collect_sorted_by_id(find_near_duplicates(df)) == [
        (n, 0, n, True) for n in range(len(rows))
    ]


def test_handles_duplicates_null_ids_extreme_magnitudes_and_column_conflicts(spark):
    rows = [(4, [1.0, 2.0], 1)] * 2 + [
        (None, [1e300, 2e300], 1),
        (5, [1e-300, 2e-300], 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    df = df.selectExpr("*", "0 AS node", "0 AS vector", "0 AS kept")
    expected = [(4, 3, 4, True), (4, 3, 4, True), (5, 3, 4, False), (None, 3, 4, False)]
    assert collect_sorted_by_id(find_near_duplicates(df)) == expected
