"""Tests for the inverted multi-index and embedding deduplication, checked against brute force."""

import numpy as np
import pytest

from tests.llm.support import create_df_with_extra_columns, brute_force_components
from tests.support.rows import create_df, collect_rows
from tidegate.llm.embedding_dedup import mark_similar_vectors, measure_recall
from tidegate.llm.multi_index import MultiIndex, l2_normalise_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_vectors(n_vectors, n_clusters, noise):
    """Return rows clustered around random centroids and their ground-truth adjacency matrix."""
    rng = np.random.default_rng(6)
    cluster_ids = np.maximum(rng.integers(-n_clusters // 2, n_clusters, n_vectors), 0)
    vectors = l2_normalise_rows(rng.standard_normal((n_clusters, 33)))[cluster_ids]
    vectors += noise * rng.standard_normal(vectors.shape)
    vectors[-20:] = vectors[:20]
    labels = rng.integers(2, size=n_vectors)
    adjacency = (l2_normalise_rows(vectors) @ l2_normalise_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return list(zip(range(n_vectors), vectors.tolist(), labels.tolist())), adjacency


def test_cells_are_probed_nearest_first():
    rng = np.random.default_rng(1)
    left_codebook, right_codebook = rng.standard_normal((2, 6, 3))
    vectors = rng.standard_normal((20, 6))
    centroids = np.array(
        [[*left, *right] for left in left_codebook for right in right_codebook]
    )
    cells_by_distance = np.argsort(np.linalg.norm(vectors[:, None] - centroids, axis=2))
    for n_probes in (4, 36):
        probed_cells = np.column_stack(
            list(
                MultiIndex([left_codebook, right_codebook], n_probes).traverse(vectors)
            )
        )
        assert (probed_cells == cells_by_distance[:, :n_probes]).all()


def test_tight_clusters_match_brute_force_when_split_into_tiles(spark):
    rows, adjacency = make_clustered_vectors(600, 150, noise=0.004)
    marked_df = mark_similar_vectors(
        create_df(spark, VECTORS_SCHEMA, rows), cell_rows=16, tile_rows=16
    )
    actual = collect_rows(marked_df.orderBy("vec_id"))
    assert [row["n_links"] for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row["component_id"] for row in actual] == brute_force_components(
        600, lambda a, b: adjacency[a, b]
    )
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


def test_recall_near_similarity_threshold(spark):
    rows, adjacency = make_clustered_vectors(3000, 900, noise=0.025)
    marked_df = mark_similar_vectors(
        create_df(spark, VECTORS_SCHEMA, rows), cell_rows=4, sample_rows=1000
    )
    actual_degrees = np.array(
        [row["n_links"] for row in collect_rows(marked_df.orderBy("vec_id"))]
    )
    true_degrees = adjacency.sum(axis=1)
    assert (actual_degrees <= true_degrees).all()
    assert actual_degrees.sum() >= 0.95 * true_degrees.sum()
    assert (
        actual_degrees[true_degrees < 10].sum()
        >= 0.95 * true_degrees[true_degrees < 10].sum()
    )
    assert measure_recall(marked_df) == pytest.approx(
        actual_degrees[::100].sum() / true_degrees[::100].sum()
    )


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
        ([1.0] * 50_000, 1),
        ([-1.0, 0.0], 1),
    ]
    duplicates = [
        (50, [1e300, 0.0]),
        (50, [1e300, 0.0]),
        (51, [1e-300, -0.0]),
        (None, [1.0, 0.01]),
    ]
    rows = [(i, *row) for i, row in enumerate(singletons)] + [
        (*row, 1) for row in duplicates
    ]
    marked_rows = collect_rows(
        mark_similar_vectors(
            create_df_with_extra_columns(
                spark, VECTORS_SCHEMA, rows, "vector", "n_links"
            )
        )
    )
    actual = [
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in marked_rows
    ]
    expected = [(i, 0, i, True) for i in range(len(singletons))]
    expected += [
        (50, 3, 50, True),
        (50, 3, 50, False),
        (51, 3, 50, False),
        (None, 3, 50, False),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input(spark):
    assert not collect_rows(mark_similar_vectors(create_df(spark, VECTORS_SCHEMA, [])))
