from math import inf, nan

import numpy as np
import pytest

from cohortloom.llm import jobs, jobs_sql
from cohortloom.llm.embedding_dedup import (
    find_similar_pairs,
    find_similar_embeddings,
    principal_axes,
)
from tests.helpers import assert_rows, assert_same_table, run_sql
from tests.llm.corpus import sample, label_components

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_dedup(rows):
    keys, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors.astype(np.float32).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = label_components(
        keys.tolist(), keys[np.argwhere(adjacency)].tolist()
    )
    return [
        (key, degree, component_ids[key], component_ids[key] == key)
        for key, degree in zip(keys.tolist(), adjacency.sum(1).tolist())
    ]


def test_job_matches_reference_sql_on_sample_with_near_duplicates(
    spark, frame, tmp_path
):
    rows = sample("embeddings", "vec_id", "embedding", "label")
    rng = np.random.default_rng(0)
    near_duplicates = [
        (-1 - n, (rows[n % 90][1] + rng.normal(size=64) / 45).tolist(), rows[n % 90][2])
        for n in range(400)
    ]
    edge_cases = [
        (9000, None, 1),
        (9001, [0.0] * 64, 1),
        (9002, rows[0][1], None),
        (9003, [nan] * 64, 1),
    ]
    frame(EMBEDDINGS_SCHEMA, rows + near_duplicates + edge_cases).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    expected = run_sql(str(tmp_path), jobs_sql.SIMILAR_EMBEDDINGS)
    assert_same_table(jobs.similar_embeddings(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("block_rows", [60, 4096])
def test_skewed_clusters_match_brute_force_for_any_block_size(
    frame, many_small_tasks, block_rows
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 12)) * np.linspace(3, 0.5, 12)
    points = (
        centroids[np.maximum(rng.integers(-15, 40, 1200), 0)]
        + rng.normal(size=(1200, 12)) * 0.3
    )
    points[::3] = points[0]
    rows = list(
        zip(
            rng.permutation(1200).tolist(),
            points.tolist(),
            (rng.random(1200) < 0.2).astype(int).tolist(),
        )
    )
    result_df = find_similar_embeddings(
        frame(EMBEDDINGS_SCHEMA, rows), within="label", block_rows=block_rows
    )
    assert_rows(result_df.drop("embedding", "label"), brute_force_dedup(rows))


def test_matches_duplicates_and_pairs_at_threshold_but_not_invalid_vectors(frame):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    unmatched_rows = [
        (key, vector, 1) for key, vector in enumerate(invalid_vectors)
    ] + [(20, [1.0, 0.0, 0.0], 1)]
    unmatched_rows += [
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], None),
        (23, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    # The cosine similarity of (4, 3) and (1, 0) is exactly 0.8.
    matched_rows = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, -0.0], 1),
        (30, [4.0, 3.0], 1),
        (32, [3e30, 4e30], 1),
    ]
    result_df = find_similar_embeddings(
        frame(EMBEDDINGS_SCHEMA, unmatched_rows + matched_rows),
        within="label",
        threshold=0.8,
    )
    expected = [
        (31, 2, 30, False),
        (31, 2, 30, False),
        (30, 3, 30, True),
        (32, 1, 30, False),
    ]
    assert_rows(
        result_df.drop("embedding", "label"),
        expected + [(key, 0, key, True) for key, _, _ in unmatched_rows],
    )


def test_first_principal_axis_has_highest_variance(frame):
    points = np.random.default_rng(2).normal(size=(300, 4)) * [0.1, 0.1, 5, 0.1]
    axes = principal_axes(frame("vector array<double>", zip(points.tolist())))
    assert abs(axes[2, 0]) > 0.99
    np.testing.assert_allclose(axes.T @ axes, np.eye(4), atol=1e-12)


@pytest.mark.parametrize("size, threshold", [(1, 0.5), (3, 0.3), (16, 0.8)])
def test_early_pruning_preserves_all_similar_pairs(size, threshold):
    points = np.random.default_rng(3).normal(size=(400, size)) * np.geomspace(
        1, 0.05, size
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    dot_products = points[:250] @ points[250:].T
    left_indices, right_indices, similarities = find_similar_pairs(
        points[:250], points[250:], threshold
    )
    assert np.array_equal(
        np.column_stack([left_indices, right_indices]),
        np.argwhere(dot_products >= threshold),
    )
    np.testing.assert_allclose(similarities, dot_products[left_indices, right_indices])
