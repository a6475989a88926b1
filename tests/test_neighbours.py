import random
from math import inf

import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortloom.operators.centroids import CentroidCells
from cohortloom.operators.kdtree import KdTree
from cohortloom.operators.matching import match_nearest
from cohortloom.operators.neighbours import nearest_neighbours
from tests.helpers import assert_rows, shuffled_rows


def generate_points_with_ties(size, dimensions):
    """Generate random points, of which a third are identical and another third lie on a coarse grid."""
    points = np.random.default_rng(6).normal(size=(size, dimensions))
    points[::3] = 0.25
    points[1::3] = np.floor(points[1::3] * 2)
    return points


def search(frame, points, k, **options):
    """Run a k-NN search, validate each pair, and return the actual and brute-force distances by row and rank."""
    df = frame("id long, v array<double>", enumerate(points.tolist()))
    pairs = (
        nearest_neighbours(df, "id", "v", k, **options)
        .toPandas()
        .sort_values(["id", "rank"])
    )
    exact_distances = np.array(
        [np.linalg.norm(points - point, axis=1) for point in points]
    )
    np.fill_diagonal(exact_distances, np.inf)
    max_rank = min(k, len(points) - 1)
    assert pairs["rank"].tolist() == list(range(1, max_rank + 1)) * len(points)
    assert not pairs.duplicated(["id", "neighbour_id"]).any()
    np.testing.assert_allclose(
        pairs["distance"],
        exact_distances[pairs["id"], pairs["neighbour_id"]],
        atol=1e-12,
    )
    return (
        pairs["distance"].to_numpy().reshape(len(points), max_rank),
        np.sort(exact_distances, axis=1)[:, :max_rank],
    )


@pytest.mark.parametrize("size, k", [(1, 5), (4, 5), (300, 50), (6000, 5)])
def test_nearest_neighbours_match_brute_force(frame, size, k):
    actual, exact = search(frame, generate_points_with_ties(size, 4), k)
    np.testing.assert_allclose(actual, exact, atol=1e-12)


def test_slack_bounds_approximation_error(frame):
    actual, exact = search(frame, generate_points_with_ties(5000, 12), 5, slack=1.0)
    assert (actual <= 2 * exact + 1e-12).all()
    assert (actual <= exact[:, -1:] + 1e-12).mean() > 0.9


def test_rows_are_shuffled_once_per_region_regardless_of_cells_probed(
    spark, frame, monkeypatch
):
    points = np.random.default_rng(5).normal(size=(20_000, 8))
    df = frame("id long, v array<double>", enumerate(points.tolist()))
    neighbours = []
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    n_shuffled = shuffled_rows(
        spark, lambda: neighbours.extend(nearest_neighbours(df, "id", "v", 5).collect())
    )
    # Each row is shuffled once to its own cell, then at most once to and once from each of the two regions.
    assert n_shuffled <= 5 * len(points)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 64)
    assert_rows(nearest_neighbours(df, "id", "v", 5), neighbours)


def test_empty_input_returns_no_neighbours(frame):
    assert (
        nearest_neighbours(frame("id long, v array<double>", []), "id", "v", 3).count()
        == 0
    )


def test_kdtree_splits_duplicate_points_evenly_without_probing_other_leaves():
    points = np.zeros((4096, 3))
    salts = np.random.default_rng(7).permutation(4096)
    tree = KdTree(points, salts, leaf_size=64)
    leaf_ids = tree.locate(points, salts)
    assert set(np.bincount(leaf_ids)) == {64}
    assert len(tree.reach(points, np.zeros(4096), leaf_ids)[0]) == 0


def test_centroid_cells_split_duplicate_points_without_probing_other_cells():
    points = generate_points_with_ties(4096, 3)
    salts = np.random.default_rng(7).permutation(4096)
    cells = CentroidCells(points, salts, cell_size=64)
    cell_ids = cells.locate(points, salts)
    assert np.bincount(cell_ids).max() < 4 * 64
    assert len(cells.reach(points[:1], np.zeros(1), cell_ids[0])[0]) == 0


def test_case_control_matching_equals_brute_force(frame):
    rng = random.Random(8)
    strata = ["hot"] * 9 + ["a", "b", None]
    values = [*map(float, range(700)), inf, None]
    rows = [
        (
            f"p{n}",
            rng.choice(strata),
            rng.choice([1, 1, 1, 0, None]),
            rng.choice(values),
        )
        for n in range(1500)
    ]
    rows.append(("alone", "c", 1, 5.0))
    valid_rows = [row for row in rows if row[1] and row[3] not in (inf, None)]

    def find_control(stratum, value):
        candidates = [
            (abs(v - value), key)
            for key, s, treated, v in valid_rows
            if s == stratum and treated == 0
        ]
        return min(candidates, default=(None, None))[::-1]

    df = frame("id string, stratum string, treated int, v double", rows)
    matches = match_nearest(
        df, "id", is_case=col("treated") == 1, strata=["stratum"], value="v"
    )
    assert_rows(
        matches,
        [
            (key, *find_control(stratum, v))
            for key, stratum, treated, v in valid_rows
            if treated == 1
        ],
    )
