"""Compare the nearest-neighbour join with a brute-force search."""

import numpy as np
import pytest

from pitchlake.operators import neighbours
from pitchlake.operators.neighbours import find_nearest_neighbours
from pitchlake.scouting.twins import APPROXIMATE_REACH
from pitchlake.sources.scratch import materialize
from tests.support.compare import nulls_last

K = 10


def make_points(vectors, labels=None, scopes=None):
    count = len(vectors)
    ids = [(index // 2 or None, "a" if index % 2 else None) for index in range(count)]
    return list(
        zip(
            ids,
            scopes or [0] * count,
            labels or [None] * count,
            np.asarray(vectors, float).tolist(),
        )
    )


def brute_force_neighbours(points):
    points = sorted(points, key=lambda point: nulls_last(*point[0]))
    vectors = np.array([point[3] for point in points])
    nearest = {}
    for target, scope, label, vector in points:
        distances = np.sqrt(
            sum((vectors[:, axis] - value) ** 2 for axis, value in enumerate(vector))
        )
        order = np.argsort(distances, kind="stable")
        candidates = [
            i
            for i in order
            if points[i][1] == scope and (label is None or points[i][2] != label)
        ]
        nearest |= {
            (target, rank): (points[i][0], distances[i])
            for rank, i in enumerate(candidates[:K], 1)
        }
    return nearest


def search(spark, points, **options):
    schema = "id struct<number: bigint, letter: string>, scope int, label string, vector array<double>"
    points_df = materialize(spark.createDataFrame(points, schema))
    rows = find_nearest_neighbours(points_df, points_df, K, **options).collect()
    nearest = {
        (tuple(row.target), row.rank): (tuple(row.candidate), row.distance)
        for row in rows
    }
    assert len(nearest) == len(rows)
    return nearest


@pytest.mark.parametrize("cell_size", [40, 5000])
def test_exact_search_handles_ties_duplicates_skewed_labels_and_small_scopes(
    spark, cell_size
):
    rng = np.random.default_rng(1)
    random_points = rng.normal(size=(300, 3))
    grid_points = rng.integers(0, 3, size=(150, 3))
    duplicates = np.zeros((250, 3))
    distant_cluster = rng.normal(9, 0.1, size=(100, 3))
    labels = (
        rng.choice([None, "a", "a", "b", "c", "d"], 700).tolist() + ["colony"] * 100
    )
    scopes = [1] * 4 + [2] + [0] * 795
    points = make_points(
        np.vstack([random_points, grid_points, duplicates, distant_cluster]),
        labels,
        scopes,
    )
    assert search(spark, points, cell_size=cell_size) == brute_force_neighbours(points)


def test_exact_search_handles_repeated_splits_on_one_axis(spark):
    values = np.random.default_rng(2).normal(50, 8, size=(2000, 1)).round(2)
    points = make_points(values, [str(index) for index in range(2000)])
    assert search(spark, points, cell_size=24) == brute_force_neighbours(points)


def test_search_terminates_for_identical_points_with_fewer_than_k_candidates(spark):
    points = make_points(np.zeros((60, 2)), ["same"] * 57 + ["other"] * 3)
    assert search(spark, points, cell_size=20) == brute_force_neighbours(points)


def test_approximate_search_probes_fewer_cells_with_high_recall(spark, monkeypatch):
    probe_counts = []
    original_in_blocks = neighbours._in_blocks

    def record_probe_count(probes_df, members_df, cell_size):
        probe_counts.append(probes_df.count())
        return original_in_blocks(probes_df, members_df, cell_size)

    monkeypatch.setattr(neighbours, "_in_blocks", record_probe_count)
    points = make_points(
        np.random.default_rng(3).normal(size=(3000, 7)),
        [str(index) for index in range(3000)],
    )
    exact = brute_force_neighbours(points)
    approximate = search(spark, points, cell_size=32, reach=APPROXIMATE_REACH)

    hits = sum(
        distance <= exact[target, K][1]
        for (target, _), (_, distance) in approximate.items()
    )
    assert hits >= 0.9 * len(exact)
    assert sum(probe_counts) < 0.25 * 3000 * 128


def test_empty_input_returns_no_rows(spark):
    assert search(spark, []) == {}
