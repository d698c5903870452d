"""Tests for feature standardisation and k-means clustering."""

import numpy as np
import pytest

from pitchlake.operators.kmeans import ConvergenceError, fit_kmeans
from pitchlake.operators.scaling import Scaler, standardise
from pitchlake.sources.scratch import materialize
from tests.support.clustering import (
    assert_good_clustering,
    clustering_cost,
    squared_distances,
)


def create_points_df(spark, vectors):
    rows = list(enumerate(np.asarray(vectors, float).tolist()))
    return materialize(spark.createDataFrame(rows, "id bigint, vector array<double>"))


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark, tmp_path):
    training_df = spark.createDataFrame(
        [(None, 0.1), (4.0, 0.1), (4.0, 0.1), (0.0, 0.1)], "a double, b double"
    )
    scaled_df, scaler = standardise(training_df, ["a", "b"])
    assert sorted(row.vector for row in scaled_df.collect()) == [
        [-1, 0],
        [-1, 0],
        [1, 0],
        [1, 0],
    ]

    scaler.save(spark, str(tmp_path))
    unseen_df = spark.createDataFrame([(8.0, 1.1)], "a double, b double")
    assert unseen_df.select(Scaler.load(spark, str(tmp_path)).vector()).first()[
        0
    ] == pytest.approx([3, 1])


def test_fit_uses_all_rows_when_input_exceeds_block_size(spark):
    rng = np.random.default_rng(1)
    blobs = rng.normal(size=(6000, 4)) + rng.choice([-2.0, 0.0, 2.0], size=(6000, 1))
    vectors = np.vstack([blobs, [[150.0, 0, 0, 0]]])
    model = fit_kmeans(create_points_df(spark, vectors), ["id"], [4], block_rows=300)[4]

    labels = squared_distances(vectors, model.centres).argmin(axis=1).tolist()
    assert_good_clustering(vectors, labels, 4)
    assert model.sizes.tolist() == np.bincount(labels).tolist()
    assert model.sizes.min() == 1
    assert model.costs.sum() == pytest.approx(clustering_cost(vectors, labels))


def test_centres_are_independent_of_partitioning(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(20_000, 3))
        + rng.normal(0, 3, size=(5, 3))[rng.integers(5, size=20_000)]
    )
    points_df = create_points_df(spark, vectors)
    first, second = (
        fit_kmeans(materialize(points_df.repartition(count)), ["id"], [3, 5])
        for count in (1, 7)
    )
    for k in (3, 5):
        np.testing.assert_allclose(first[k].centres, second[k].centres)
    assert_good_clustering(
        vectors, squared_distances(vectors, first[5].centres).argmin(axis=1).tolist(), 5
    )


def test_fit_raises_when_not_converged(spark):
    points_df = create_points_df(spark, np.random.default_rng(3).normal(size=(400, 3)))
    with pytest.raises(ConvergenceError):
        fit_kmeans(points_df, ["id"], [4], block_rows=50, max_passes=1)


def test_fewer_than_k_distinct_vectors_form_one_cluster_each(spark):
    points_df = create_points_df(
        spark, [[0.1, 0.7]] * 500 + [[0.1, 0.6]] + [[0.2, 0.7]] * 2
    )
    assert sorted(fit_kmeans(points_df, ["id"], [4], block_rows=5)[4].sizes) == [
        1,
        2,
        500,
    ]


def test_empty_input_returns_no_models(spark):
    assert fit_kmeans(create_points_df(spark, []), ["id"], [4]) == {}
