"""Test playing style and role clustering. Labels are learned, so the tests check invariants of any good fit."""

from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from pitchlake.models import Archive
from pitchlake.plans.styles_build import publish_styles
from pitchlake.plans.warehouse import Warehouse
from pitchlake.styles.features import NETWORK_FEATURES, STYLE_FEATURES
from pitchlake.styles.model import StyleModel, fit_styles, score_latest_season
from pitchlake.styles.reports import evaluate_cluster_counts
from pitchlake.styles.roles import ROLE_FEATURES
from tests.support.clustering import (
    assert_good_clustering,
    best_clustering_cost,
    cluster_means,
    squared_distances,
    standardise_features,
)
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    index_by_key,
    select_columns,
    drop_columns,
)

KEY = ("team_id", "season")
STYLE_NAMES = {
    0: "Balanced",
    1: "Counter-Attacking/ Direct Playing",
    2: "Slow-Tempo Positional Teams",
    3: "High-Possession Dominators",
}


def column_means(rows, columns):
    non_null_values = {
        name: [row[name] for row in rows if row[name] is not None] for name in columns
    }
    return {
        name: fmean(values) if values else None
        for name, values in non_null_values.items()
    }


def assert_style_names_follow_rules(rows, vectors):
    labels = [row["cluster"] for row in rows]
    assert_good_clustering(vectors, labels, 4)
    assert all(row["style_name"] == STYLE_NAMES[row["cluster"]] for row in rows)
    centroids = {
        label: dict(zip(STYLE_FEATURES, mean))
        for label, mean in cluster_means(vectors, labels).items()
    }
    assert max(centroids, key=lambda label: centroids[label]["avg_possession"]) == 3
    assert max([0, 1, 2], key=lambda label: centroids[label]["avg_shot_quality"]) == 1
    assert centroids[2]["avg_passes"] <= centroids[0]["avg_passes"]


def create_features_df(spark, rows):
    """Build team-season features from (season, level) pairs, setting every feature to the row's level."""
    rows_with_ids = [(team_id, *row) for team_id, row in enumerate(rows)]
    df = spark.createDataFrame(
        rows_with_ids, "team_id bigint, season string, level double"
    )
    return df.select(*KEY, *(col("level").alias(name) for name in STYLE_FEATURES))


def test_team_styles_add_well_fitted_named_clusters_to_features(archive):
    styles = archive.query("team_styles_build")
    assert_same_rows(
        drop_columns(styles, "manager_name", "cluster", "style_name"),
        archive.sql("team_season_features"),
    )
    assert_same_rows(
        select_columns(styles, *KEY, "manager_name"),
        select_columns(archive.sql("manager_profiles"), *KEY, "manager_name"),
    )
    assert_style_names_follow_rules(
        styles, standardise_features(styles, STYLE_FEATURES)
    )


def test_publish_overwrites_table_with_upper_case_columns_and_reports_row_counts(
    spark, sample
):
    warehouse = Warehouse.temporary(spark)
    warehouse.publish("team_styles", spark.range(3))
    result = publish_styles(Archive(spark, sample.folder), warehouse)
    styles = sample.query("team_styles_build")
    assert warehouse.table("team_styles").columns == [
        name.upper() for name in styles[0]
    ]
    assert result.rows_written == len(styles)
    assert result.cluster_sizes == {
        cluster: len(rows) for (cluster,), rows in group_rows(styles, "cluster").items()
    }


def test_cluster_summary_matches_published_clusters(archive):
    expected = [
        {"cluster": cluster, "style_name": STYLE_NAMES[cluster], "profiles": len(rows)}
        | column_means(rows, STYLE_FEATURES)
        for (cluster,), rows in group_rows(
            archive.query("team_styles_build"), "cluster"
        ).items()
    ]
    assert_same_rows(archive.query("style_cluster_summary"), expected)


def test_network_summary_reports_cluster_share_per_season(archive):
    styles = archive.query("team_styles_build")
    styles_by_season = group_rows(styles, "season")
    expected = [
        {
            "season": season,
            "cluster": cluster,
            "style_name": STYLE_NAMES[cluster],
            "teams": len(rows),
        }
        | {"season_share": len(rows) / len(styles_by_season[season,])}
        | column_means(rows, NETWORK_FEATURES)
        for (season, cluster), rows in group_rows(styles, "season", "cluster").items()
    ]
    assert_same_rows(archive.query("style_network_summary"), expected)


def test_transitions_compare_consecutive_seasons(archive):
    styles = index_by_key(archive.query("team_styles_build"), *KEY)
    vectors = dict(
        zip(styles, standardise_features(list(styles.values()), STYLE_FEATURES))
    )
    managers = index_by_key(archive.sql("team_season_managers"), *KEY)
    expected = []
    for team_id, season in (key for key in styles if None not in key):
        current_key = (team_id, season)
        previous_key = (team_id, f"{int(season[:4]) - 1}/{season[:4]}")
        if previous_key in styles:
            manager_ids = {
                managers[current_key]["manager_id"],
                managers[previous_key]["manager_id"],
            }
            expected.append(
                {
                    "team_id": team_id,
                    "season": season,
                    "previous_season": previous_key[1],
                    "style_name": styles[current_key]["style_name"],
                    "previous_style": styles[previous_key]["style_name"],
                    "style_changed": styles[current_key]["cluster"]
                    != styles[previous_key]["cluster"],
                    "shift": float(
                        np.linalg.norm(vectors[current_key] - vectors[previous_key])
                    ),
                    "manager_changed": (
                        None if None in manager_ids else len(manager_ids) == 2
                    ),
                }
            )
    assert_same_rows(archive.query("style_transitions"), expected)


def test_clustering_cost_is_near_optimal_for_every_k(archive):
    vectors = standardise_features(archive.sql("team_season_features"), STYLE_FEATURES)
    rows = archive.query("style_count_selection")
    assert sorted(row["k"] for row in rows) == list(range(2, 9))
    for row in rows:
        assert row["profiles"] == len(vectors) and row["smallest_cluster"] >= 1
        assert 0 < row["cost"] <= 1.1 * best_clustering_cost(vectors, row["k"])
        assert 0 < row["silhouette"] < 1


def test_silhouette_matches_manual_calculation_and_requires_k_below_distinct_profile_count(
    spark,
):
    levels = [0.0, 1.0, 1.0, 10.0]
    (row,) = evaluate_cluster_counts(
        create_features_df(spark, [("2020/2021", level) for level in levels])
    ).collect()
    silhouette_scores = [(100 - 1) / 100, (81 - 0.5) / 81, (81 - 0.5) / 81, 0]
    expected_cost = len(STYLE_FEATURES) * (2 / 3) / np.var(levels)
    assert tuple(row) == pytest.approx(
        (2, 4, 1, expected_cost, fmean(silhouette_scores))
    )


def test_latest_season_is_scored_with_model_trained_on_earlier_seasons(archive):
    features = [row for row in archive.sql("team_season_features") if row["season"]]
    predictions = index_by_key(archive.query("style_new_season_scoring"), *KEY)
    assert len(predictions) == len(features)
    rows = [row | predictions[row["team_id"], row["season"]] for row in features]
    latest_season = max(row["season"] for row in rows)
    assert all(row["is_new"] == (row["season"] == latest_season) for row in rows)

    train_rows = [row for row in rows if not row["is_new"]]
    assert_style_names_follow_rules(
        train_rows, standardise_features(train_rows, STYLE_FEATURES)
    )
    centroids = cluster_means(
        standardise_features(train_rows, STYLE_FEATURES),
        [row["cluster"] for row in train_rows],
    )
    sq_distances = squared_distances(
        standardise_features(rows, STYLE_FEATURES, train_rows),
        np.array(list(centroids.values())),
    )
    assert [row["cluster"] for row in rows] == sq_distances.argmin(axis=1).tolist()
    assert [row["distance"] for row in rows] == pytest.approx(
        np.sqrt(sq_distances.min(axis=1))
    )


def test_latest_season_does_not_affect_centroids(spark, tmp_path):
    train_rows = [("2020/2021", level) for level in (1.0, 2.0, 4.0, 8.0, 9.0)]
    for name, level in {"calm": 3.0, "wild": 1000.0}.items():
        score_latest_season(
            create_features_df(spark, [*train_rows, ("2021/2022", level)]),
            str(tmp_path / name),
        )
    baseline, outlier = (
        StyleModel.load(spark, str(tmp_path / name)) for name in ("calm", "wild")
    )
    np.testing.assert_allclose(
        [style.centre for style in baseline.styles],
        [style.centre for style in outlier.styles],
    )


def test_single_season_has_no_training_data(spark, tmp_path):
    predictions_df = score_latest_season(
        create_features_df(spark, [("2020/2021", 1.0), (None, 2.0)]), str(tmp_path)
    )
    assert predictions_df.collect() == [(0, "2020/2021", True, None, None, None)]


def test_two_distinct_profiles_get_the_two_highest_priority_style_names(spark):
    styles_df, _ = fit_styles(
        create_features_df(spark, [(None, 1.0), (None, 1.0), (None, 7.0)])
    )
    assert {(row.avg_possession, row.cluster) for row in styles_df.collect()} == {
        (7.0, 3),
        (1.0, 1),
    }


def test_player_role_clusters_are_numbered_by_descending_size(archive):
    key_columns = ("player_id", "team_id", "season", "competition_id")
    players = index_by_key(archive.query("player_season_aggregates"), *key_columns)
    roles = index_by_key(archive.query("player_role_clusters"), *key_columns)
    assert players.keys() == roles.keys()
    vectors = standardise_features([players[key] for key in roles], ROLE_FEATURES)
    labels = [row["cluster"] for row in roles.values()]
    assert_good_clustering(vectors, labels, 4)
    assert np.all(np.diff(np.bincount(labels)) <= 0)
    centroids = cluster_means(vectors, labels)
    distances = [
        np.linalg.norm(vector - centroids[label])
        for vector, label in zip(vectors, labels)
    ]
    assert [row["distance"] for row in roles.values()] == pytest.approx(distances)
