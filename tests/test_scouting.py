"""Tests for scouting search parameters, error handling and results that depend on fitted clusters."""

import random
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from pitchlake.functions.columns import MissingColumnsError, upper_case_columns
from pitchlake.scouting.comparisons import comparison_matrix
from pitchlake.scouting.profiles import load_profiles, manager_directory, watchlist
from pitchlake.scouting.report import scouting_report
from pitchlake.scouting.similar_teams import similar_teams
from pitchlake.scouting.twins import (
    NoProfilesError,
    UnknownProfileError,
    find_manager_twins,
    build_searchable_profiles,
    similar_managers,
)
from pitchlake.sources.scratch import materialize
from pitchlake.styles.features import STYLE_FEATURES
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    index_by_key,
    nulls_last,
    select_columns,
    collect_rows,
    drop_columns,
)


def create_profiles_df(spark, rows):
    """Build profiles in the published format from (manager, season, level) rows, setting every feature to level."""
    df = spark.createDataFrame(
        [(team_id, f"Team {team_id}", 12, *row) for team_id, row in enumerate(rows)],
        "team_id bigint, team_name string, matches_played bigint, manager_name string, season string, level double",
    )
    return upper_case_columns(
        df.withColumns({name: col("level") for name in STYLE_FEATURES})
    )


def expected_similar_teams(styles):
    def mean(rows, column):
        non_null_values = [row[column] for row in rows if row[column] is not None]
        return fmean(non_null_values) if non_null_values else None

    def format_label(row):
        return (
            row["team_name"]
            and row["season"]
            and f"{row['team_name']} ({row['season']})"
        )

    teams = [
        row | {"team_label": format_label(row)}
        for row in styles
        if row["matches_played"] > 10
    ]
    output_columns = (
        "team_id",
        "season",
        "team_label",
        "cluster",
        "avg_possession",
        "pressing_intensity",
        "avg_xg",
    )
    for target in teams:
        candidates = []
        for team in teams:
            is_target = team is target or (
                team["team_label"] and team["team_label"] == target["team_label"]
            )
            if team["cluster"] == target["cluster"] and not is_target:
                possession_pair = (team["avg_possession"], target["avg_possession"])
                difference = (
                    None
                    if None in possession_pair
                    else abs(possession_pair[0] - possession_pair[1])
                )
                candidates.append(
                    {column: team[column] for column in output_columns}
                    | {"possession_diff": difference}
                )
        nearest = sorted(
            candidates,
            key=lambda row: nulls_last(
                row["possession_diff"], row["team_id"], row["season"]
            ),
        )[:10]
        for rank, row in enumerate(nearest, 1):
            yield row | {
                "target_team_id": target["team_id"],
                "target_season": target["season"],
                "target_label": target["team_label"],
                "rank": rank,
                "teams_found": len(nearest),
                "group_possession": mean(nearest, "avg_possession"),
                "group_pressing": mean(nearest, "pressing_intensity"),
            }


def test_similar_teams_within_published_clusters(archive):
    assert_same_rows(
        archive.query("similar_teams_search"),
        expected_similar_teams(archive.query("team_styles_build")),
    )


def test_similar_teams_with_ties_duplicate_labels_and_null_possession(spark):
    choose = random.Random(2).choice
    rows = [
        (
            team_id or None,
            season,
            choose([None, "A", "A", "B", f"T{team_id}"]),
            choose([10, 11, 11, 30]),
        )
        + (
            choose([0] * 9 + [1]),
            choose([None, 40.0, 45.0, 50.0, 50.5, 55.0]),
            choose([None, 0.5, 2.0]),
            1.0,
        )
        for team_id in range(60)
        for season in (None, "2020/2021", "2021/2022")
    ]
    styles_df = materialize(
        spark.createDataFrame(
            rows,
            """team_id bigint, season string, team_name string, matches_played bigint, cluster int,
               avg_possession double, pressing_intensity double, avg_xg double""",
        )
    )
    expected = list(expected_similar_teams(collect_rows(styles_df)))
    assert_same_rows(similar_teams(styles_df), expected)
    target_label = "B (2020/2021)"
    assert_same_rows(
        similar_teams(styles_df, target_label),
        [row for row in expected if row["target_label"] == target_label],
    )
    with pytest.raises(UnknownProfileError):
        similar_teams(styles_df, "Nobody (2020/2021)")


def test_approximate_neighbours_are_exact_for_single_cell_index(archive):
    exact_neighbours = drop_columns(
        archive.sql("nearest_profiles"), "target_manager", "manager_name"
    )
    assert_same_rows(archive.query("approx_manager_neighbours"), exact_neighbours)


def test_every_season_of_a_listed_manager_has_a_card(archive):
    listed_managers = {row["manager_name"] for row in archive.sql("manager_directory")}
    styles = index_by_key(archive.query("team_styles_build"), "team_id", "season")
    profiles = [
        row | styles[row["team_id"], row["season"]]
        for row in archive.sql("manager_profiles")
    ]
    cards = archive.query("manager_season_cards")
    assert_same_rows(
        cards,
        select_columns(
            (row for row in profiles if row["manager_name"] in listed_managers),
            *cards[0],
        ),
    )


def test_returns_fewer_than_five_twins_when_one_manager_dominates_top_ten(spark):
    rows = [
        ("Ada", "2020/2021", 0.0),
        ("Ada", "2021/2022", 50.0),
        ("Cy", "2020/2021", 5.5),
        ("Di", "2020/2021", 40.0),
    ]
    published_df = create_profiles_df(
        spark, rows + [("Bo", "2020/2021", float(level)) for level in range(1, 11)]
    )

    def twins(**kwargs):
        return [
            (row.manager_name, row.avg_xg)
            for row in similar_managers(published_df, **kwargs)
            .orderBy("rank")
            .collect()
        ]

    assert twins(manager_name="Ada", season="2020/2021") == [("Bo", 1.0), ("Cy", 5.5)]
    assert twins() == [("Di", 40.0), ("Bo", 10.0), ("Cy", 5.5)]


def test_similar_managers_raises_on_invalid_input(spark):
    published_df = create_profiles_df(
        spark, [("Ada", "2020/2021", 0.0), ("Bo", "2020/2021", 1.0)]
    )
    with pytest.raises(
        MissingColumnsError, match="missing columns: manager_name, team_width"
    ):
        similar_managers(published_df.drop("MANAGER_NAME", "TEAM_WIDTH"))
    with pytest.raises(UnknownProfileError, match="1999/2000"):
        similar_managers(published_df, "Ada", "1999/2000")
    with pytest.raises(NoProfilesError):
        similar_managers(published_df.withColumn("MATCHES_PLAYED", lit(4)), "Ada")


def test_directory_falls_back_to_placeholders_without_real_names(spark):
    rows = [
        (None, "2020/2021", 0.0),
        ("\u00a0\u2003", None, 0.0),
        ("Interim Manager", None, 0.0),
    ]
    published_df = create_profiles_df(spark, rows)
    assert manager_directory(load_profiles(published_df)).orderBy(
        "list_position"
    ).collect() == [
        ("Interim Manager", 1, 1, None),
        ("Team 0 Manager", 2, 1, "2020/2021"),
        ("\u00a0\u2003", 3, 1, None),
    ]


def test_target_without_twins_keeps_its_matrix_rows(spark):
    profiles_df = build_searchable_profiles(
        load_profiles(
            create_profiles_df(spark, [("Ada", "2020/2021", 1.0), ("Ada", None, 3.0)])
        )
    )
    rows = comparison_matrix(find_manager_twins(profiles_df), profiles_df).collect()
    assert sorted(row.target for row in rows) == [-1] * 7 + [1] * 7
    assert {(row.twin_1, row.twin_5) for row in rows} == {(None, None)}


def test_watchlist_matches_names_exactly(spark):
    profiles_df = load_profiles(create_profiles_df(spark, [("Ada", None, 0.0)] * 3))
    assert [
        row.team_id
        for row in watchlist(
            profiles_df, ["Team 1", "Team 1", "team 2", "Nobody"]
        ).collect()
    ] == [1]
    assert watchlist(profiles_df, []).isEmpty()


def test_scouting_report_joins_search_results_styles_and_scaled_profiles(archive):
    twins = index_by_key(archive.sql("manager_similarity_search"), "rank")
    styles = index_by_key(archive.query("team_styles_build"), "team_id", "season")
    scaled = index_by_key(archive.sql("scaled_profiles"), "team_id", "season")
    candidates = [
        row
        for row in archive.sql("manager_profiles")
        if row["profile_id"] == twins[1,]["target_profile_id"]
    ]
    target = min(candidates, key=lambda row: (row["team_id"] is None, row["team_id"]))
    profiles_by_rank = twins | {
        (0,): target | {"similarity_score": 100.0, "distance": 0.0}
    }
    report = group_rows(archive.query("manager_scouting_report"), "rank")
    assert report.keys() == profiles_by_rank.keys()
    labels = [
        "Possession",
        "Passes",
        "Shots",
        "xG",
        "Pressing",
        "Shot Quality",
        "Width",
    ]
    for rank, profile in profiles_by_rank.items():
        key = profile["team_id"], profile["season"]
        (base_row,) = select_columns(
            [profile],
            "team_id",
            "season",
            "team_name",
            "manager_name",
            "similarity_score",
        )
        base_row["style_name"] = styles[key]["style_name"]
        expected = [
            base_row
            | {
                "feature": label,
                "raw_value": styles[key][raw_col],
                "scaled_value": scaled[key][scaled_col],
            }
            for label, (raw_col, scaled_col) in zip(labels, STYLE_FEATURES.items())
        ]
        assert_same_rows(drop_columns(report[rank], "rank", "scaled_gap"), expected)
        assert sum(row["scaled_gap"] ** 2 for row in report[rank]) == pytest.approx(
            profile["distance"] ** 2
        )


def test_scouting_report_for_selected_target_with_and_without_twins(spark):
    styles_df = create_profiles_df(
        spark, [("Ann", "2020/2021", 1.0), ("Bob", "2020/2021", 3.0)]
    )
    styles_df = styles_df.withColumn("STYLE_NAME", lit("Balanced"))
    report = scouting_report(styles_df, "Bob")
    assert report.header.select("style_name", "avg_passes").collect() == [
        ("Balanced", 3.0)
    ]
    assert (
        report.matrix.select("target", "twin_1", "twin_2").collect()
        == [(1.0, -1.0, None)] * 7
    )
    assert scouting_report(styles_df.filter("TEAM_ID = 0")).comparison.count() == 7
    assert scouting_report(styles_df.filter("false")).comparison.isEmpty()
    with pytest.raises(UnknownProfileError):
        scouting_report(styles_df, "Nobody")
