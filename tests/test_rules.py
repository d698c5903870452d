"""Test error-prone modelling rules against small sets of hand-written records."""

from datetime import date

import pytest

from pitchlake.functions.dates import parse_iso_date, previous_season, date_to_season
from pitchlake.star.dimensions import dim_referee, dim_stadium
from tests.support.compare import assert_same_rows, index_by_key, nulls_last
from tests.support.records import event, match


def values(rows, *columns):
    return sorted((tuple(row[column] for column in columns) for row in rows), key=repr)


def test_iso_date_parsing_is_strict_and_seasons_start_in_august(spark):
    date_strings = [
        "2022-07-31",
        "2022-08-01",
        "2023-02-29",
        "2022-8-1",
        "2022-08-01 ",
        "2022",
        None,
    ]
    dates_df = spark.createDataFrame(zip(date_strings), "text string").select(
        parse_iso_date("text").alias("day")
    )
    rows = (
        dates_df.withColumn("season", date_to_season("day"))
        .withColumn("before", previous_season("season"))
        .collect()
    )
    assert rows[:2] == [
        (date(2022, 7, 31), "2021/2022", "2020/2021"),
        (date(2022, 8, 1), "2022/2023", "2021/2022"),
    ]
    assert set(rows[2:]) == {(None, None, None)}


@pytest.mark.parametrize("dimension", [dim_referee, dim_stadium])
def test_missing_source_column_returns_empty_dimension_with_same_schema(
    rough, dimension
):
    empty_df = dimension(rough.read("raw_matches").drop("referee", "stadium"))
    assert empty_df.isEmpty()
    assert empty_df.dtypes == dimension(rough.read("raw_matches")).dtypes


def test_first_non_null_struct_determines_end_location_and_foul_type(archive_of):
    events = [
        event(
            id="a",
            passing={},
            carry={"end_location": [1.0, 2.0]},
            foul_committed={},
            foul_won={},
        ),
        event(
            id="b",
            carry={"end_location": [3.0]},
            shot={"end_location": [4.0, 5.0]},
            foul_won={},
        ),
        event(id="c", shot={"end_location": [4.0, 5.0, 6.0]}, location=[]),
    ]
    facts = archive_of(raw_events=events).query("fact_events")
    assert values(
        facts, "event_id", "end_location_x", "end_location_y", "foul_type"
    ) == [
        ("a", None, None, None),
        ("b", 3.0, None, "Foul Won"),
        ("c", 4.0, 5.0, None),
    ]


def test_same_value_in_different_type_fields_gets_distinct_surrogate_keys(archive_of):
    events = [
        event(type={"id": 5, "name": "X"}),
        event(type=None, duel={"type": {"id": 5, "name": "X"}}),
    ]
    assert (
        len(
            index_by_key(
                archive_of(raw_events=events).query("dim_event_type"), "event_type_sk"
            )
        )
        == 2
    )


def test_player_stats_drop_duplicates_keep_revisions_and_count_progressive_carries(
    archive_of,
):
    shot = event("Shot", shot={"xg": 0.25, "outcome": {"name": "Goal"}}, period=5)
    carries = [
        event("Carry", location=[50.0, 0.0], carry={"end_location": [end_x, 0.0]})
        for end_x in (60.0, 60.5)
    ]
    events = [
        shot,
        shot | {"off_camera": True},
        shot | {"shot": {"xg": 0.5}},
        *carries,
        event(player=None),
    ]
    stats = archive_of(raw_events=events).query("player_match_stats")
    assert values(
        stats, "total_shots", "total_xg", "total_goals", "progressive_passes"
    ) == [(2, 0.75, 1, 1)]


def test_possession_includes_unattributed_time_and_null_score_is_loss_for_both_teams(
    archive_of,
):
    events = [
        event(duration=1.0),
        event(team=20, player=None, duration=1.5),
        event(duration=0.5, possession_team=None),
    ]
    stats = archive_of(
        raw_events=events, raw_matches=[match(score=(None, 0)), match(2)]
    ).query("team_match_stats")
    assert values(
        stats, "match_id", "team_id", "match_result", "total_passes", "possession_pct"
    ) == [
        (1, 10, "Loss", 2, 33.33),
        (1, 20, "Loss", None, 50.0),
        (2, 10, "Win", None, None),
        (2, 20, "Loss", None, None),
    ]


def test_network_edges_require_three_passes_and_fan_out_for_player_in_two_teams(
    archive_of,
):
    def make_passes(count, passer, recipient, team=10):
        fields = {"passing": {"recipient": {"id": recipient}}, "location": [8.0, 8.0]}
        return [event(team=team, player=passer, **fields) for _ in range(count)]

    events = (
        make_passes(3, 1, 2)
        + make_passes(2, 2, 1)
        + make_passes(2, 3, 9)
        + make_passes(1, 3, None, team=20)
    )
    edges = archive_of(raw_events=events).query("passing_network")
    assert values(
        edges, "passer_player_id", "recipient_player_id", "pass_count", "recipient_x"
    ) == [
        (1, 2, 3, 8.0),
        (3, 9, 4, None),
    ]


def test_listing_returns_full_mart_sorted_by_season_and_goals_desc_nulls_first(rough):
    listing = rough.query("player_season_listing")
    assert_same_rows(listing, rough.sql("player_season_aggregates"))
    sort_keys = [nulls_last(row["season"], row["total_goals"]) for row in listing]
    assert sort_keys == sorted(sort_keys, reverse=True)
