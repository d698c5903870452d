"""Test season-level tables on a few hand-written matches against manually calculated expected values."""

from datetime import date

import pytest

from tests.support.compare import nulls_last
from tests.support.records import START, event, match, sheet, side

GOAL = {"outcome": {"name": "Goal"}}
FAILED = {"outcome": {"name": "Out"}}


def values(rows, *columns):
    return sorted(
        (tuple(row[column] for column in columns) for row in rows),
        key=lambda row: nulls_last(*row),
    )


def september_date(day):
    return f"2023-09-{day:02d}"


def make_possession_events(match_id, home_seconds):
    return [
        event("Duel", match_id, duration=float(home_seconds)),
        event("Duel", match_id, team=20, player=200, duration=100.0 - home_seconds),
    ]


def make_match_with_manager(match_id, home_id, manager_id, team_name=None, **fields):
    return match(
        match_id,
        home_team=side(
            "home",
            home_id,
            team_name,
            [{"id": manager_id, "name": f"Coach {manager_id}"}],
        ),
        **fields,
    )


def test_player_season_requires_three_matches_and_division_by_zero_returns_null(
    archive_of,
):
    events = [event(match_id=1), event(match_id=2), event(match_id=3, passing=FAILED)]
    events += [
        event("Shot", 1, shot=GOAL | {"xg": 0.25}),
        event("Shot", 2, shot={"xg": 0.125}),
    ]
    events += [event(match_id=match_id, player=101) for match_id in (1, 2, None)]
    (row,) = archive_of(
        raw_events=events, raw_matches=[match(match_id) for match_id in (1, 2, 3)]
    ).query("player_season_aggregates")
    expected = {
        "player_id": 100,
        "season": "2023/2024",
        "competition_id": None,
        "total_minutes_estimated": 270,
        "pass_completion_pct": 66.67,
        "goals_minus_xg": 0.63,
        "shots_per_match": 0.67,
        "xg_per_match": 0.13,
        "shot_conversion_pct": 50.0,
        "xg_per_shot": 0.188,
        "dribble_success_pct": None,
    }
    assert {name: row[name] for name in expected} == expected


def test_profile_requires_five_matches_and_averages_per_match_ratios(archive_of):
    matches = [
        match(match_id, away=20 if match_id < 5 else 30) for match_id in range(1, 6)
    ]
    events = [
        event("Shot", 1, shot={"xg": 0.5}),
        *(event("Shot", 2, shot={"xg": 0.125}) for _ in range(4)),
    ]
    for passer, x in [(100, 10.0), (101, 40.0)]:
        events += [
            event(player=passer, location=[x, 5.0], passing={"recipient": {"id": 102}})
            for _ in range(3)
        ]
    events += make_possession_events(1, 75) + make_possession_events(2, 0)
    (row,) = archive_of(raw_events=events, raw_matches=matches).query(
        "team_season_features"
    )
    expected = {
        "team_id": 10,
        "matches_played": 5,
        "avg_possession": 37.5,
        "avg_passes": 3.0,
        "avg_shot_quality": 0.3125,
        "passing_intensity": 0.08,
        "unique_passers": 2,
        "avg_connection_strength": 3.0,
        "team_width": pytest.approx(450**0.5),
        "team_depth": 0.0,
    }
    assert {name: row[name] for name in expected} == expected


def test_same_day_matches_are_sequential_in_trend_but_excluded_from_prematch_features(
    archive_of,
):
    match_specs = {
        1: (1, 10),
        2: (2, 20),
        3: (2, 60),
        4: (3, None),
        5: (4, 30),
        6: (5, 90),
    }
    matches = [
        match(match_id, date=september_date(day))
        for match_id, (day, _) in match_specs.items()
    ]
    events = [
        row
        for match_id, (_, share) in match_specs.items()
        if share
        for row in make_possession_events(match_id, share)
    ]
    archive = archive_of(
        raw_events=events,
        raw_matches=[*matches, match(7, date="2024-08-01"), match(8, date=None)],
    )

    def query_home_team(query_name, *columns):
        return values(
            [row for row in archive.query(query_name) if row["team_id"] == 10],
            "match_id",
            *columns,
        )

    assert query_home_team(
        "possession_trend", "match_number", "moving_avg", "season_avg_to_date"
    ) == [
        (1, 1, 10, 10),
        (2, 2, 15, 15),
        (3, 3, 30, 30),
        (4, 4, 30, 30),
        (5, 5, 30, 30),
        (6, 6, 50, 42),
        (7, 1, None, None),
    ]
    assert query_home_team(
        "prematch_feature_store", "prior_matches", "avg_possession"
    ) == [
        (1, 0, None),
        (2, 1, 10),
        (3, 1, 10),
        (4, 3, 30),
        (5, 4, 30),
        (6, 5, 30),
        (7, 0, None),
    ]


def test_tied_possession_goes_to_lowest_team_id_and_counts_only_its_actions(archive_of):
    def make_event(event_type, timestamp, x, **fields):
        return event(
            event_type,
            possession=1,
            timestamp=timestamp,
            location=[x, 0.0],
            duration=1.5,
            **fields,
        )

    shot = make_event("Shot", None, 100.0, shot={"xg": 0.5})
    events = [
        make_event("Pass", "00:00:02", 30.0),
        shot,
        shot,
        *(make_event("Pass", "00:00:01", 5.0, team=20) for _ in range(2)),
    ]
    rows = archive_of(
        raw_events=[*events, event(possession=2, team=None), event()]
    ).query("possession_sequences")
    assert values(rows, *rows[0]) == [
        (1, 1, 10, 4, 6, 1, 1, 0.5, 30, 100),
        (1, 2, None, 1, 0, 0, 0, 0, None, None),
    ]


def test_returning_manager_starts_new_spell_and_null_manager_is_ignored(archive_of):
    matches = [
        make_match_with_manager(day, 10, manager_id, date=september_date(day))
        for day, manager_id in enumerate([1, None, 1, 2, 1], 1)
    ]
    rows = archive_of(raw_matches=matches).query("manager_spells")
    assert values(
        rows,
        "spell_number",
        "manager_id",
        "valid_from",
        "valid_to",
        "matches",
        "is_current",
    ) == [
        (1, 1, date(2023, 9, 1), date(2023, 9, 4), 2, False),
        (2, 2, date(2023, 9, 4), date(2023, 9, 5), 1, False),
        (3, 1, date(2023, 9, 5), None, 1, True),
    ]


def test_tied_teams_share_rank_and_goals_scored_break_goal_difference_ties(archive_of):
    results = [
        (1, 2, (2, 1)),
        (3, 4, (2, 1)),
        (5, 6, (1, 0)),
        (2, 6, (0, 0)),
        (4, 1, (9, None)),
    ]
    rows = archive_of(
        raw_matches=[
            match(match_id, *result) for match_id, result in enumerate(results)
        ]
    ).query("league_standings")
    assert values(rows, "rank", "team_id", "played", "points") == [
        (1, 1, 1, 3),
        (1, 3, 1, 3),
        (3, 5, 1, 3),
        (4, 2, 2, 1),
        (5, 6, 2, 1),
        (6, 4, 1, 0),
    ]


def test_requests_match_exact_names_and_ambiguous_name_resolves_to_lowest_team_id(
    archive_of,
):
    teams = {1: "United", 2: "United", 3: "Rovers"}
    matches = [
        make_match_with_manager(10 * team_id + n, team_id, team_id, name, away=99 + n)
        for team_id, name in teams.items()
        for n in range(5)
    ]
    requested_teams = [
        (1, "Rovers"),
        (1, "Rovers"),
        (2, "United"),
        (3, "rovers"),
        (4, None),
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": START,
            "team_name": name,
            "season": "2023/2024",
        }
        for n, name in requested_teams
    ]
    rows = archive_of(raw_matches=matches, scouting_requests=requests).query(
        "scouting_request_answers"
    )
    assert values(rows, "request_id", "status", "team_id", "twins", "best_score") == [
        (1, "found", 3, ["Coach 1", "Coach 2"], 100),
        (2, "ambiguous", 1, ["Coach 2", "Coach 3"], 100),
        (3, "not_found", None, None, None),
        (4, "not_found", None, None, None),
    ]


def test_score_reconciliation_excludes_shootout_goals_and_duplicates(archive_of):
    goal = event("Shot", player=None, period=None, shot=GOAL)
    events = [
        goal,
        goal,
        event("Shot", period=5, shot=GOAL),
        event("Shot", team=20, shot=GOAL),
    ]
    archive = archive_of(
        raw_events=events,
        raw_matches=[match(1), match(2, score=(None, 0)), match(None)],
    )
    assert values(
        archive.query("score_reconciliation"),
        "match_id",
        "side",
        "shootout_goals",
        "status",
    ) == [
        (1, "away", 0, "differs"),
        (1, "home", 1, "agrees"),
        (2, "away", 0, "no_events"),
        (2, "home", 0, "no_score"),
    ]


def test_lineup_reconciliation_combines_all_lineups_for_a_team(archive_of):
    lineups = [sheet(players=(1, 2)), sheet(players=(1, 3, 4), position=None)]
    events = [event(player=player_id) for player_id in (1, 3, 3, 5, None)] + [
        event(team=20, player=1)
    ]
    rows = archive_of(raw_events=events + events, raw_lineups=lineups).query(
        "lineup_reconciliation"
    )
    assert values(rows, "team_id", "player_id", "event_count", "problem") == [
        (10, 2, 0, "fielded_without_events"),
        (10, 3, 2, "unused_with_events"),
        (10, 5, 1, "not_listed"),
        (20, 1, 1, "not_listed"),
    ]
