"""Reconciliation of events against match records and lineups."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.marts.players import PLAYER_MATCH_KEY
from pitchlake.marts.staging import unpivot_match_sides
from pitchlake.operators.joins import lookup_join

SHOOTOUT_PERIOD = 5

SCORE_STATUS = """CASE WHEN score IS NULL THEN 'no_score'
                       WHEN has_events IS NULL THEN 'no_events'
                       WHEN score = event_goals THEN 'agrees' ELSE 'differs' END"""

LINEUP_PROBLEM = """CASE WHEN fielded IS NULL THEN 'not_listed'
                         WHEN NOT fielded AND event_count > 0 THEN 'unused_with_events'
                         WHEN fielded AND event_count = 0 THEN 'fielded_without_events' END"""


def reconcile_scores(distinct_events: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each side's recorded score with its goal events. Shoot-out goals do not count towards the score."""
    goals = (
        distinct_events.filter("is_goal")
        .groupBy("match_id", "team_id")
        .agg(
            *alias_columns(
                event_goals=f"count_if(NOT period <=> {SHOOTOUT_PERIOD})",
                shootout_goals=f"count_if(period = {SHOOTOUT_PERIOD})",
            )
        )
    )
    matches_with_events = (
        distinct_events.select("match_id")
        .distinct()
        .select("*", *alias_columns(has_events="true"))
    )
    sides = unpivot_match_sides(
        lookup_join(
            matches.filter("match_id IS NOT NULL"), matches_with_events, ["match_id"]
        )
    )
    sides_with_goals = lookup_join(sides, goals, ["match_id", "team_id"]).fillna(
        0, ["event_goals", "shootout_goals"]
    )
    return sides_with_goals.select(
        "match_id",
        "side",
        "team_id",
        *alias_columns(recorded_score="score"),
        "event_goals",
        "shootout_goals",
        *alias_columns(status=SCORE_STATUS),
    )


def reconcile_lineups(distinct_events: DataFrame, fact_lineups: DataFrame) -> DataFrame:
    """Return the players whose events and lineup records disagree on whether they played."""
    player_records = union_all(
        [
            distinct_events.select(*PLAYER_MATCH_KEY),
            fact_lineups.select(*PLAYER_MATCH_KEY, "is_starter"),
        ]
    )
    return (
        player_records.dropna(subset=list(PLAYER_MATCH_KEY))
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(
            *alias_columns(
                event_count="count_if(is_starter IS NULL)",
                fielded="bool_or(is_starter)",
            )
        )
        .select(
            *PLAYER_MATCH_KEY, "event_count", *alias_columns(problem=LINEUP_PROBLEM)
        )
        .filter("problem IS NOT NULL")
    )
