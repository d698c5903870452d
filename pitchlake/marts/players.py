"""Player statistics per match and per season.

Events are aggregated by id first; names and dates are then joined onto the much smaller result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_first

from pitchlake.functions.columns import alias_columns, asc_nulls_last
from pitchlake.functions.dates import date_to_season
from pitchlake.operators.joins import lookup_join

PROGRESSIVE_DISTANCE = 10
MIN_MATCHES_PER_SEASON = 3
MINUTES_PER_MATCH = 90

PLAYER_MATCH_KEY = ("match_id", "team_id", "player_id")
PLAYER_SEASON_KEY = ("player_id", "team_id", "season", "competition_id")

MATCH_MEASURES = {
    "passes_attempted": "count_if(event_type_name = 'Pass')",
    "passes_completed": "count_if(event_type_name = 'Pass' AND is_pass_successful)",
    "total_shots": "count_if(event_type_name = 'Shot')",
    "total_xg": "coalesce(sum(shot_xg), 0)",
    "total_goals": "count_if(is_goal)",
    "dribbles_attempted": "count_if(event_type_name = 'Dribble')",
    "dribbles_completed": "count_if(is_dribble_complete)",
    # Counts any event that advances the ball far enough and is not a failed pass, including carries and shots.
    "progressive_passes": (
        f"count_if(is_pass_successful AND end_location_x - location_x > {PROGRESSIVE_DISTANCE})"
    ),
    "counterpressures": "count_if(counterpress)",
}


def _per_match(measure: str) -> str:
    return f"round(try_divide(sum({measure}), count(match_id)), 2)"


def _percentage_sql(numerator: str, denominator: str) -> str:
    return f"round(try_divide(sum({numerator}), sum({denominator})) * 100, 2)"


# A player has one row per match and team, so the row count equals the distinct match count.
SEASON_MEASURES = {
    "matches_played": "count(match_id)",
    "total_minutes_estimated": f"count(match_id) * {MINUTES_PER_MATCH}",
    "total_passes_attempted": "sum(passes_attempted)",
    "total_passes_completed": "sum(passes_completed)",
    "pass_completion_pct": _percentage_sql("passes_completed", "passes_attempted"),
    "total_progressive_passes": "sum(progressive_passes)",
    "progressive_passes_per_match": _per_match("progressive_passes"),
    "total_shots": "sum(total_shots)",
    "total_goals": "sum(total_goals)",
    "total_xg": "sum(total_xg)",
    "goals_minus_xg": "round(sum(total_goals) - sum(total_xg), 2)",
    "shots_per_match": _per_match("total_shots"),
    "goals_per_match": _per_match("total_goals"),
    "xg_per_match": _per_match("total_xg"),
    "shot_conversion_pct": _percentage_sql("total_goals", "total_shots"),
    "xg_per_shot": "round(try_divide(sum(total_xg), sum(total_shots)), 3)",
    "total_dribbles_attempted": "sum(dribbles_attempted)",
    "total_dribbles_completed": "sum(dribbles_completed)",
    "dribble_success_pct": _percentage_sql("dribbles_completed", "dribbles_attempted"),
    "dribbles_completed_per_match": _per_match("dribbles_completed"),
    "total_counterpressures": "sum(counterpressures)",
    "counterpressures_per_match": _per_match("counterpressures"),
}


def player_match_totals(distinct_events: DataFrame) -> DataFrame:
    """Aggregate `MATCH_MEASURES` by match, team and player id. Also supports streaming DataFrames."""
    player_events = distinct_events.filter("player_id IS NOT NULL")
    return player_events.groupBy(*PLAYER_MATCH_KEY).agg(
        *alias_columns(**MATCH_MEASURES)
    )


def player_match_stats(
    match_totals: DataFrame, matches: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build the player-match mart by joining match dates and player and team names onto the totals."""
    totals_with_date = lookup_join(
        match_totals, matches.select("match_id", "match_date"), ["match_id"]
    )
    return _with_names(totals_with_date, players, teams).select(
        *PLAYER_MATCH_KEY, "match_date", "player_name", "team_name", *MATCH_MEASURES
    )


def player_season_totals(match_totals: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute season totals and rates by player, team and competition, dropping groups with too few matches."""
    match_seasons = matches.select(
        "match_id",
        "competition_id",
        *alias_columns(season=date_to_season("match_date")),
    )
    return (
        lookup_join(match_totals, match_seasons, ["match_id"])
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(*alias_columns(**SEASON_MEASURES))
        .filter(f"matches_played >= {MIN_MATCHES_PER_SEASON}")
    )


def player_season_aggregates(
    season_totals: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Build the player-season mart by joining player and team names onto the season totals."""
    return _with_names(season_totals, players, teams).select(
        "player_id",
        "player_name",
        "team_id",
        "team_name",
        "season",
        "competition_id",
        *SEASON_MEASURES,
    )


def sort_for_presentation(player_seasons: DataFrame) -> DataFrame:
    """Sort by season (nulls first), then goals, both descending. The stored mart skips this global sort."""
    return player_seasons.orderBy(
        desc_nulls_first("season"),
        desc("total_goals"),
        *asc_nulls_last(*PLAYER_SEASON_KEY),
    )


def _with_names(df: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    df = lookup_join(df, players.select("player_id", "player_name"), ["player_id"])
    return lookup_join(df, teams.select("team_id", "team_name"), ["team_id"])
