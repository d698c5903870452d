"""Team-level match statistics."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.dates import date_to_season
from pitchlake.marts.players import MATCH_MEASURES
from pitchlake.marts.staging import unpivot_match_sides
from pitchlake.operators.joins import lookup_join
from pitchlake.star.dimensions import SIDES

TEAM_SEASON_KEY = ("team_id", "season")

# At team level, `passes` counts only completed passes and `pressures` counts only counterpressures.
TEAM_MEASURES = {
    "xg": MATCH_MEASURES["total_xg"],
    "goals": MATCH_MEASURES["total_goals"],
    "passes": MATCH_MEASURES["passes_completed"],
    "shots": MATCH_MEASURES["total_shots"],
    "pressures": MATCH_MEASURES["counterpressures"],
}

# A null score falls through to 'Loss' for both teams.
MATCH_RESULT = """CASE WHEN score > opponent_score THEN 'Win'
                       WHEN score = opponent_score THEN 'Draw' ELSE 'Loss' END"""


def match_totals(distinct_events: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the `home_` and `away_` team measures and possession percentages to each staged match.

    Team measures and possession time are aggregated in a single scan of the events. A side's measures are
    null if none of its players has an event; possession is null if the match has no event with a duration.
    """
    partial_totals = distinct_events.groupBy(
        "match_id",
        "possession_team_id",
        *alias_columns(acting_team_id="if(player_id IS NULL, NULL, team_id)"),
    ).agg(*alias_columns(seconds="sum(duration)", **TEAM_MEASURES))

    agg_exprs = {}
    for side in SIDES:
        for measure in TEAM_MEASURES:
            agg_exprs[f"{side}_{measure}"] = (
                f"sum({measure}) FILTER (WHERE acting_team_id = {side}_team_id)"
            )
        possession_seconds = f"coalesce(sum(seconds) FILTER (WHERE possession_team_id = {side}_team_id), 0)"
        agg_exprs[f"{side}_possession"] = (
            f"round(try_divide({possession_seconds}, sum(seconds)) * 100, 2)"
        )

    match_teams = matches.select("match_id", "home_team_id", "away_team_id")
    per_match = (
        lookup_join(partial_totals, match_teams, ["match_id"])
        .groupBy("match_id")
        .agg(*alias_columns(**agg_exprs))
    )
    return matches.join(per_match, "match_id", "left")


def team_match_stats(totals: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the team-match mart: two rows per match with result, xG, passes, pressures and possession."""
    sides = lookup_join(
        unpivot_match_sides(totals), teams.select("team_id", "team_name"), ["team_id"]
    )
    return sides.select(
        "match_id",
        "team_id",
        "match_date",
        "team_name",
        "opponent_team_id",
        *alias_columns(
            match_result=MATCH_RESULT,
            total_team_xg="xg",
            total_team_goals="goals",
            opponent_xg="opponent_xg",
            xg_difference="xg - opponent_xg",
            total_passes="passes",
            total_shots="shots",
            total_pressures="pressures",
            possession_pct="possession",
        ),
    )


def dated_team_matches(team_match_stats: DataFrame) -> DataFrame:
    """Drop rows with a null key or date, deduplicate by team and match, and add `season`.

    Duplicates occur when the same team is recorded as both the home and away side.
    """
    valid_rows = team_match_stats.dropna(subset=["match_id", "team_id", "match_date"])
    deduplicated = valid_rows.drop("match_result").dropDuplicates(
        ["team_id", "match_id"]
    )
    return deduplicated.withColumn("season", date_to_season("match_date"))
