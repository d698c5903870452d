"""Match dashboards: home and away comparison, player contributions and possession sequences."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.marts.players import PLAYER_MATCH_KEY
from pitchlake.operators.ranking import with_rank
from pitchlake.operators.repeats import deduplicate_with_counts
from pitchlake.star.dimensions import SIDES

COMPARED_MEASURES = {
    "passes": "total_passes",
    "pressures": "total_pressures",
    "xg": "total_team_xg",
    "possession": "possession_pct",
}

SHARE_MEASURES = {
    "pass_share": "passes_completed",
    "xg_share": "total_xg",
    "goal_share": "total_goals",
    "pressure_share": "counterpressures",
}

# Orders events by period, timestamp string and id. The isnull flags sort nulls last for each field.
LOCATED_EVENT_STRUCT = """CASE WHEN location_x IS NOT NULL THEN struct(
    isnull(period), period, isnull(`timestamp`), `timestamp`, isnull(event_id), event_id, location_x) END"""


def pivot_match_sides(team_match_stats: DataFrame, matches: DataFrame) -> DataFrame:
    """Pivot the team-match mart to one row per non-null match id, as expected by `match_comparison`."""
    key_cols = ["match_id", "home_team_id", "away_team_id"]
    aggs = {
        f"{side}_{name}": f"max({column}) FILTER (WHERE team_id <=> {side}_team_id)"
        for name, column in COMPARED_MEASURES.items()
        for side in SIDES
    }
    return (
        team_match_stats.join(matches.select(key_cols), "match_id")
        .groupBy(key_cols)
        .agg(*alias_columns(**aggs))
    )


def match_comparison(match_totals: DataFrame) -> DataFrame:
    """Return both teams' passes, pressures, expected goals and possession, with the home team's shares."""
    return match_totals.filter("match_id IS NOT NULL").select(
        "match_id",
        *(
            f"{side}_{name}"
            for name in ("team_id", "passes", "pressures", "xg", "possession")
            for side in SIDES
        ),
        *alias_columns(
            home_pass_share="try_divide(home_passes, home_passes + away_passes)",
            home_pressure_share="try_divide(home_pressures, home_pressures + away_pressures)",
        ),
    )


def player_contributions(player_matches: DataFrame) -> DataFrame:
    """Compute each player's share of team totals per match, and their rank in the team by completed passes."""
    key_cols = ["match_id", "team_id"]
    totals = {f"team_{measure}": measure for measure in SHARE_MEASURES.values()}
    ranked = with_rank(
        player_matches.dropna(subset=key_cols),
        key_cols,
        ["passes_completed"],
        "pass_rank",
        **totals,
    )
    shares = {
        share: f"try_divide({measure}, team_{measure})"
        for share, measure in SHARE_MEASURES.items()
    }
    return ranked.select(*PLAYER_MATCH_KEY, *alias_columns(**shares), "pass_rank")


def possession_sequences(named_events: DataFrame) -> DataFrame:
    """Compute each possession's length and the possessing team's passes, shots, and start and end locations.

    The possessing team is the most frequent `possession_team_id`. Each event is grouped under both that id and
    its `team_id`, so two aggregations select the team and its actions without a join or window.
    """
    key_cols = ["match_id", "possession_id"]
    # Finding the endpoints sorts each partition. Balanced partitions sort in memory, regardless of possession length.
    events = deduplicate_with_counts(
        named_events.dropna(subset=key_cols), spread_by=key_cols
    )
    acting_team_filter = "FILTER (WHERE team_id = team)"
    per_team = (
        events.select(
            "*",
            *alias_columns(
                team="explode(array_distinct(array(possession_team_id, team_id)))"
            ),
        )
        .groupBy(*key_cols, "team")
        .agg(
            *alias_columns(
                named_by="count_if(possession_team_id <=> team)",
                seconds="sum(duration) FILTER (WHERE possession_team_id <=> team)",
                passes=f"count_if(event_type_name = 'Pass') {acting_team_filter}",
                shots=f"count_if(event_type_name = 'Shot') {acting_team_filter}",
                xg=f"sum(shot_xg) {acting_team_filter}",
                start_x=f"(min({LOCATED_EVENT_STRUCT}) {acting_team_filter}).location_x",
                end_x=f"(max({LOCATED_EVENT_STRUCT}) {acting_team_filter}).location_x",
            )
        )
    )
    owner_expr = """min(struct(-named_by, team, passes, shots, xg, start_x, end_x))
               FILTER (WHERE team IS NOT NULL AND named_by > 0)"""
    possessions = per_team.groupBy(*key_cols).agg(
        *alias_columns(
            event_count="sum(named_by)",
            seconds="coalesce(sum(seconds), 0)",
            owner=owner_expr,
        )
    )
    return possessions.select(
        *key_cols,
        *alias_columns(possession_team_id="owner.team"),
        "event_count",
        "seconds",
        *alias_columns(
            **{name: f"coalesce(owner.{name}, 0)" for name in ("passes", "shots", "xg")}
        ),
        "owner.start_x",
        "owner.end_x",
    )
