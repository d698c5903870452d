"""Staging models that transform the star schema into inputs for the marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.dates import parse_iso_date, date_to_season
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.repeats import deduplicate_with_counts

STAGED_COLUMNS = (
    "event_id",
    "match_id",
    "team_id",
    "player_id",
    "event_type_sk",
    "period",
    "minute",
    "second",
    "match_seconds",
    "timestamp",
    "location_x",
    "location_y",
    "end_location_x",
    "end_location_y",
    "shot_xg",
    "pass_length",
    "pass_outcome",
    "pass_recipient_id",
    "possession_team_id",
    "duration",
    "is_pass_successful",
    "shot_outcome",
    "is_goal",
    "dribble_outcome",
    "is_dribble_complete",
    "under_pressure",
    "counterpress",
    "play_pattern_id",
)

DERIVED_COLUMNS = {
    "match_seconds": "bigint(minute) * 60 + second",
    # The provider sets an outcome only for failed passes, so this flag is also true for non-pass events.
    "is_pass_successful": "pass_outcome IS NULL",
    "is_goal": "shot_outcome <=> 'Goal'",
    "is_dribble_complete": "dribble_outcome <=> 'Complete'",
}

# Rows that match on all of these columns are duplicates of the same event.
EVENT_DEDUP_COLUMNS = tuple(
    name for name in STAGED_COLUMNS if name not in DERIVED_COLUMNS
)

# Columns that the marts read from the deduplicated events.
MART_INPUT_COLUMNS = (
    "match_id",
    "team_id",
    "player_id",
    "event_type_name",
    "location_x",
    "location_y",
    "end_location_x",
    "shot_xg",
    "pass_recipient_id",
    "possession_team_id",
    "duration",
    "is_pass_successful",
    "is_goal",
    "is_dribble_complete",
    "counterpress",
)


def stg_events(fact_events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the event columns the marts use, the match clock in seconds and three outcome flags, then `extra_cols`."""
    select_exprs = (
        f"{DERIVED_COLUMNS.get(name, name)} AS {name}" for name in STAGED_COLUMNS
    )
    return fact_events.selectExpr(*select_exprs, *extra_cols)


def distinct_events(events: DataFrame, sift: bool = True) -> DataFrame:
    """Return deduplicated staged events, each with its type name and its occurrence count in `copies`.

    With `sift`, only potential duplicates are shuffled. They are partitioned on all columns to avoid skew by match
    or team, and duplicates are combined map-side. Derived columns are added afterwards to keep the shuffled rows
    narrow.
    """
    deduped_df = deduplicate_with_counts(
        events.select(*EVENT_DEDUP_COLUMNS, "event_type_name"), sift
    )
    return stg_events(deduped_df, "event_type_name", "copies")


def stg_matches(dim_match: DataFrame, *extra_cols: str) -> DataFrame:
    """Select matches with a parsed date and the winner (null for a draw or an unknown score), then `extra_cols`."""
    winner_expr = """CASE WHEN home_score > away_score THEN home_team_id
                     WHEN home_score < away_score THEN away_team_id END"""
    return dim_match.select(
        "match_id",
        "season_id",
        "competition_id",
        *alias_columns(match_date=parse_iso_date("match_date")),
        "home_team_id",
        "away_team_id",
        "home_score",
        "away_score",
        *alias_columns(winner_team_id=winner_expr),
        *extra_cols,
    )


def unpivot_match_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into two rows, one per `side`.

    Every pair of columns `home_x` and `away_x` becomes the side's own `x` and its `opponent_x`.
    """
    side_cols = [
        name.removeprefix("home_")
        for name in matches.columns
        if name.startswith("home_")
    ]
    shared_cols = [
        name for name in matches.columns if not name.startswith(("home_", "away_"))
    ]

    def build_side_struct(side: str, opponent: str) -> str:
        fields = (
            f"{side}_{name} AS {name}, {opponent}_{name} AS opponent_{name}"
            for name in side_cols
        )
        return f"struct('{side}' AS side, {', '.join(fields)})"

    return matches.select(
        *shared_cols,
        expr(
            f"inline(array({build_side_struct('home', 'away')}, {build_side_struct('away', 'home')}))"
        ),
    )


def with_season(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the `season` of each row's match, or null if the match is unknown or has no date."""
    return lookup_join(
        df,
        matches.select("match_id", *alias_columns(season=date_to_season("match_date"))),
        ["match_id"],
    )
