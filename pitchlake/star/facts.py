"""Event and lineup fact tables. Both are projections of the nested records, with no join, shuffle or deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pitchlake.star.event_types import TYPE_FIELDS, surrogate_key


def _coordinate_columns(prefix: str, coordinates: str) -> dict[str, str]:
    return {
        f"{prefix}_x": f"get({coordinates}, 0)",
        f"{prefix}_y": f"get({coordinates}, 1)",
    }


# Use the first non-null struct, even if its end location is null.
END_LOCATION = """CASE WHEN pass IS NOT NULL THEN pass.end_location
                       WHEN carry IS NOT NULL THEN carry.end_location
                       ELSE shot.end_location END"""

FOUL_TYPE = """CASE WHEN foul_committed IS NOT NULL THEN foul_committed.type.name
                    WHEN foul_won IS NOT NULL THEN 'Foul Won' END"""

# Maps each event fact column to its source expression in the nested event.
EVENT_FACT = {
    "event_id": "id",
    "match_id": "match_id",
    "team_id": "team.id",
    "player_id": "player.id",
    "possession_id": "possession",
    "possession_team_id": "possession_team.id",
    "period": "period",
    "minute": "minute",
    "second": "second",
    "timestamp": "`timestamp`",
    "play_pattern_id": "play_pattern.id",
    "duration": "duration",
    "event_type_sk": f"if(type.id IS NULL, NULL, {surrogate_key(TYPE_FIELDS.values())})",
    **_coordinate_columns("location", "location"),
    **_coordinate_columns("end_location", END_LOCATION),
    "pass_length": "pass.length",
    "pass_angle": "pass.angle",
    "pass_height": "pass.height.name",
    "pass_outcome": "pass.outcome.name",
    "pass_recipient_id": "pass.recipient.id",
    **_coordinate_columns("carry_end", "carry.end_location"),
    "shot_xg": "shot.xg",
    "shot_outcome": "shot.outcome.name",
    "shot_technique": "shot.technique.name",
    "shot_body_part": "shot.body_part.name",
    **_coordinate_columns("shot_end_location", "shot.end_location"),
    "dribble_outcome": "dribble.outcome.name",
    "foul_type": FOUL_TYPE,
    "block_deflection": "block.deflection",
    "clearance_body_part": "clearance.body_part.name",
    "interception_outcome": "interception.outcome.name",
    "under_pressure": "under_pressure",
    "counterpress": "counterpress",
    "off_camera": "off_camera",
    "related_event_ids": "related_events",
}


def fact_events(raw_events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one sparse row per ingested event, across all event types.

    `keep` appends extra columns: any input column, or any of the four fields hashed into the event type key.
    """
    return _flatten_events(
        raw_events, {name: TYPE_FIELDS.get(name, name) for name in keep}
    )


def fact_events_with_type_name(raw_events: DataFrame) -> DataFrame:
    """Return the event fact table with `event_type_name`, read from the raw event to avoid a dimension join."""
    return _flatten_events(
        raw_events, {"event_type_name": "if(type.id IS NULL, NULL, type.name)"}
    )


def _flatten_events(raw_events: DataFrame, extra_columns: dict[str, str]) -> DataFrame:
    # Nested schema pruning only applies if there is a single projection directly above the scan.
    return raw_events.selectExpr(
        *(
            f"{source} AS `{name}`"
            for name, source in (EVENT_FACT | extra_columns).items()
        )
    )


def fact_lineups(raw_lineups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per player in each ingested lineup, appending the input columns listed in `keep`.

    `is_starter` means the player held a position, so it is also true for a substitute who came on.
    """
    # Zip only the required fields; exploding the whole array would also read every player's names.
    entries_expr = "arrays_zip(lineup.player_id, lineup.jersey_number, lineup.positions) AS entries"
    lineups = raw_lineups.selectExpr("match_id", "team_id", entries_expr, *keep)
    return lineups.selectExpr(
        "*", "inline(entries) AS (player_id, shirt_number, positions)"
    ).selectExpr(
        "match_id",
        "team_id",
        "player_id",
        "shirt_number",
        "get(positions, 0).position_id AS position_id",
        "get(positions, 0).position AS position_name",
        "get(positions, 0).position_id IS NOT NULL AS is_starter",
        *keep,
    )
