"""Streaming tables built from nested events. Late events are never dropped and duplicates are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, try_divide

from pitchlake.functions.columns import alias_columns
from pitchlake.marts.players import PLAYER_MATCH_KEY, player_match_totals
from pitchlake.marts.staging import (
    DERIVED_COLUMNS,
    EVENT_DEDUP_COLUMNS,
    STAGED_COLUMNS,
    stg_events,
)
from pitchlake.operators.ranking import with_group_totals
from pitchlake.star.facts import fact_events, fact_events_with_type_name
from pitchlake.streaming.runtime import Destination, LiveTable, deduplicate_stream

WINDOW_MINUTES = 5
JOIN_WINDOW_DAYS = 30
MICROSECONDS_PER_DAY = 86_400_000_000
SHOT_JOIN_BUCKETS = 4

# Lineup columns used to enrich shots. The three arrays are aligned by index; only a player's first position is used.
LINEUP_COLUMNS = {
    "players": "lineup.player_id",
    "shirts": "lineup.jersey_number",
    "positions": "transform(lineup.positions, held -> get(held, 0).position_id)",
    "sheet_landed": "unix_micros(landed_at)",
}


def deduplicate_events(raw_events: DataFrame, destination: Destination) -> LiveTable:
    """Deduplicate and append staged events, replacing `event_type_sk` with the type and subtype ids."""

    def with_type_ids(columns: tuple[str, ...]) -> list[str]:
        index = columns.index("event_type_sk")
        return [*columns[:index], "type_id", "subtype_id", *columns[index + 1 :]]

    events = fact_events(raw_events, ["type_id", "subtype_id"]).select(
        with_type_ids(EVENT_DEDUP_COLUMNS)
    )
    staged = deduplicate_stream(events).select("*", *alias_columns(**DERIVED_COLUMNS))
    return destination.append(staged.select(with_type_ids(STAGED_COLUMNS)))


def _distinct_events(raw_events: DataFrame) -> DataFrame:
    events = fact_events_with_type_name(raw_events).select(
        *EVENT_DEDUP_COLUMNS, "event_type_name"
    )
    return stg_events(deduplicate_stream(events), "event_type_name")


def track_player_stats(raw_events: DataFrame, destination: Destination) -> LiveTable:
    """Incrementally update player-match totals, consistent with the batch mart over the events received so far."""
    events = _distinct_events(raw_events.filter("player.id IS NOT NULL"))
    return destination.accumulate(events, PLAYER_MATCH_KEY, player_match_totals)


def track_possession(raw_events: DataFrame, destination: Destination) -> LiveTable:
    """Maintain each team's possession time and share per five-minute window of the match clock."""
    window_key = ["match_id", "period", "window_start"]
    key = [*window_key, "possession_team_id"]
    measures = alias_columns(
        event_count="count(*)", possession_seconds="coalesce(sum(duration), 0)"
    )
    events = _distinct_events(
        raw_events.dropna(subset=["match_id", "period", "minute"])
    )
    events = events.withColumn(
        "window_start", expr(f"minute - pmod(minute, {WINDOW_MINUTES})")
    )
    totals = destination.accumulate(
        events, key, lambda batch_df: batch_df.groupBy(*key).agg(*measures)
    )

    def read_with_shares() -> DataFrame:
        df = with_group_totals(
            totals.read(), window_key, seconds="sum(possession_seconds)"
        )
        return df.withColumn(
            "possession_share", try_divide("possession_seconds", "seconds")
        ).drop("seconds")

    return LiveTable(totals.query, read_with_shares)


def join_shots_with_lineups(
    raw_events: DataFrame, raw_lineups: DataFrame, destination: Destination
) -> LiveTable:
    """Append each shot with the shirt number and position from every lineup that landed within 30 days of it.

    Both streams are deduplicated before the join, and either may lag the other indefinitely. A lineup is stored in
    state as one row, not one per player. The (match, team) join key is salted, and each lineup is replicated to every
    salt bucket. The bucket count is independent of the partition count; otherwise the state would outgrow the input.
    """
    spark = raw_events.sparkSession
    player_key = list(PLAYER_MATCH_KEY)
    team_key = ["match_id", "team_id"]
    num_buckets = destination.remembered(spark, "lanes", SHOT_JOIN_BUCKETS)
    shots = fact_events(raw_events.filter("type.name = 'Shot'"), ["landed_at"]).dropna(
        subset=player_key
    )
    shots = shots.select(
        *player_key,
        "event_id",
        "shot_xg",
        *alias_columns(shot_landed="unix_micros(landed_at)"),
    )
    lineups = raw_lineups.dropna(subset=team_key).select(
        *team_key, *alias_columns(**LINEUP_COLUMNS)
    )
    joined = (
        deduplicate_stream(shots)
        .withColumn("lane", pmod(F.hash(*shots.columns), num_buckets))
        .join(
            deduplicate_stream(lineups).withColumn(
                "lane", explode(lit(list(range(num_buckets))))
            ),
            [*team_key, "lane"],
        )
        .filter(
            f"abs(shot_landed - sheet_landed) <= {JOIN_WINDOW_DAYS * MICROSECONDS_PER_DAY}"
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(players, shirts, positions)) AS (listed_id, shirt_number, position_id)",
        )
        .filter("listed_id = player_id")
        .select("event_id", *player_key, "shot_xg", "shirt_number", "position_id")
    )
    return destination.append(deduplicate_stream(joined), mode="append")
