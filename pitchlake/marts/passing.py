"""Per-match passing networks: average passing positions (nodes) and passer-to-recipient links (edges)."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.marts.players import PLAYER_MATCH_KEY
from pitchlake.operators.joins import lookup_join

MIN_PASSES_PER_LINK = 3

IS_PASS = "event_type_name = 'Pass'"
IS_RECEIVED = "is_pass_successful AND pass_recipient_id IS NOT NULL"


def passing_nodes(distinct_events: DataFrame) -> DataFrame:
    """Return each player's attempted pass count and average pass origin per match."""
    return _nodes(distinct_events.filter(IS_PASS))


def _nodes(events: DataFrame) -> DataFrame:
    measures = alias_columns(
        passes=f"count_if({IS_PASS})",
        avg_x=f"avg(location_x) FILTER (WHERE {IS_PASS})",
        avg_y=f"avg(location_y) FILTER (WHERE {IS_PASS})",
    )
    return events.groupBy(*PLAYER_MATCH_KEY).agg(*measures).filter("passes > 0")


def passing_network(distinct_events: DataFrame) -> DataFrame:
    """Return passer-to-recipient links of at least `MIN_PASSES_PER_LINK` passes, with both players' average positions.

    Positions are joined on match and player, regardless of team. A player recorded under multiple teams has
    multiple nodes, and a pass then counts once for each combination of passer and recipient nodes.
    """
    # Nodes and links use conditional aggregation over the same rows, so Spark scans and deduplicates them once.
    events = distinct_events.filter(f"({IS_PASS}) OR ({IS_RECEIVED})")
    positions = (
        _nodes(events).groupBy("match_id", "player_id", "avg_x", "avg_y").count()
    )
    endpoint_cols = alias_columns(
        passer_player_id="player_id", recipient_player_id="pass_recipient_id"
    )
    links = events.groupBy("match_id", "team_id", *endpoint_cols).agg(
        *alias_columns(passes=f"count_if({IS_RECEIVED})")
    )
    links = links.filter("passes > 0")
    for role in ("passer", "recipient"):
        join_keys = ["match_id", f"{role}_player_id"]
        links = lookup_join(
            links,
            positions.toDF(*join_keys, f"{role}_x", f"{role}_y", f"{role}_nodes"),
            join_keys,
        )
    return links.select(
        "match_id",
        "team_id",
        "passer_player_id",
        "recipient_player_id",
        *alias_columns(
            pass_count="passes * coalesce(passer_nodes, 1) * coalesce(recipient_nodes, 1)"
        ),
        "passer_x",
        "passer_y",
        "recipient_x",
        "recipient_y",
    ).filter(f"pass_count >= {MIN_PASSES_PER_LINK}")
