"""Event chains: connected components of the related-event graph."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.operators.graphs.components import connected_components


def event_chains(fact_events: DataFrame) -> DataFrame:
    """Return each event's chain id (the smallest event id in the chain) and chain size.

    Links are undirected and followed transitively within a match. Events with a null match or event id are dropped.
    """
    valid_events = fact_events.dropna(subset=["match_id", "event_id"])
    edges = valid_events.select(
        "match_id",
        *alias_columns(source="event_id", target="explode_outer(related_event_ids)")
    )
    return connected_components(edges, ["match_id"]).toDF(
        "match_id", "event_id", "chain_id", "chain_size"
    )
