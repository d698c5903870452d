"""Network analysis queries over the archive in `data_dir`.

The passing network mart is materialized first. Otherwise, query filters would be pushed down into only some
branches of its plan, and the events would be scanned once per branch.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.models import Archive
from pitchlake.networks import chains, passing
from pitchlake.sources.scratch import materialize


def network_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's degree centrality per match, weighted by passes sent and received."""
    return passing.degree_centrality(
        materialize(Archive(spark, data_dir).passing_network)
    )


def network_edge_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each passer-recipient edge across all of a team's matches."""
    archive = Archive(spark, data_dir)
    return passing.edge_frequency(
        materialize(archive.passing_network), archive.stg_players
    )


def network_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's PageRank in the team-season passing network."""
    return passing.player_pagerank(_season_graphs(spark, data_dir))


def network_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's harmonic closeness centrality in the team-season passing network."""
    return passing.player_closeness(_season_graphs(spark, data_dir))


def network_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's community in the team-season passing network."""
    return passing.passing_communities(_season_graphs(spark, data_dir))


def related_event_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events into chains by following related-event links transitively."""
    return chains.event_chains(Archive(spark, data_dir).star("fact_events"))


def _season_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    return passing.season_graphs(
        materialize(archive.passing_network), archive.stg_matches
    )
