"""Queries that compute the staging models and marts from the archive in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.marts import passing, players
from pitchlake.models import Archive


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with the columns the marts need, the match clock in seconds and three outcome flags."""
    return Archive(spark, data_dir).stg_events


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with a parsed date and the winning team."""
    return Archive(spark, data_dir).stg_matches


def stg_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged player dimension used by the marts."""
    return Archive(spark, data_dir).stg_players


def stg_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged team dimension used by the marts."""
    return Archive(spark, data_dir).stg_teams


def stg_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged event type dimension used by the marts."""
    return Archive(spark, data_dir).stg_event_types


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated staged events with their type names."""
    return Archive(spark, data_dir).distinct_events


def player_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's passing, shooting, dribbling and counterpressing statistics per match."""
    return Archive(spark, data_dir).player_match_stats


def team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's result, expected goals, passes, pressing and possession per match."""
    return Archive(spark, data_dir).team_match_stats


def passing_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passing links with at least three passes in a match, along with both players' average positions."""
    return Archive(spark, data_dir).passing_network


def player_season_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's season totals, per-match rates and success percentages, by team and competition."""
    return Archive(spark, data_dir).player_season_aggregates


def player_season_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full player-season mart for display or export, sorted by season, then goals, both descending."""
    return players.sort_for_presentation(
        Archive(spark, data_dir).player_season_aggregates
    )


def passing_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's average passing position per match."""
    return passing.passing_nodes(Archive(spark, data_dir).distinct_events)
