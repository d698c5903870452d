"""The star schema tables, computed from the archive in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.models import Archive


def dim_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per competition."""
    return Archive(spark, data_dir).star("dim_competition")


def dim_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per season id, referencing one of the competitions that use it."""
    return Archive(spark, data_dir).star("dim_season")


def dim_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per home or away manager, with the latest ingested attributes."""
    return Archive(spark, data_dir).star("dim_manager")


def dim_referee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per referee, or no rows if no match references one."""
    return Archive(spark, data_dir).star("dim_referee")


def dim_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stadium, or no rows if no match references one."""
    return Archive(spark, data_dir).star("dim_stadium")


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per home or away team, with the latest ingested attributes."""
    return Archive(spark, data_dir).star("dim_team")


def dim_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingested version of each match, flattened to its ids, date and score."""
    return Archive(spark, data_dir).star("dim_match")


def dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player in any lineup, with the latest ingested attributes."""
    return Archive(spark, data_dir).star("dim_player")


def dim_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per position, with its group."""
    return Archive(spark, data_dir).star("dim_position")


def dim_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per combination of event type and subtype, with a surrogate key."""
    return Archive(spark, data_dir).star("dim_event_type")


def fact_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player in each lineup, with shirt number and first position."""
    return Archive(spark, data_dir).star("fact_lineups")


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events of all types in one sparse table, with a foreign key to the event type dimension."""
    return Archive(spark, data_dir).star("fact_events")
