"""Data quality and reconciliation queries over the archive in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.marts.players import player_match_totals
from pitchlake.models import Archive
from pitchlake.quality import integrity, reconciliation, suite
from pitchlake.sources.scratch import scratch_folder


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the fifteen data quality checks."""
    archive = Archive(spark, data_dir)
    archive.store_mart_events()
    return suite.quality_report(archive)


def duplicate_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that fail the uniqueness checks on events and on the player-match mart."""
    archive = Archive(spark, data_dir)
    return suite.find_duplicate_keys(
        archive.stg_events, player_match_totals(archive.unsifted_events)
    )


def event_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split staged events into clean and quarantine tables, and return the quarantined rows with their reasons."""
    archive = Archive(spark, data_dir)
    _, quarantined = suite.split_events(
        archive.stg_events, archive.stg_matches, out_dir or scratch_folder(spark)
    )
    return quarantined.select(
        "event_id", "match_id", "shot_xg", *suite.QUARANTINE_REASONS
    )


def orphan_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign key values in the star schema that have no matching dimension row."""
    return integrity.find_orphan_keys(Archive(spark, data_dir).star)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that have conflicting names in the raw data."""
    raw = Archive(spark, data_dir).raw
    return integrity.find_name_conflicts(
        raw("raw_competitions"), raw("raw_matches"), raw("raw_lineups")
    )


def sparse_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill rate of each optional event fact column, per event type."""
    return integrity.sparse_column_profile(Archive(spark, data_dir).named_events)


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each side's recorded score with the goals counted from events."""
    archive = Archive(spark, data_dir)
    return reconciliation.reconcile_scores(archive.unsifted_events, archive.stg_matches)


def lineup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players whose events and lineup records disagree on whether they played."""
    archive = Archive(spark, data_dir)
    return reconciliation.reconcile_lineups(
        archive.distinct_events, archive.star("fact_lineups")
    )
