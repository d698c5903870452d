"""Streaming jobs that process all available data in the archive at `data_dir` and then stop.

Rerunning a job with the same `out_dir` resumes from its checkpoint. Without `out_dir`, it uses a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.models import Archive
from pitchlake.sources.scratch import materialize, scratch_folder
from pitchlake.sources.tables import stream_archive
from pitchlake.streaming import events, files, matches, monitor
from pitchlake.streaming.runtime import Destination


def stream_json_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse, validate and append event files exactly once, and return per-delivery metrics."""
    deliveries = stream_archive(spark, data_dir, "landing_files")
    return files.ingest_event_files(
        deliveries, Destination(out_dir or scratch_folder(spark))
    ).result()


def stream_event_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the event stream into a staging table."""
    raw_events = stream_archive(spark, data_dir, "raw_events")
    return events.deduplicate_events(
        raw_events, Destination(out_dir or scratch_folder(spark))
    ).result()


def stream_player_match_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each player's match statistics from the event stream."""
    raw_events = stream_archive(spark, data_dir, "raw_events")
    return events.track_player_stats(
        raw_events, Destination(out_dir or scratch_folder(spark))
    ).result()


def stream_possession_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each team's possession time over five-minute windows of the match clock."""
    raw_events = stream_archive(spark, data_dir, "raw_events")
    return events.track_possession(
        raw_events, Destination(out_dir or scratch_folder(spark))
    ).result()


def stream_match_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert into the match dimension, handling out-of-order corrections."""
    raw_matches = stream_archive(spark, data_dir, "raw_matches")
    return matches.track_matches(
        raw_matches, Destination(out_dir or scratch_folder(spark))
    ).result()


def stream_shot_lineup_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich shots with shirt number and position using a stream-stream join of events and lineups."""
    raw_events = stream_archive(spark, data_dir, "raw_events")
    lineups = stream_archive(spark, data_dir, "raw_lineups")
    return events.join_shots_with_lineups(
        raw_events, lineups, Destination(out_dir or scratch_folder(spark))
    ).result()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count data quality failures and late-arriving events per day."""
    raw_events = stream_archive(spark, data_dir, "raw_events")
    stg_matches = materialize(Archive(spark, data_dir).stg_matches)
    return monitor.monitor_quality(
        raw_events, stg_matches, Destination(out_dir or scratch_folder(spark))
    ).result()
