"""Validate and load the delivered files in `data_dir`. Output is written to `out_dir` or a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.ingest.deliveries import (
    audit_deliveries,
    get_latest_valid_files,
    extract_events,
)
from pitchlake.ingest.drift import detect_schema_drift
from pitchlake.ingest.evolution import EvolvingEventTable
from pitchlake.ingest.raw_zone import RawZone, delivery_actions
from pitchlake.sources.scratch import scratch_folder
from pitchlake.sources.tables import read_archive
from pitchlake.star.facts import EVENT_FACT


def json_file_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every delivered file, quarantine the malformed ones, and find each path's current version."""
    return audit_deliveries(
        read_archive(spark, data_dir, "landing_files"), out_dir or scratch_folder(spark)
    )


def json_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table from the latest valid event files, including each row's source file."""
    files = get_latest_valid_files(
        read_archive(spark, data_dir, "landing_files"), "events"
    )
    return extract_events(files, "file_path").select("file_path", *EVENT_FACT)


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields sent by the provider that are missing from the declared schemas."""
    return detect_schema_drift(read_archive(spark, data_dir, "landing_files"))


def json_schema_evolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the event files with schema inference and evolution, and report on every stored field."""
    table = EvolvingEventTable(spark, out_dir or scratch_folder(spark))
    table.land(read_archive(spark, data_dir, "landing_files"))
    return table.field_report()


def raw_zone_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync the deliveries to a raw zone and report whether each was new, changed or unchanged."""
    deliveries = read_archive(spark, data_dir, "landing_files")
    RawZone(spark, out_dir or scratch_folder(spark)).sync(deliveries)
    return delivery_actions(deliveries)
