"""Entry points for the build and load jobs, which read the archive in `data_dir` and report on their output.

Jobs write to a scratch directory by default. Given an `out_dir`, incremental jobs resume from their last run there.
"""

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, when

from pitchlake.functions.columns import alias_columns, require_columns
from pitchlake.ingest.deliveries import get_min_valid_match_id
from pitchlake.ingest.json_folder import TrialScope
from pitchlake.models import Archive
from pitchlake.plans import incremental
from pitchlake.plans.event_store import SeasonEventStore
from pitchlake.plans.gold_build import GOLD_TABLE_PAGES, build_gold
from pitchlake.plans.marts_build import MARTS, STAGING_VIEWS, build_marts
from pitchlake.plans.refresh import RefreshRun
from pitchlake.plans.star_build import (
    build_from_archive,
    build_from_deliveries,
    read_star_table,
    table_report,
)
from pitchlake.plans.styles_build import publish_styles
from pitchlake.plans.warehouse import SOURCE_TABLES, Warehouse
from pitchlake.quality.release import compare_builds
from pitchlake.sources.scratch import scratch_folder
from pitchlake.sources.tables import read_archive
from pitchlake.sources.versioned import VersionedTable
from pitchlake.star.catalog import STAR_TABLES


def star_schema_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the twelve star schema tables from the nested records and return per-table counts."""
    return table_report(
        build_from_archive(spark, data_dir, out_dir or scratch_folder(spark))
    )


def json_star_schema_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current deliveries as JSON files, build the star schema from them and return per-table counts."""
    deliveries = read_archive(spark, data_dir, "landing_files")
    return table_report(
        build_from_deliveries(deliveries, out_dir or scratch_folder(spark))
    )


def single_match_trial_run(
    spark: SparkSession, data_dir: str, match_id: int | None = None
) -> DataFrame:
    """Build the star schema from one match's files, defaulting to the lowest match ID with a current event file."""
    deliveries = read_archive(spark, data_dir, "landing_files")
    trial = TrialScope(
        get_min_valid_match_id(deliveries) if match_id is None else match_id
    )
    return table_report(build_from_deliveries(deliveries, scratch_folder(spark), trial))


def warehouse_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into an empty warehouse twice and report the rows added, to demonstrate idempotency."""
    star_dir = scratch_folder(spark)
    warehouse = Warehouse.temporary(spark)
    build_from_archive(spark, data_dir, star_dir, SOURCE_TABLES)

    def load_and_count_rows() -> Column:
        counts = warehouse.load(star_dir)
        return map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
            col("table_name")
        ].cast("bigint")

    load_counts = alias_columns(
        first_load_rows=load_and_count_rows(), second_load_rows=load_and_count_rows()
    )
    report = table_report({name: warehouse.table(name) for name in SOURCE_TABLES})
    return report.select("table_name", *load_counts, "row_count")


def marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the staging views and marts from a stored star schema, and return their row counts."""
    star = build_from_archive(spark, data_dir, scratch_folder(spark), SOURCE_TABLES)
    models = build_marts(star.get, Warehouse.temporary(spark))
    is_view = col("table_name").isin(*STAGING_VIEWS)
    return table_report(
        {name: models[name] for name in (*STAGING_VIEWS, *MARTS)}
    ).select(
        *alias_columns(
            model="table_name",
            layer=when(is_view, "staging").otherwise("marts"),
            materialized=when(is_view, "view").otherwise("table"),
        ),
        "row_count",
    )


def team_styles_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the team-seasons into four named styles, publish the table and return it."""
    published = publish_styles(Archive(spark, data_dir), Warehouse.temporary(spark))
    return require_columns(published.table, ["cluster", "style_name"])


def gold_layer_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the eleven dashboard and scouting app gold tables from the marts and return per-table counts."""
    star = build_from_archive(
        spark, data_dir, scratch_folder(spark), (*SOURCE_TABLES, "dim_manager")
    )
    marts = Warehouse.temporary(spark)
    gold = Warehouse.temporary(spark)
    build_marts(star.get, marts)
    published = build_gold(
        star.get, marts.table, replace(gold, location=out_dir or gold.location)
    )
    page = map_from_arrays(
        lit(list(GOLD_TABLE_PAGES)), lit(list(GOLD_TABLE_PAGES.values()))
    )[col("table_name")]
    return table_report(published).select(
        "table_name", page.alias("page"), "row_count", "column_count", "key_count"
    )


def marts_release_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and test candidate marts alongside the published ones, and return every key whose rows differ."""
    published = Warehouse.temporary(spark)
    scratch = Warehouse.temporary(spark)
    base_dir = out_dir or scratch.location
    published = replace(published, location=f"{base_dir}/published")
    build_marts(
        build_from_archive(spark, data_dir, scratch_folder(spark), SOURCE_TABLES).get,
        published,
    )
    candidate = RefreshRun(
        spark, data_dir, base_dir, uuid.uuid4().hex, scratch.database
    )
    candidate.run()
    return compare_builds(published.table, candidate.warehouse.table, base_dir)


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh end to end and return row counts for the star schema tables and marts."""
    scratch = Warehouse.temporary(spark)
    refresh = RefreshRun(spark, data_dir, scratch.location, "first", scratch.database)
    refresh.run()
    tables = {
        name: read_star_table(spark, refresh.star_dir, name) for name in STAR_TABLES
    }
    tables |= {name: refresh.warehouse.table(name) for name in MARTS}
    layer = when(col("table_name").isin(*MARTS), "marts").otherwise("star")
    return table_report(tables).select("table_name", layer.alias("layer"), "row_count")


def match_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the match dimension if missing, upsert the delivered matches, and return it with each row's action."""
    archive = Archive(spark, data_dir)
    target = VersionedTable(spark, out_dir or scratch_folder(spark), "match_id")
    target.create_if_missing(archive.star("dim_match"))
    return incremental.merge_matches(target, archive.raw("landing_files"))


def incremental_event_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the event tables if missing, load the delivered event files, and return a per-match load report."""
    archive = Archive(spark, data_dir)
    tables = incremental.EventTables(spark, out_dir or scratch_folder(spark))
    tables.create_if_missing(archive.raw("raw_events"))
    return tables.load(archive.raw("landing_files"))


def incremental_player_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the player-match totals table if missing, refresh only the delivered matches, and return the table."""
    archive = Archive(spark, data_dir)
    mart = incremental.PlayerStatsTable(spark, out_dir or scratch_folder(spark))
    mart.totals.create_if_missing(archive.player_match_totals)
    return mart.refresh(archive.raw("landing_files"))


def event_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the delivered files insert, update or delete relative to the archive."""
    archive = Archive(spark, data_dir)
    return incremental.build_change_feed(
        archive.raw("raw_events"), archive.raw("landing_files")
    )


def partitioned_event_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only_season: int | None = None,
) -> DataFrame:
    """Write events partitioned by season, or overwrite one season of an existing store, and return a store summary."""
    archive = Archive(spark, data_dir)
    events = archive.star("fact_events")
    matches = archive.star("dim_match")
    store = SeasonEventStore(spark, out_dir or scratch_folder(spark))
    if only_season is None:
        store.write(events, matches)
    else:
        store.rewrite_season(events, matches, only_season)
    return store.summary()
