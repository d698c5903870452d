"""Incremental loads that apply new deliveries to existing tables without a full rebuild."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.ingest.deliveries import (
    IS_FIRST_ROW_OF_FILE,
    IS_RECORD,
    classify_files,
    get_latest_valid_files,
    explode_records,
)
from pitchlake.marts.players import player_match_totals
from pitchlake.marts.staging import distinct_events
from pitchlake.operators.joins import anti_join, semi_join, lookup_join
from pitchlake.sources.scratch import materialize
from pitchlake.sources.versioned import VersionedTable
from pitchlake.star.dimensions import dim_match
from pitchlake.star.event_types import TYPE_FIELDS, dim_event_type
from pitchlake.star.facts import fact_events, fact_events_with_type_name


def merge_matches(target: VersionedTable, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest valid match files into the match dimension, overwriting all columns of matched rows.

    Returns the merged table with each row's `action`: 'inserted', 'updated', 'unchanged' or 'kept'.
    """
    records = get_latest_valid_files(deliveries, "matches").selectExpr(
        "inline(records)", "landed_at"
    )
    source = dim_match(records).filter("match_id IS NOT NULL")
    row_struct = struct(*source.columns)
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("stored") == row_struct, "unchanged")
        .otherwise("updated")
    )
    joined = lookup_join(
        source,
        target.read().select("match_id", row_struct.alias("stored")),
        ["match_id"],
    )
    merge_actions = materialize(joined.select(*source.columns, action.alias("action")))

    target.upsert(merge_actions.filter("action != 'unchanged'").drop("action"))
    return lookup_join(
        target.read(), merge_actions.select("match_id", "action"), ["match_id"]
    ).fillna({"action": "kept"})


def _current_records(deliveries: DataFrame) -> DataFrame:
    """Parse the latest valid event files with a non-null `match_id` and materialize the records for reuse."""
    return materialize(
        explode_records(
            get_latest_valid_files(deliveries, "events").filter("match_id IS NOT NULL")
        )
    )


def _files(records: DataFrame) -> DataFrame:
    return records.filter(IS_FIRST_ROW_OF_FILE).select("delivery_id", "match_id")


def _raw_events(records: DataFrame) -> DataFrame:
    return records.filter(IS_RECORD).select("match_id", "record.*")


def _apply_new_files(
    ledger_dir: str, deliveries: DataFrame, apply_batch: Callable[[DataFrame], None]
) -> DataFrame:
    """Call `apply_batch` with all current records of matches that have a new file; return all matches with a current file.

    `deliveries` must be the full log, since a match may have files in several feeds; only the files of matches
    with an unprocessed delivery are parsed. The ledger is updated after `apply_batch`, which replaces whole
    matches and is idempotent, so a failure between the two only causes reprocessing.
    """
    ledger = VersionedTable(deliveries.sparkSession, ledger_dir, "delivery_id")
    ledger.create_if_missing(
        StructType.fromDDL("delivery_id bigint, match_id bigint, was_applied boolean")
    )
    event_files = classify_files(deliveries).filter(
        "kind = 'events' AND match_id IS NOT NULL"
    )
    unprocessed = materialize(
        anti_join(
            event_files.select("delivery_id", "match_id"),
            ledger.read(),
            ["delivery_id"],
        )
    )

    current_records = _current_records(
        semi_join(event_files, unprocessed, ["match_id"])
    )
    applied = _files(current_records).select(
        "delivery_id", *alias_columns(was_applied="true")
    )
    ledger_entries = materialize(
        lookup_join(unprocessed, applied, ["delivery_id"]).fillna(
            {"was_applied": False}
        )
    )
    apply_batch(
        semi_join(current_records, ledger_entries.filter("was_applied"), ["match_id"])
    )
    ledger.upsert(ledger_entries)
    return ledger.read().filter("was_applied").select("match_id").distinct()


class EventTables:
    """The event fact table and event type dimension, loaded incrementally from deliveries."""

    def __init__(self, spark: SparkSession, location: str):
        self.facts = VersionedTable(spark, f"{location}/fact_events", "match_id")
        self.types = VersionedTable(
            spark, f"{location}/dim_event_type", "event_type_sk"
        )
        self._ledger_dir = f"{location}/loaded_deliveries"

    def create_if_missing(self, raw_events: DataFrame) -> None:
        """Initialize each table from the archived events if it does not exist yet."""
        self.types.create_if_missing(dim_event_type(raw_events))
        self.facts.create_if_missing(fact_events(raw_events))

    def load(self, deliveries: DataFrame) -> DataFrame:
        """Replace the events of matches with new deliveries and return a load report covering every match."""

        def apply_batch(records: DataFrame) -> None:
            # Upsert the dimension before the facts to preserve referential integrity.
            new_types = anti_join(
                dim_event_type(_raw_events(records)),
                self.types.read(),
                ["event_type_sk"],
            )
            self.types.upsert(new_types)
            self.facts.replace(_files(records), fact_events(_raw_events(records)))

        facts_before = self.facts.read()
        delivered_matches = _apply_new_files(self._ledger_dir, deliveries, apply_batch)
        report_inputs = [
            facts_before.select("match_id", *alias_columns(before="true")),
            self.facts.read().select(
                "match_id", "shot_xg", *alias_columns(after="true")
            ),
            delivered_matches.select("match_id", *alias_columns(touched="true")),
        ]
        action = "CASE WHEN count(touched) = 0 THEN 'kept' WHEN count(before) > 0 THEN 'replaced' ELSE 'added' END"
        return (
            union_all(report_inputs)
            .groupBy("match_id")
            .agg(
                *alias_columns(
                    action=action,
                    rows_before="count(before)",
                    rows_after="count(after)",
                ),
                *alias_columns(xg_after="coalesce(sum(shot_xg), 0)"),
            )
        )


class PlayerStatsTable:
    """The player-match totals table, recomputed only for matches with new deliveries."""

    def __init__(self, spark: SparkSession, location: str):
        self.totals = VersionedTable(
            spark, f"{location}/player_match_totals", "match_id"
        )
        self._ledger_dir = f"{location}/refreshed_deliveries"

    def refresh(self, deliveries: DataFrame) -> DataFrame:
        """Apply the new deliveries and return the full mart, with `refreshed` set for delivered matches."""

        def apply_batch(records: DataFrame) -> None:
            new_totals = player_match_totals(
                distinct_events(fact_events_with_type_name(_raw_events(records)))
            )
            self.totals.replace(_files(records), new_totals)

        delivered_matches = _apply_new_files(
            self._ledger_dir, deliveries, apply_batch
        ).withColumn("refreshed", lit(True))
        return lookup_join(self.totals.read(), delivered_matches, ["match_id"]).fillna(
            {"refreshed": False}
        )


def build_change_feed(raw_events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Diff the latest valid event files against their archived matches and return inserts, updates and deletes.

    An event ID can have several distinct rows on either side, so the sets of row versions are compared.
    """
    records = _current_records(deliveries)
    old = fact_events(
        semi_join(raw_events, _files(records), ["match_id"]), keep=TYPE_FIELDS
    )
    new = fact_events(_raw_events(records), keep=TYPE_FIELDS)
    compare_columns = [name for name in old.columns if name != "event_type_sk"]
    change_type = "CASE WHEN count_if(in_old) = 0 THEN 'insert' WHEN count_if(in_new) = 0 THEN 'delete' ELSE 'update' END"
    return (
        union_all(
            [old.withColumn("is_new", lit(False)), new.withColumn("is_new", lit(True))]
        )
        .filter("event_id IS NOT NULL")
        .groupBy(*compare_columns)
        .agg(*alias_columns(in_old="bool_or(NOT is_new)", in_new="bool_or(is_new)"))
        .groupBy("match_id", "event_id")
        .agg(
            *alias_columns(
                change_type=change_type,
                old_versions="count_if(in_old)",
                new_versions="count_if(in_new)",
            ),
            *alias_columns(differs="bool_or(in_old != in_new)"),
        )
        .filter("differs")
        .drop("differs")
    )
