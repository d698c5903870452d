"""Test that incremental loads match a full rebuild, leave other data unchanged, and recover from interruption.

The deliveries here, including the truncated one, are synthetic.
"""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from pitchlake.models import Archive
from pitchlake.plans.event_store import SeasonEventStore
from pitchlake.plans.incremental import EventTables, PlayerStatsTable, merge_matches
from pitchlake.session import session_settings
from pitchlake.sources.versioned import VersionedTable
from tests.support import files
from tests.support.archives import run_sql
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    index_by_key,
    collect_rows,
    drop_columns,
)
from tests.support.faults import stopping_at
from tests.support.plans import MANY_PARTITIONS, final_plan
from tests.support.records import delivery, event, match


def event_files_with_match_id(archive):
    return [
        file
        for file in files.current_deliveries(archive.rows("landing_files"), "events")
        if file["match_id"] is not None
    ]


def total_xg(rows):
    return float(sum(row["shot_xg"] or 0 for row in rows))


def test_match_upsert(archive):
    delivered = files.raw_rows(
        files.current_deliveries(archive.rows("landing_files"), "matches")
    )
    target = index_by_key(archive.sql("dim_match"), "match_id")
    source = index_by_key(run_sql("dim_match", raw_matches=delivered), "match_id")
    merged = {key: row | {"action": "kept"} for key, row in target.items()}
    for key in source.keys() - {(None,)}:
        action = (
            "inserted"
            if key not in target
            else "unchanged" if source[key] == target[key] else "updated"
        )
        merged[key] = source[key] | {"action": action}
    assert_same_rows(archive.query("match_upsert"), merged.values())


def test_event_load_replaces_affected_matches(archive):
    deliveries = event_files_with_match_id(archive)
    affected_keys = {(file["match_id"],) for file in deliveries}
    before = group_rows(archive.sql("fact_events"), "match_id")
    raw_after = files.with_matches_replaced(archive.rows("raw_events"), deliveries)
    after = group_rows(run_sql("fact_events", raw_events=raw_after), "match_id")
    expected = [
        {
            "match_id": key[0],
            "action": (
                "kept"
                if key not in affected_keys
                else "replaced" if key in before else "added"
            ),
            "rows_before": len(before.get(key, [])),
            "rows_after": len(after.get(key, [])),
            "xg_after": total_xg(after.get(key, [])),
        }
        for key in affected_keys | before.keys()
    ]
    assert_same_rows(archive.query("incremental_event_load"), expected)


def test_incremental_player_stats_match_full_rebuild(archive):
    deliveries = event_files_with_match_id(archive)
    affected_match_ids = {file["match_id"] for file in deliveries}
    raw_after = files.with_matches_replaced(archive.rows("raw_events"), deliveries)
    rebuilt = run_sql("player_match_totals", raw_events=raw_after)
    expected = [
        row | {"refreshed": row["match_id"] in affected_match_ids} for row in rebuilt
    ]
    assert_same_rows(archive.query("incremental_player_stats"), expected)


def test_change_feed_compares_sets_of_versions(archive):
    def get_event_versions(raw_events):
        event_types = {
            row.pop("event_type_sk"): row
            for row in run_sql("dim_event_type", raw_events=raw_events)
        }
        versions = defaultdict(set)
        for row in drop_columns(
            run_sql("flat_events", raw_events=raw_events), "event_type_sk"
        ):
            event_type = event_types[row.pop("kind_number")]
            related_ids = row.pop("related_event_ids")
            if row["event_id"] is not None:
                versions[row["match_id"], row["event_id"]].add(
                    (str(event_type), str(related_ids), *row.values())
                )
        return versions

    deliveries = event_files_with_match_id(archive)
    affected_match_ids = {file["match_id"] for file in deliveries}
    old = get_event_versions(
        [
            row
            for row in archive.rows("raw_events")
            if row["match_id"] in affected_match_ids
        ]
    )
    new = get_event_versions(files.raw_rows(deliveries))
    expected = [
        {
            "match_id": key[0],
            "event_id": key[1],
            "change_type": (
                "insert" if key not in old else "delete" if key not in new else "update"
            ),
            "old_versions": len(old.get(key, ())),
            "new_versions": len(new.get(key, ())),
        }
        for key in old.keys() | new.keys()
        if old.get(key) != new.get(key)
    ]
    assert_same_rows(archive.query("event_change_feed"), expected)


def test_merge_is_atomic_and_idempotent(spark, archive_of, tmp_path):
    delivered = [match(2), match(3, score=(None, 4)), match(4), match(None)]
    source = archive_of(
        raw_matches=[match(1), match(2), match(3)],
        landing_files=[delivery(1, "matches/1/1.json", delivered, landed_day=-9)],
    )

    def open_table():
        return VersionedTable(spark, str(tmp_path), "match_id")

    def merge():
        return dict(
            merge_matches(open_table(), source.read("landing_files"))
            .select("match_id", "action")
            .collect()
        )

    open_table().create_if_missing(Archive(spark, source.folder).star("dim_match"))
    with stopping_at(VersionedTable, "_publish"):
        merge()
    assert_same_rows(open_table().read(), source.sql("dim_match"))
    assert len(open_table().superseded_loads()) == 1

    assert merge() == {1: "kept", 2: "unchanged", 3: "updated", 4: "inserted"}
    merged_version = open_table().version
    assert merge() == {1: "kept", 2: "unchanged", 3: "unchanged", 4: "unchanged"}
    assert open_table().version == merged_version


def test_new_keys_are_appended_and_stale_writer_is_rejected(spark, tmp_path):
    location = f"{tmp_path}/my table"
    VersionedTable(spark, location, "id").create_if_missing(spark.range(10))
    writer, stale_writer = (VersionedTable(spark, location, "id") for _ in range(2))
    writer.upsert(spark.range(10, 20))
    assert writer.superseded_loads() == []
    writer.compact()
    assert (len(writer.version.loads), len(writer.superseded_loads())) == (1, 2)
    writer.replace(spark.range(9, 11), spark.range(0))
    with pytest.raises(FileExistsError):
        stale_writer.upsert(spark.range(50))
    assert VersionedTable(spark, location, "id").read().count() == 18


def test_upserts_spanning_many_files_write_only_updated_rows(spark, tmp_path):
    def count_stored_rows():
        return spark.read.parquet(f"{tmp_path}/data/*/rows").count()

    events_df = spark.range(20_000).selectExpr(
        "nullif(id % 1000, 0) AS match_id", "'first' AS version"
    )
    table = VersionedTable(spark, str(tmp_path), "match_id")
    with session_settings(spark, MANY_PARTITIONS):
        table.create_if_missing(events_df)
    assert len(table.read().inputFiles()) >= 32
    for version in ("second", "third"):
        table.upsert(
            events_df.filter("coalesce(match_id, 0) % 25 = 0").selectExpr(
                "match_id", f"'{version}' AS version"
            )
        )
    assert count_stored_rows() == 20_000 + 2 * 800
    assert dict(table.read().groupBy("version").count().collect()) == {
        "first": 19_200,
        "third": 800,
    }


def test_read_keys_pushes_down_range_filters(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "key")
    table.create_if_missing(spark.range(1000).selectExpr("nullif(id, 0) AS key"))
    keys_df = spark.createDataFrame([(None,), (3,), (900,), (902,)], "key bigint")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        pushed_filters = final_plan(table.read_keys(keys_df)).split("PushedFilters")[1]
    assert (
        "LessThanOrEqual(key,3)" in pushed_filters
        and "GreaterThanOrEqual(key,900)" in pushed_filters
    )
    assert_same_rows(table.read_keys(keys_df), keys_df)


def test_event_loads_across_multiple_batches(spark, archive_of, tmp_path):
    updated_id = 1
    emptied_id = 5000
    untouched_id = 90_000

    def open_tables():
        return EventTables(spark, str(tmp_path))

    def load(deliveries):
        report_df = open_tables().load(
            archive_of(landing_files=deliveries).read("landing_files")
        )
        return {
            row.match_id: (row.action, row.rows_after) for row in report_df.collect()
        }

    def get_data_files(match_id):
        stored_df = spark.read.parquet(
            *(
                file
                for file in open_tables().facts.read().inputFiles()
                if "/rows/" in file
            )
        )
        return (
            stored_df.filter(f"match_id = {match_id}")
            .select("_metadata.file_path")
            .collect()
        )

    source = archive_of(
        raw_events=[
            event(match_id=key) for key in (updated_id, emptied_id, untouched_id)
        ]
    )
    with session_settings(spark, MANY_PARTITIONS):
        open_tables().create_if_missing(source.read("raw_events"))
    initial_types = collect_rows(open_tables().types.read())
    untouched_files = get_data_files(untouched_id)

    deliveries = [
        delivery(1, f"a/events/{updated_id}.json", [event("Duel"), event()]),
        delivery(2, f"a/events/{emptied_id}.json", []),
    ]
    with stopping_at(VersionedTable, "_publish", after=True):
        load(deliveries)
    assert load(deliveries) == {
        updated_id: ("replaced", 2),
        emptied_id: ("replaced", 0),
        untouched_id: ("kept", 1),
    }
    loaded_version = open_tables().facts.version
    rerun_report = {
        updated_id: ("replaced", 2),
        emptied_id: ("added", 0),
        untouched_id: ("kept", 1),
    }
    assert load(deliveries) == rerun_report

    deliveries += [
        delivery(3, f"a/events/{updated_id}.json", [event()], landed_day=-1),
        delivery(4, f"a/events/{untouched_id}.json", "[{"),
    ]
    assert load(deliveries) == rerun_report
    assert open_tables().facts.version == loaded_version
    deliveries += [delivery(5, f"b/events/{updated_id}.json", [event()])]
    assert load(deliveries) == rerun_report | {updated_id: ("replaced", 3)}

    assert get_data_files(untouched_id) == untouched_files
    types = collect_rows(open_tables().types.read())
    assert len(types) == 2 and initial_types[0] in types
    assert {row["event_type_sk"] for row in types} == {
        row.event_type_sk for row in open_tables().facts.read().collect()
    }


def test_refresh_deletes_player_missing_from_correction(spark, archive_of, tmp_path):
    corrected_event = event(player=100)
    source = archive_of(
        raw_events=[event(player=100), event(player=101), event(match_id=2)],
        landing_files=[
            delivery(
                1,
                "events/1.json",
                [corrected_event, corrected_event, event(player=100)],
            )
        ],
    )
    mart = PlayerStatsTable(spark, str(tmp_path))
    mart.totals.create_if_missing(Archive(spark, source.folder).player_match_totals)
    for _ in range(2):
        stats_df = mart.refresh(source.read("landing_files"))
        actual_df = stats_df.select(
            "match_id", "player_id", "passes_attempted", "refreshed"
        )
        assert sorted(actual_df.collect()) == [(1, 100, 2, True), (2, 100, 1, False)]


def test_season_store_preserves_all_events(archive):
    matches = {
        row["match_id"]: row
        for row in archive.sql("dim_match")
        if row["match_id"] is not None
    }
    unknown_match = {"season_id": None, "competition_id": None}
    enriched_events = [
        matches.get(row["match_id"], unknown_match) | row
        for row in archive.sql("fact_events")
    ]
    expected = [
        {
            "season_id": season,
            "competition_id": competition,
            "event_rows": len(rows),
            "matches": len({row["match_id"] for row in rows} - {None}),
            "total_xg": total_xg(rows),
        }
        for (season, competition), rows in group_rows(
            enriched_events, "season_id", "competition_id"
        ).items()
    ]
    assert_same_rows(archive.query("partitioned_event_store"), expected)


def test_season_partitions_are_read_and_overwritten_independently(
    spark, archive_of, tmp_path
):
    source = archive_of(
        raw_matches=[match(key, season={"season_id": key * 10}) for key in (1, 2)],
        raw_events=[event(match_id=key) for key in (1, 1, 2, 3)],
    )
    archive = Archive(spark, source.folder)
    store = SeasonEventStore(spark, str(tmp_path / "events"))
    events_df = archive.star("fact_events")
    matches_df = archive.star("dim_match")
    store.write(events_df, matches_df)
    assert "PartitionFilters: [isnotnull(season_id" in final_plan(store.read_season(10))
    untouched_files = sorted(Path(store.location).glob("season_id=10/*"))

    with pytest.raises(Exception, match="made up"):
        store.rewrite_season(
            events_df.withColumn("minute", raise_error("made up").cast("int")),
            matches_df,
            10,
        )
    store.rewrite_season(events_df, matches_df, None)
    store.rewrite_season(events_df.filter("match_id != 2"), matches_df, 20)
    assert dict(store.read().groupBy("season_id").count().collect()) == {10: 2, None: 1}
    assert sorted(Path(store.location).glob("season_id=10/*")) == untouched_files
