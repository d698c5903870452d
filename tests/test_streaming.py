"""Streaming results match batch results regardless of micro-batch boundaries, input order and restarts."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from pitchlake.models import Archive
from pitchlake.session import session_settings
from pitchlake.sources.tables import stream_archive
from pitchlake.sources.versioned import VersionedTable
from pitchlake.streaming import events, matches, monitor
from pitchlake.streaming.files import ingest_event_files
from pitchlake.streaming.runtime import Destination
from tests.support import files
from tests.support.archives import arrow_table
from tests.support.compare import assert_same_rows
from tests.support.faults import stopping_at
from tests.support.records import day, event, sheet


class ArchiveFeed:
    """An append-only archive directory that is streamed as one micro-batch per file.

    To simulate a backfill, each new file's modification time is 90 days earlier than the previous file's.
    """

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.destination = Destination(str(folder / "out"))

    def add(self, table, rows):
        file_index = len(list(self._table_folder(table).iterdir()))
        path = self._table_folder(table) / f"{file_index}.parquet"
        mtime = day(-90 * file_index).timestamp()
        pq.write_table(arrow_table(table, rows), self.folder / "draft")
        os.utime(self.folder / "draft", (mtime, mtime))
        (self.folder / "draft").rename(path)

    def stream(self, table):
        self._table_folder(table)
        return stream_archive(self.spark, str(self.folder), table, bytes_per_batch=1)

    def _table_folder(self, table):
        (self.folder / f"{table}.parquet").mkdir(exist_ok=True)
        return self.folder / f"{table}.parquet"


@pytest.fixture
def feed(spark, tmp_path):
    return ArchiveFeed(spark, tmp_path)


def split_into_three_batches(rows):
    shuffled = random.Random(4).sample(rows, len(rows))
    return shuffled[0::3], shuffled[1::3], shuffled[2::3]


def expected_ingest_report(archive):
    for file in files.audited(archive.rows("landing_files")):
        if file["kind"] == "events":
            records = file["records"] or []
            yield {
                name: file[name] for name in ("delivery_id", "match_id", "status")
            } | {
                "rows_stored": len(records),
                "event_ids": len({record.get("id") for record in records} - {None}),
                "total_xg": float(
                    sum((record.get("shot") or {}).get("xg") or 0 for record in records)
                ),
            }


def run_with_a_replayed_batch(
    feed, table, rows, job, crash_after=(VersionedTable, "_publish")
):
    """Run three batches, forcing a replay of the second by failing between its write and its checkpoint commit."""
    first_batch, second_batch, third_batch = split_into_three_batches(rows)
    feed.add(table, first_batch)
    job(feed.stream(table), feed.destination).result()
    feed.add(table, second_batch)
    with stopping_at(*crash_after, after=True):
        job(feed.stream(table), feed.destination).result()
    feed.add(table, third_batch)
    return job(feed.stream(table), feed.destination).result()


@pytest.mark.parametrize(
    "table, job, statement",
    [
        ("raw_events", events.track_player_stats, "player_match_totals"),
        ("raw_events", events.track_possession, "possession_windows"),
        ("raw_matches", matches.track_matches, "latest_match_versions"),
    ],
)
def test_streaming_upserts_are_idempotent_on_batch_replay(
    rough, feed, table, job, statement
):
    assert_same_rows(
        run_with_a_replayed_batch(feed, table, rough.rows(table), job),
        rough.sql(statement),
    )


def test_monitor_counts_replayed_batch_once_and_groups_by_utc_date(spark, rough, feed):
    def start_monitor(stream_df, destination):
        return monitor.monitor_quality(
            stream_df, Archive(spark, rough.folder).stg_matches, destination
        )

    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        counts_df = run_with_a_replayed_batch(
            feed, "raw_events", rough.rows("raw_events"), start_monitor
        )
    assert_same_rows(counts_df, rough.sql("daily_quality_counts"))


def test_file_ingest_in_one_batch(sample):
    assert_same_rows(sample.query("stream_json_ingest"), expected_ingest_report(sample))


def test_file_ingest_recovers_from_failure_between_table_writes(spark, rough, feed):
    deliveries = rough.rows("landing_files")
    expected = list(expected_ingest_report(rough))
    first_write = (DataFrameWriter, "parquet")
    report_df = run_with_a_replayed_batch(
        feed, "landing_files", deliveries, ingest_event_files, first_write
    )
    assert_same_rows(report_df, expected)
    malformed_ids = {
        row["delivery_id"] for row in expected if row["status"] == "malformed"
    }
    quarantine_df = spark.read.parquet(f"{feed.destination.location}/quarantine").drop(
        "batch"
    )
    assert_same_rows(
        quarantine_df,
        [
            delivery
            for delivery in deliveries
            if delivery["delivery_id"] in malformed_ids
        ],
    )


def test_duplicates_are_dropped_across_restarts(rough, feed):
    batches = split_into_three_batches(rough.rows("raw_events"))
    for batch in (*batches, batches[0]):
        feed.add("raw_events", batch)
        deduplicated_df = events.deduplicate_events(
            feed.stream("raw_events"), feed.destination
        ).result()
    assert_same_rows(deduplicated_df, rough.sql("deduplicated_events"))


def test_running_stream_updates_sink_and_treats_signed_zeros_as_equal(feed):
    job = events.track_player_stats(
        feed.stream("raw_events"), Destination(feed.destination.location, "1 second")
    )
    first_event = event(duration=0.0)
    try:
        for batch, expected_passes in [
            ([first_event], 1),
            ([first_event | {"duration": -0.0}], 1),
            ([event()], 2),
        ]:
            feed.add("raw_events", batch)
            job.query.processAllAvailable()
            assert job.read().first().passes_attempted == expected_passes
    finally:
        job.query.stop()


def test_shots_join_lineups_regardless_of_arrival_order(rough, feed):
    shots = split_into_three_batches(rough.rows("raw_events"))
    lineups = split_into_three_batches(rough.rows("raw_lineups"))
    for new_shots, new_lineups in [
        (shots[0], []),
        (shots[1], lineups[0] + lineups[1]),
        (shots[2], lineups[2]),
    ]:
        feed.add("raw_events", new_shots)
        feed.add("raw_lineups", new_lineups)
        streams = feed.stream("raw_events"), feed.stream("raw_lineups")
        joined_df = events.join_shots_with_lineups(*streams, feed.destination).result()
    assert_same_rows(joined_df, rough.sql("shots_with_lineups"))


def test_shots_and_lineups_are_deduplicated_before_join(feed):
    for table, record in {"raw_events": event("Shot"), "raw_lineups": sheet()}.items():
        for _ in range(6):
            feed.add(table, [record] * 50)
    streams = (
        stream_archive(feed.spark, str(feed.folder), table)
        for table in ("raw_events", "raw_lineups")
    )
    job = events.join_shots_with_lineups(*streams, feed.destination)
    assert job.result().count() == 1
    (join_state,) = (
        state
        for state in job.query.recentProgress[0].stateOperators
        if "Join" in state.operatorName
    )
    assert join_state.numRowsUpdated == 1 + feed.destination.remembered(
        feed.spark, "lanes", first_choice=99
    )


def test_lineup_join_window_is_plus_or_minus_thirty_days_inclusive(archive_of):
    day_offsets = {1: -30.00001, 2: -30, 3: 30, 4: 30.00001}
    lineups = [
        sheet(position=position, landed_at=day(offset))
        for position, offset in day_offsets.items()
    ]
    joined_rows = archive_of(raw_events=[event("Shot")], raw_lineups=lineups).query(
        "stream_shot_lineup_join"
    )
    assert sorted(row["position_id"] for row in joined_rows) == [2, 3]


def test_join_state_holds_one_row_per_lineup_and_bucket(feed):
    feed.add("raw_events", [event("Shot", player=103), event("Shot", player=999)])
    feed.add("raw_lineups", [sheet(players=range(100, 116))])
    job = events.join_shots_with_lineups(
        feed.stream("raw_events"), feed.stream("raw_lineups"), feed.destination
    )
    assert job.result().select(
        "player_id", "shirt_number", "position_id"
    ).collect() == [(103, 7, 1)]
    (join_state,) = (
        state
        for state in job.query.recentProgress[0].stateOperators
        if "Join" in state.operatorName
    )
    assert join_state.numRowsUpdated == 2 + events.SHOT_JOIN_BUCKETS
