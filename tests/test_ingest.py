"""Tests for validating, parsing, syncing and landing delivered files. Corrupt contents and paths are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import ArrayType, StructType

from pitchlake.ingest.deliveries import audit_deliveries
from pitchlake.ingest.evolution import EvolvingEventTable
from pitchlake.ingest.json_folder import ParsedFolder
from pitchlake.ingest.raw_zone import RawZone
from pitchlake.sources.schemas import ARCHIVE_TABLES
from pitchlake.sources.versioned import VersionedTable
from tests.support import files
from tests.support.archives import run_sql
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    index_by_key,
    select_columns,
    collect_rows,
    drop_columns,
)
from tests.support.faults import stopping_at
from tests.support.records import delivery

STATUS_BY_CONTENT = {
    "[]": "ok",
    ' [\n{}, {"minute": null, "unknown": {"minute": "x"}, "Minute": "x"}]\n': "ok",
    '[{"id": 7, "timestamp": {"a": [1]}, "duration": 2, "location": [1, null, 2.5e1]}]': "ok",
    "": "malformed",
    "null": "malformed",
    "{}": "malformed",
    "[null]": "malformed",
    "[[]]": "malformed",
    '[{"id": "a"}': "malformed",
    '[{"id": "a"},]': "malformed",
    '[{"id": "a"}] x': "malformed",
    '[{"id": "a"}], []': "malformed",
    '[{"id": "a"}]]}': "malformed",
    '[{"id": "a"}]], "x": [[1]': "malformed",
    '[{"id": "a"}]], "closed": true} garbage': "malformed",
    '[], [{"possession": 0}]]} garbage': "malformed",
    '[]], "values": [[], [{"id": "a"}]': "malformed",
    "[{'id': 'a'}]": "malformed",
    '[{"minute": "12"}]': "malformed",
    '[{"minute": 1.5}]': "malformed",
    '[{"minute": 2147483648}]': "malformed",
    '[{"duration": "NaN"}]': "malformed",
    '[{"counterpress": 1}]': "malformed",
    '[{"pass": []}]': "malformed",
    '[{}, {"pass": {"end_location": [1, "2"]}}, {}]': "malformed",
}


def read_files(folder: str) -> dict[str, str]:
    paths = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes().decode() for path in paths}


def test_audit_matches_reference_parser(archive):
    expected = drop_columns(
        files.audited(archive.rows("landing_files")), "landed_at", "content", "records"
    )
    assert_same_rows(archive.query("json_file_audit"), expected)


def test_audit_quarantines_all_but_single_arrays_of_schema_conforming_objects(
    spark, archive_of, tmp_path
):
    deliveries = [
        delivery(index, f"events/{index}.json", text)
        for index, text in enumerate(STATUS_BY_CONTENT)
    ]
    deliveries_df = archive_of(landing_files=deliveries).read("landing_files")
    quarantine_path = str(tmp_path / "bad")
    audit_rows = audit_deliveries(
        deliveries_df.filter("delivery_id < 12"), quarantine_path
    ).collect()
    audit_rows += audit_deliveries(
        deliveries_df.filter("delivery_id > 6"), quarantine_path
    ).collect()
    assert {
        deliveries[row.delivery_id]["content"]: row.status for row in audit_rows
    } == STATUS_BY_CONTENT
    assert_same_rows(
        spark.read.parquet(quarantine_path),
        [file for file in deliveries if STATUS_BY_CONTENT[file["content"]] != "ok"],
    )


def test_current_file_events_flatten_like_archived_events(archive):
    actual = archive.query("json_fact_events")
    current_files = files.current_deliveries(archive.rows("landing_files"), "events")
    expected = run_sql("fact_events", raw_events=files.raw_rows(current_files))
    record_counts = Counter(
        {file["file_path"]: file["record_count"] for file in current_files}
    )
    assert Counter(row["file_path"] for row in actual) == record_counts

    def replace_keys_with_counts(rows):
        key_counts = Counter(row["event_type_sk"] for row in rows)
        return [
            row
            | {
                "event_type_sk": row["event_type_sk"]
                and key_counts[row["event_type_sk"]]
            }
            for row in rows
        ]

    assert_same_rows(
        replace_keys_with_counts(drop_columns(actual, "file_path")),
        replace_keys_with_counts(expected),
    )


def test_schema_drift_reports_outermost_unknown_fields(archive):
    def find_unknown_fields(value, data_type, prefix=""):
        if isinstance(value, list) and isinstance(data_type, ArrayType):
            return {
                path
                for item in value
                for path in find_unknown_fields(item, data_type.elementType, prefix)
            }
        if not isinstance(value, dict):
            return set()
        if not isinstance(data_type, StructType):
            return {prefix + name for name in value}
        nested_paths = [
            find_unknown_fields(
                value.get(field.name), field.dataType, f"{prefix}{field.name}."
            )
            for field in data_type
        ]
        return {prefix + name for name in value if name not in data_type.names}.union(
            *nested_paths
        )

    occurrences = [
        file | {"field_path": path}
        for file in files.audited(archive.rows("landing_files"))
        for record in file["records"] or []
        for path in find_unknown_fields(record, ARCHIVE_TABLES[f"raw_{file['kind']}"])
    ]
    expected = [
        {
            "kind": kind,
            "field_path": path,
            "deliveries": len({row["delivery_id"] for row in rows}),
            "records": len(rows),
            "first_landed_at": min(row["landed_at"] for row in rows),
        }
        for (kind, path), rows in group_rows(occurrences, "kind", "field_path").items()
    ]
    assert_same_rows(archive.query("json_schema_drift"), expected)


def test_schema_drift_reports_object_keys_in_string_fields_but_ignores_json_strings(
    archive_of,
):
    record = {
        "type": {"name": {"en": {"short": "P"}}},
        "id": '{"quoted": 1}',
        "related_events": ["a", {"to": "b"}],
    }
    drift = archive_of(landing_files=[delivery(1, "events/1.json", [record])]).query(
        "json_schema_drift"
    )
    assert sorted(row["field_path"] for row in drift) == [
        "related_events.to",
        "type.name.en",
    ]


def test_second_sync_parses_only_new_deliveries(spark, archive_of, tmp_path):
    def sync_and_get_ids(*deliveries):
        zone = RawZone(spark, str(tmp_path))
        zone.sync_valid(
            archive_of(landing_files=list(deliveries)).read("landing_files")
        )
        return sorted(
            row.id for row in zone.current_records().raw("raw_events").collect()
        )

    first_batch = [
        delivery(1, "events/1.json", [{"id": "a"}], 5),
        delivery(2, "events/2.json", [{"id": "b"}], 5),
    ]
    assert sync_and_get_ids(*first_batch) == ["a", "b"]
    # Corrupt the first batch so that it would be quarantined if it were parsed again.
    corrupted = [file | {"content": "[{"} for file in first_batch]
    second_batch = [
        delivery(3, "events/2.json", [{"id": "c"}], 6),
        delivery(4, "events/3.json", "[{", 1),
    ]
    assert (
        sync_and_get_ids(*corrupted, *second_batch)
        == sync_and_get_ids(*corrupted, *second_batch)
        == ["a", "c"]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), second_batch[1:])


def test_raw_zone_sync_stores_latest_content_and_is_idempotent(spark, sample, tmp_path):
    zone = RawZone(spark, str(tmp_path))
    sorted_files = sorted(
        sample.rows("landing_files"),
        key=lambda file: (file["landed_at"], file["delivery_id"]),
    )
    latest_content = {file["file_path"]: file["content"] for file in sorted_files}
    assert zone.sync(sample.read("landing_files")) == len(latest_content)
    assert read_files(zone.files_dir) == latest_content
    latest_rows = [row for row in sample.sql("delivery_actions") if row["is_latest"]]
    assert_same_rows(
        zone.manifest().select("file_path", "checksum"),
        select_columns(latest_rows, "file_path", "checksum"),
    )
    assert RawZone(spark, str(tmp_path)).sync(sample.read("landing_files")) == 0


def test_sync_resumes_and_copies_only_newer_changed_content(
    spark, archive_of, tmp_path
):
    def sync(*deliveries):
        return RawZone(spark, str(tmp_path)).sync(
            archive_of(landing_files=list(deliveries)).read("landing_files")
        )

    first_batch = [
        delivery(1, "a.json", "one", 5),
        delivery(2, "b.json", "two", 5),
        delivery(3, "c.json.gz", "", 5),
    ]
    with stopping_at(VersionedTable, "replace"):
        sync(*first_batch)
    assert sync(*first_batch) == 0
    assert (
        sync(
            delivery(4, "a.json", "old", 1),
            delivery(5, "b.json", "TWO", 6),
            delivery(6, "c.json.gz", "", 6),
        )
        == 1
    )
    assert read_files(f"{tmp_path}/files") == {
        "a.json": "one",
        "b.json": "TWO",
        "c.json.gz": "",
    }


def test_sync_prevents_path_traversal_and_collisions(spark, archive_of, tmp_path):
    paths = [
        "../up.json",
        f"{tmp_path}/abs.json",
        "",
        ".",
        "a",
        "a/b.json",
        "a/b.json/c",
        "a//b.json",
        "x" * 300,
    ]
    zone = RawZone(spark, f"{tmp_path}/raw zône")
    deliveries = [
        delivery(index, path, f"sent as {path}") for index, path in enumerate(paths)
    ]
    zone.sync(archive_of(landing_files=deliveries).read("landing_files"))
    stored_files = read_files(zone.files_dir)
    content_by_path = {
        row.file_path: stored_files[row.stored_path]
        for row in zone.manifest().collect()
    }
    assert content_by_path == {path: f"sent as {path}" for path in paths}
    assert sorted(path.name for path in tmp_path.glob("*/*")) == ["files", "manifest"]
    assert [path.name for path in tmp_path.iterdir()] == ["raw zône"]


def test_folder_reader_separates_malformed_files_and_parses_match_id_from_filename(
    spark, tmp_path
):
    folder = tmp_path / "é raw+%41" / "events"
    contents = {
        "events/v 12.json": '[\n{"id": "a"}\n]',
        "events/7.json": "[]",
        "events/8.json": "[{",
        "9.json": "[{}]",
    }
    contents |= {
        "events/1.json": "",
        "events/_3.json": '[{"id": "b"}]',
        ".old/events/4.json": "[]",
    }
    for path, text in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)
    parsed = ParsedFolder.read(spark, str(folder))
    assert sorted(parsed.raw("raw_events").select("id", "match_id").collect()) == [
        ("a", 12),
        ("b", 3),
    ]
    assert sorted(parsed.delivered_matches("events").collect()) == [
        (3,),
        (4,),
        (7,),
        (12,),
    ]
    assert sorted(parsed.malformed_files().collect()) == [
        ("events/1.json", ""),
        ("events/8.json", "[{"),
    ]


def test_evolving_table_stores_every_valid_record(archive):
    audited_files = files.audited(archive.rows("landing_files"))
    valid_files = [
        file for file in audited_files if file["kind"] == "events" and file["records"]
    ]
    records = files.raw_rows(valid_files)
    report = {
        path: row
        for (path,), row in index_by_key(
            archive.query("json_schema_evolution"), "field_path"
        ).items()
    }
    for name, is_declared in {"minute": True, "camera": False}.items():
        assert report[name]["is_declared"] == is_declared
        assert report[name]["filled_rows"] == sum(
            record.get(name) is not None for record in records
        )
        assert report[name]["stored_rows"] == len(records)


@pytest.fixture
def monthly_drops():
    records = [
        {"id": "a", "speed": 1, "camera": 3, "later": None},
        {"id": "b", "later": {"depth": 2}},
        {"id": "c", "speed": 1.5, "camera": {"side": "left"}},
    ]
    return [
        delivery(month, f"events/{month}.json", [record], 31 * month)
        for month, record in enumerate(records)
    ]


def test_new_fields_extend_schema_and_type_changes_trigger_replay(
    spark, archive_of, monthly_drops, tmp_path
):
    def land_deliveries(count):
        table = EvolvingEventTable(spark, str(tmp_path))
        table.land(
            archive_of(landing_files=monthly_drops[:count]).read("landing_files")
        )
        return table

    initial_files = set(land_deliveries(1).read().inputFiles())
    assert initial_files < set(land_deliveries(2).read().inputFiles())
    expected = [
        {"id": "a", "speed": 1.0, "camera": "3", "later": None},
        {"id": "b", "speed": None, "camera": None, "later": {"depth": 2}},
        {"id": "c", "speed": 1.5, "camera": '{"side":"left"}', "later": None},
    ]

    def read_events(table):
        rows = collect_rows(table.read().select("event.*"))
        return [
            row | {"camera": row["camera"] and row["camera"].replace(" ", "")}
            for row in rows
        ]

    assert_same_rows(read_events(land_deliveries(3)), expected)
    table = land_deliveries(3)
    table.replay()
    assert_same_rows(read_events(table), expected)
    report_df = table.field_report().select(
        "field_path", "data_type", "first_month", "earlier_types"
    )
    assert set(report_df.collect()) == {
        ("id", "string", "2024-09", None),
        ("speed", "double", "2024-09", "bigint"),
        ("camera", "string", "2024-09", "bigint"),
        ("later.depth", "bigint", "2024-10", None),
    }
