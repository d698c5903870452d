"""Tests for the full builds, the warehouse load and the monthly refresh."""

from unittest import mock

import pytest

from pitchlake.functions.columns import require_columns
from pitchlake.ingest.deliveries import get_min_valid_match_id
from pitchlake.ingest.json_folder import ParsedFolder, TrialScope
from pitchlake.ingest.raw_zone import RawZone
from pitchlake.plans.gold_build import GOLD_TABLE_PAGES
from pitchlake.plans.marts_build import MARTS, TEST_RESULTS
from pitchlake.plans.refresh import RefreshRun, refreshed_raw_table
from pitchlake.plans.runs import read_run_history, run_stages
from pitchlake.plans.star_build import (
    build_from_archive,
    build_from_deliveries,
    read_star_table,
    table_report,
)
from pitchlake.plans.warehouse import SOURCE_TABLES, RebuiltSourceError, Warehouse
from pitchlake.quality.release import KEY_COLUMNS, MART_KEYS
from pitchlake.session import session_settings
from pitchlake.star.catalog import STAR_TABLES
from tests.support import files
from tests.support.archives import arrow_table, run_sql, sql_table
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    index_by_key,
    nulls_last,
    select_columns,
)
from tests.support.faults import stopping_at
from tests.support.plans import final_plan
from tests.support.records import delivery, event, match, sheet

COLUMN_COUNTS = dict(zip(STAR_TABLES, [6, 3, 5, 3, 4, 5, 14, 9, 3, 6, 7, 39]))


def expected_report(**raw):
    for name, column_count in COLUMN_COUNTS.items():
        keys = sql_table(name, **raw).column(0).to_pylist()
        counts = {
            "row_count": len(keys),
            "column_count": column_count,
            "key_count": len(set(keys) - {None}),
        }
        yield {"table_name": name} | counts


def refreshed_raw_tables(archive):
    deliveries = archive.rows("landing_files")
    tables = {}
    for kind in ("competitions", "matches"):
        tables[f"raw_{kind}"] = archive.rows(f"raw_{kind}") + files.raw_rows(
            files.current_deliveries(deliveries, kind)
        )
    for kind in ("lineups", "events"):
        archived_rows = archive.rows(f"raw_{kind}")
        tables[f"raw_{kind}"] = files.with_matches_replaced(
            archived_rows, files.current_deliveries(deliveries, kind)
        )
    return {name: arrow_table(name, rows) for name, rows in tables.items()}


def test_builds_star_schema_from_archive(archive):
    assert_same_rows(
        archive.query("star_schema_build"), expected_report(**archive.tables)
    )


def test_builds_star_schema_from_current_deliveries(archive):
    raw = files.raw_tables(files.current_deliveries(archive.rows("landing_files")))
    assert_same_rows(archive.query("json_star_schema_build"), expected_report(**raw))


def test_malformed_deliveries_are_quarantined(spark, rough, tmp_path):
    rough.query("json_star_schema_build", out_dir=str(tmp_path))
    malformed = [
        file
        for file in files.audited(rough.rows("landing_files"))
        if file["status"] == "malformed"
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/malformed_files"),
        select_columns(malformed, "file_path", "content"),
    )


def test_trial_run_does_not_parse_or_copy_other_matches(spark, archive_of, tmp_path):
    # The truncated files are synthetic test data.
    rows = [
        delivery(i, f"events/{i}.json", "[{" if i < 20 else [event()])
        for i in range(23)
    ]
    deliveries_df = archive_of(landing_files=rows).read("landing_files")
    assert get_min_valid_match_id(deliveries_df) == 20
    with mock.patch.object(
        RawZone, "sync", autospec=True, side_effect=RawZone.sync
    ) as mock_sync:
        assert (
            build_from_deliveries(deliveries_df, str(tmp_path), TrialScope(21))[
                "fact_events"
            ].count()
            == 1
        )
    assert [row.delivery_id for row in mock_sync.call_args.args[1].collect()] == [21]
    assert spark.read.parquet(f"{tmp_path}/malformed_files").isEmpty()


def test_trial_run_reads_one_match(archive):
    current = files.current_deliveries(archive.rows("landing_files"))
    min_match_id = min(
        file["match_id"]
        for file in current
        if file["kind"] == "events" and file["match_id"] is not None
    )
    trial_files = [
        file
        for file in current
        if file["kind"] == "competitions"
        or file["match_id"] == min_match_id
        or (
            file["kind"] == "matches"
            and any(
                record.get("match_id") == min_match_id for record in file["records"]
            )
        )
    ]
    assert_same_rows(
        archive.query("single_match_trial_run"),
        expected_report(**files.raw_tables(trial_files)),
    )


def test_rebuild_overwrites_data_and_preserves_empty_table_schemas(
    spark, rough, archive_of, tmp_path
):
    build_from_archive(spark, rough.folder, str(tmp_path))
    minimal_archive = archive_of(raw_matches=[match()])
    build_from_archive(spark, minimal_archive.folder, str(tmp_path))
    stored_tables = {
        name: spark.read.parquet(str(tmp_path / name)) for name in STAR_TABLES
    }
    assert_same_rows(
        table_report(stored_tables), expected_report(**minimal_archive.tables)
    )


def test_warehouse_load_is_idempotent(archive):
    counts = {name: archive.row_count(name) for name in SOURCE_TABLES}
    expected = [
        {
            "table_name": name,
            "first_load_rows": row_count,
            "second_load_rows": 0,
            "row_count": row_count,
        }
        for name, row_count in counts.items()
    ]
    assert_same_rows(archive.query("warehouse_bulk_load"), expected)


def test_partial_load_failure_does_not_lose_or_duplicate_rows(
    spark, archive_of, tmp_path
):
    source = archive_of(
        raw_events=[event(), event()], raw_matches=[match()], raw_lineups=[sheet()]
    )
    build_from_archive(spark, source.folder, str(tmp_path), SOURCE_TABLES)
    warehouse = Warehouse.temporary(spark)
    assert warehouse.load(str(tmp_path))["fact_events"] == 2

    # Add two more files, one deliberately corrupt, then repair it and retry the load.
    content = next((tmp_path / "fact_events").glob("part-*")).read_bytes()
    (tmp_path / "fact_events/second.parquet").write_bytes(content)
    (tmp_path / "fact_events/third.parquet").write_bytes(content[:-4] + bytes(4))
    with pytest.raises(Exception, match="third.parquet"):
        warehouse.load(str(tmp_path))
    assert warehouse.table("fact_events").count() == 2

    (tmp_path / "fact_events/third.parquet").write_bytes(content)
    assert warehouse.load(str(tmp_path)) == dict.fromkeys(SOURCE_TABLES, 0) | {
        "fact_events": 4
    }
    assert warehouse.table("fact_events").count() == 6
    assert warehouse.source_files("fact_events") == {
        path.name for path in tmp_path.glob("fact_events/*.parquet")
    }


def test_rebuilt_source_is_rejected_and_new_location_repoints_tables(
    spark, archive_of, tmp_path
):
    star_dir = str(tmp_path / "star")
    old_warehouse, new_warehouse = (
        Warehouse(spark, str(tmp_path / name), "moving")
        for name in ("old", "new place")
    )
    build_from_archive(
        spark, archive_of(raw_events=[event()]).folder, star_dir, SOURCE_TABLES
    )
    old_warehouse.load(star_dir)
    build_from_archive(
        spark,
        archive_of(raw_events=[event(), event()]).folder,
        star_dir,
        ["fact_events"],
    )
    with pytest.raises(RebuiltSourceError):
        old_warehouse.load(star_dir)
    assert spark.table("moving.fact_events").count() == 1
    new_warehouse.load(star_dir)
    assert spark.table("moving.fact_events").count() == 2


def test_marts_build_reports_view_and_table_row_counts(archive):
    sources = {
        "stg_players": "dim_player",
        "stg_teams": "dim_team",
        "stg_event_types": "dim_event_type",
    }
    models = dict.fromkeys(
        ["stg_events", "stg_matches", *sources],
        {"layer": "staging", "materialized": "view"},
    )
    models |= dict.fromkeys(MARTS, {"layer": "marts", "materialized": "table"})
    expected = [
        {"model": model, "row_count": archive.row_count(sources.get(model, model))}
        | metadata
        for model, metadata in models.items()
    ]
    assert_same_rows(archive.query("marts_build"), expected)


def test_gold_build_writes_tables_for_all_pages(spark, rough, tmp_path):
    report = index_by_key(
        rough.query("gold_layer_build", out_dir=str(tmp_path)), "table_name"
    )
    ml_queries = {
        "team_styles": "team_styles_build",
        "style_cluster_summary": "style_cluster_summary",
    }
    assert len(report) == 11
    for name, page in GOLD_TABLE_PAGES.items():
        expected = (
            rough.query(ml_queries[name]) if name in ml_queries else rough.sql(name)
        )
        stored_df = require_columns(spark.read.parquet(str(tmp_path / name)), [])
        assert_same_rows(stored_df, expected)
        keys = {row[stored_df.columns[0]] for row in expected} - {None}
        assert tuple(report[name,].values()) == (
            name,
            page,
            len(expected),
            len(expected[0]),
            len(keys),
        )


def test_release_diff_lists_keys_changed_by_refresh(rough):
    raw, expected = refreshed_raw_tables(rough), []
    for mart, keys in MART_KEYS.items():
        mart_keys = [
            (
                "passer_player_id"
                if (mart, key) == ("passing_network", "player_id")
                else key
            )
            for key in keys
        ]
        old = group_rows(rough.sql(mart), *mart_keys)
        new = group_rows(run_sql(mart, **raw), *mart_keys)
        for key in old.keys() | new.keys():
            before, after = old.get(key, []), new.get(key, [])
            value_columns = (
                [name for name in before[0] if name not in mart_keys]
                if before and after
                else []
            )
            changed_columns = [
                name
                for name in value_columns
                if not values_match_across_builds(name, before, after)
            ]
            change_type = (
                "added" if not before else "removed" if not after else "changed"
            )
            if changed_columns or change_type != "changed":
                diff_fields = {
                    "old_rows": len(before),
                    "new_rows": len(after),
                    "changed_columns": changed_columns,
                }
                key_fields = dict.fromkeys(KEY_COLUMNS) | dict(zip(keys, key))
                expected.append(
                    {"model": mart, "change_type": change_type}
                    | key_fields
                    | diff_fields
                )
    assert {row["change_type"] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(rough.query("marts_release_diff"), expected)


def values_match_across_builds(column, *builds):
    has_two_decimals = column.endswith(("_pct", "_per_match", "minus_xg"))
    tolerance = (
        0.0011 if column == "xg_per_shot" else 0.011 if has_two_decimals else 1e-6
    )
    old, new = (
        sorted((row[column] for row in rows), key=nulls_last) for rows in builds
    )
    return old == [
        pytest.approx(value, abs=tolerance) if isinstance(value, float) else value
        for value in new
    ]


def test_monthly_refresh_row_counts_include_archive_and_current_deliveries(sample):
    raw = refreshed_raw_tables(sample)
    layers = dict.fromkeys(STAR_TABLES, "star") | dict.fromkeys(MARTS, "marts")
    expected = [
        {"table_name": name, "layer": layer, "row_count": len(sql_table(name, **raw))}
        for name, layer in layers.items()
    ]
    assert_same_rows(sample.query("monthly_refresh"), expected)


def test_refresh_recovers_from_failure_in_each_stage(spark, rough, tmp_path):
    refresh = RefreshRun(
        spark, rough.folder, str(tmp_path), "2024-12", database="stopped_refresh"
    )
    stages = ["sync", "transform", "load", "models"]
    for stage in stages:
        with stopping_at(RefreshRun, stage, after=True):
            refresh.run(attempts=1)
    refresh.run()
    refresh.run()

    outcomes_df = (
        refresh.history()
        .filter("status != 'started'")
        .orderBy("recorded_at")
        .select("stage", "status")
    )
    assert outcomes_df.collect() == [
        (stage, status) for stage in stages for status in ("failed", "succeeded")
    ]
    raw = refreshed_raw_tables(rough)
    assert_same_rows(
        read_star_table(spark, refresh.star_dir, "dim_match"),
        run_sql("dim_match", **raw),
    )
    for mart in MARTS:
        assert_same_rows(refresh.warehouse.table(mart), run_sql(mart, **raw))
    assert_same_rows(
        refresh.warehouse.table(TEST_RESULTS), run_sql("quality_report", **raw)
    )
    malformed = [
        file
        for file in files.audited(rough.rows("landing_files"))
        if file["status"] == "malformed"
    ]
    assert spark.read.parquet(str(tmp_path / "raw/quarantine")).count() == len(
        malformed
    )


def test_failed_stage_is_retried_and_run_aborts_after_max_attempts(spark, tmp_path):
    stages = {
        "flaky": mock.Mock(side_effect=[OSError("made up"), None]),
        "broken": mock.Mock(side_effect=OSError("made up")),
        "later": mock.Mock(),
    }
    with pytest.raises(OSError):
        run_stages(spark, str(tmp_path), "run", stages, attempts=3, pause_seconds=0)
    assert [stage.call_count for stage in stages.values()] == [2, 3, 0]
    failures_df = (
        read_run_history(spark, str(tmp_path))
        .filter("error = 'OSError: made up'")
        .select("stage", "attempt")
    )
    assert sorted(failures_df.collect()) == [
        ("broken", 1),
        ("broken", 2),
        ("broken", 3),
        ("flaky", 1),
    ]


def test_refresh_avoids_archive_shuffle_for_few_matches_with_many_records(
    spark, archive_of
):
    archived_df = archive_of(raw_events=[event(match_id=0), event(match_id=1)]).read(
        "raw_events"
    )
    parsed_folder = mock.Mock(ParsedFolder)
    parsed_folder.raw.return_value = archived_df.limit(0)
    parsed_folder.delivered_matches.return_value = (
        spark.range(100_000).filter("id % 10000 = 0").toDF("match_id")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        refreshed_df = refreshed_raw_table(archived_df, parsed_folder, "raw_events")
        assert "Exchange hashpartitioning" not in final_plan(refreshed_df)
    assert [row.match_id for row in refreshed_df.collect()] == [1]
