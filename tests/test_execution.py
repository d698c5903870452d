"""Tests for job execution: scans, shuffles and intermediate data storage."""

import re
from pathlib import Path
from unittest import mock

import pytest

from pitchlake.catalog import queries
from pitchlake.ingest.deliveries import classify_files, parse_files
from pitchlake.ingest.json_folder import TrialScope, read_json_files
from pitchlake.session import session_settings
from pitchlake.sources.scratch import ScratchTables, iterate, materialize, shared_folder
from tests.support.plans import final_plan, stored_plans

EVENT_SCAN = re.compile(r"FileScan parquet \[id#")


@pytest.mark.parametrize(
    "name",
    [
        "player_match_stats",
        "team_match_stats",
        "passing_network",
        "player_contributions",
        "possession_sequences",
        "network_degree_centrality",
        "network_edge_frequency",
        "approx_distinct_counts",
    ],
)
def test_scans_events_once_without_python_udfs_or_forced_broadcast(spark, rough, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(queries()[name](spark, rough.folder))
    assert len(EVENT_SCAN.findall(plan)) <= 1
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_quality_report_scans_events_three_times_and_deduplicates_once(spark, rough):
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "5000"}
    ), stored_plans() as plans:
        plans.append(final_plan(queries()["quality_report"](spark, rough.folder)))
    assert sum(plan.count("raw_events.parquet") for plan in plans) == 3
    assert (
        sum(
            len(re.findall(r"Exchange hashpartitioning\(event_id#\d+, match_id", plan))
            for plan in plans
        )
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, rough):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        shots_plan = final_plan(
            queries()["shot_efficiency_drilldown"](spark, rough.folder)
        )
        duplicates_plan = final_plan(
            queries()["duplicate_key_failures"](spark, rough.folder)
        )
    assert re.search(r"DataFilters: \[[^]]*name = Shot", shots_plan)
    assert "technique" not in shots_plan and "related_events" not in shots_plan
    assert "location" not in duplicates_plan


def test_trial_run_does_not_open_files_for_other_matches(spark, tmp_path):
    (tmp_path / "events").mkdir()
    for match_id in (1, 2):
        (tmp_path / f"events/{match_id}.json").write_text("[{}]")
    files_df = parse_files(
        classify_files(read_json_files(spark, str(tmp_path))), "events"
    )
    (tmp_path / "events/2.json").unlink()
    assert [
        row.file_path for row in TrialScope(1).choose(files_df, "events").collect()
    ] == ["events/1.json"]


def test_intermediate_tables_are_written_to_shared_dir(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(shared_dir) for file in files
    )


def test_scratch_tables_and_previous_iterations_are_cleaned_up(spark):
    shared_dir = Path(shared_folder(spark).removeprefix("file:"))
    initial_count = len(list(shared_dir.iterdir()))
    with ScratchTables(spark) as scratch:
        result_df = scratch.result(scratch.store(spark.range(3)))
    final_df = iterate(
        result_df,
        lambda df: df.selectExpr("id + 1 AS id"),
        lambda df: df.filter("id = 2").isEmpty(),
    )
    assert sorted(final_df.collect()) == [(3,), (4,), (5,)]
    assert len(list(shared_dir.iterdir())) == initial_count + 2


def test_local_mode_falls_back_to_warehouse_dir_without_setting_checkpoint_dir():
    local_spark = mock.Mock(
        **{
            "conf.get": {"spark.sql.warehouse.dir": "/w"}.get,
            "sparkContext.master": "local[2]",
        }
    )
    local_spark.sparkContext.getCheckpointDir.return_value = None
    assert shared_folder(local_spark) == "/w"
    local_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_without_checkpoint_dir_raises():
    cluster_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_spark)


def test_jobs_leave_session_config_unchanged(spark, rough):
    original_conf = spark.conf.getAll
    queries()["stream_match_upsert"](spark, rough.folder)
    assert spark.conf.getAll == original_conf
