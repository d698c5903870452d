"""Deduplication of large tables is exact and shuffles only duplicate candidates."""

import re
from collections import Counter

import pytest

from pitchlake.catalog import queries
from pitchlake.dashboards.matches import possession_sequences
from pitchlake.dashboards.seasons import shot_efficiency
from pitchlake.marts.staging import distinct_events
from pitchlake.models import Archive
from pitchlake.operators import repeats
from pitchlake.plans.star_build import build_from_archive
from pitchlake.plans.warehouse import SOURCE_TABLES, Warehouse
from pitchlake.session import session_settings
from pitchlake.sources import scratch
from pitchlake.star.facts import fact_events_with_type_name
from tests.support.compare import assert_same_rows
from tests.support.plans import stored_plans
from tests.support.records import event


@pytest.fixture
def sifting(monkeypatch):
    """Force the large-table path, which prefilters duplicate candidates, for every non-empty table."""
    monkeypatch.setattr(repeats, "SMALL_TABLE_ROWS", 0)


def generate_events_with_duplicates(archive_of, num_events):
    """Generate synthetic events, ten per possession, with the first 1,000 duplicated."""
    archive = archive_of(raw_events=[event()])
    ids_df = archive.spark.range(num_events + 1000).selectExpr(
        f"id % {num_events} AS id"
    )
    ids_df = ids_df.selectExpr("string(id) AS event_id", "id div 10 AS possession_id")
    return ids_df.crossJoin(
        fact_events_with_type_name(archive.read("raw_events")).drop(*ids_df.columns)
    )


def count_shuffled_event_rows(df, capsys):
    """Run the query and count the rows in shuffles whose first hash partitioning key is event_id."""
    df.collect()
    df.explain("formatted")
    plan = capsys.readouterr().out
    event_exchanges = re.findall(
        r"\((\d+)\) Exchange\n.*\nArguments: hashpartitioning\(event_id#", plan
    )
    stages = re.findall(
        r"ShuffleQueryStage .*rowCount=(\S+)\)\n.*Exchange \((\d+)\)", plan
    )
    return sum(
        float(row_count)
        for row_count, exchange in stages
        if exchange in event_exchanges
    )


def test_deduplication_avoids_shuffling_unique_events(archive_of, capsys):
    summary_df = (
        distinct_events(generate_events_with_duplicates(archive_of, 1_100_000))
        .groupBy("copies")
        .count()
    )
    assert 1000 <= count_shuffled_event_rows(summary_df, capsys) < 30_000
    assert dict(summary_df.collect()) == {1: 1_099_000, 2: 1000}


@pytest.mark.parametrize("words", [1, repeats.MAX_FILTER_WORDS])
def test_duplicate_counts_are_exact_with_hash_collisions_or_saturated_filter(
    spark, sifting, monkeypatch, words
):
    monkeypatch.setattr(repeats, "MAX_FILTER_WORDS", words)
    colliding_rows = [(None, 5, None), (5, None, None)]
    duplicate_rows = [(1, 1, 0.0), (1, 1, -0.0), (None, None, None), (None, None, None)]
    rows = colliding_rows + duplicate_rows + [(i % 700, 2, 1.5) for i in range(1000)]
    actual = repeats.deduplicate_with_counts(
        spark.createDataFrame(rows, "a int, b int, c double")
    ).collect()
    assert Counter(actual) == Counter(
        (*row, copies) for row, copies in Counter(rows).items()
    )


def test_unique_rows_produce_no_duplicate_candidates(spark, sifting):
    assert repeats.find_duplicate_candidates(spark.range(500)).isEmpty()
    assert sorted(repeats.deduplicate_with_counts(spark.range(500)).collect()) == [
        (i, 1) for i in range(500)
    ]


@pytest.mark.parametrize(
    "name",
    ["quality_report", "player_match_stats", "team_match_stats", "passing_network"],
)
def test_marts_match_reference_sql_with_prefilter(spark, rough, sifting, name):
    assert_same_rows(queries()[name](spark, rough.folder), rough.sql(name))


def test_prefilter_runs_in_jvm_and_prunes_unused_fields(spark, rough, sifting, capsys):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        queries()["distinct_events"](spark, rough.folder).explain()
    plan = capsys.readouterr().out
    assert "raw_events.parquet" in plan
    assert not re.search("Broadcast|Cartesian|Python|technique|related_events", plan)


def test_star_schema_and_warehouse_use_zstd_compression(spark, rough, tmp_path):
    star = build_from_archive(spark, rough.folder, str(tmp_path), SOURCE_TABLES)
    warehouse = Warehouse.temporary(spark)
    warehouse.load(str(tmp_path))
    for df in (
        star["fact_events"],
        warehouse.table("fact_events"),
        warehouse.publish("teams", star["dim_team"]),
    ):
        assert {file.split(".")[-2] for file in df.inputFiles()} == {"zstd"}


def test_shot_deduplication_skips_candidate_search_over_all_events(
    spark, rough, sifting
):
    models = Archive(spark, rough.folder)
    with stored_plans() as plans:
        drilldown_df = shot_efficiency(models.unsifted_events, models.stg_matches)
    assert not plans
    assert_same_rows(drilldown_df, rough.sql("shot_efficiency_drilldown"))


def test_possession_sequences_shuffle_full_rows_only_for_duplicate_candidates(
    archive_of, sifting, capsys
):
    summary_df = (
        possession_sequences(generate_events_with_duplicates(archive_of, 50_000))
        .groupBy("event_count")
        .count()
    )
    assert 1000 <= count_shuffled_event_rows(summary_df, capsys) < 5000
    assert dict(summary_df.collect()) == {10: 5000}


def test_possession_sequences_match_reference_sql_with_prefilter(spark, rough, sifting):
    assert_same_rows(
        queries()["possession_sequences"](spark, rough.folder),
        rough.sql("possession_sequences"),
    )


@pytest.mark.parametrize(
    "name", ["marts_build", "distinct_events", "team_season_features"]
)
def test_query_shuffles_full_rows_only_for_duplicate_candidates(
    spark, archive_of, sifting, monkeypatch, capsys, name
):
    # Synthetic data: 2,000 events, with the first 100 duplicated.
    base_event = event()
    archive = archive_of(
        raw_events=[base_event | {"id": str(i % 2000)} for i in range(2100)]
    )
    shuffled_row_counts = []
    original_store = scratch.store

    def store_spy(df, folder):
        shuffled_row_counts.append(count_shuffled_event_rows(df, capsys))
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "store", store_spy)
    shuffled_row_counts.append(
        count_shuffled_event_rows(queries()[name](spark, archive.folder), capsys)
    )
    assert 100 <= sum(shuffled_row_counts) < 200
