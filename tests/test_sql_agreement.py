"""Every query whose result SQL can state returns exactly the rows of its DuckDB statement."""

import pytest

from pitchlake.catalog import queries, list_sql_files
from tests.support.compare import assert_same_rows, index_by_key

# Queries that return what a statement of another name computes.
STATEMENTS = {name: name for name in queries() if name in list_sql_files()} | {
    "stg_players": "dim_player",
    "stg_teams": "dim_team",
    "stg_event_types": "dim_event_type",
    "raw_zone_sync": "delivery_actions",
    "prematch_feature_store": "prematch_features",
    "stream_event_dedup": "deduplicated_events",
    "stream_player_match_stats": "player_match_totals",
    "stream_possession_windows": "possession_windows",
    "stream_match_upsert": "latest_match_versions",
    "stream_shot_lineup_join": "shots_with_lineups",
    "stream_quality_monitor": "daily_quality_counts",
}

# These are cut to a few decimals from a sum of doubles, whose order can tip an exact half either way.
ROUNDING_TOLERANCES = {
    "goals_minus_xg": 0.01,
    "xg_per_match": 0.01,
    "xg_per_shot": 0.001,
}


def resolve_event_type_keys(rows, dim_event_type):
    """The two engines number the event types differently, so each key is replaced by what it stands for."""
    types = {
        key: {**row, "event_type_sk": None}
        for (key,), row in index_by_key(dim_event_type, "event_type_sk").items()
    }
    assert None not in types
    return [
        row | {"event_type_sk": row["event_type_sk"] and types[row["event_type_sk"]]}
        for row in rows
    ]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_agrees_with_its_sql(archive, sample, name):
    actual = archive.query(name)
    expected = archive.sql(STATEMENTS[name])
    assert expected
    if "event_type_sk" in expected[0]:
        actual = resolve_event_type_keys(actual, archive.query("dim_event_type"))
        expected = resolve_event_type_keys(expected, archive.sql("dim_event_type"))
    assert_same_rows(
        actual, expected, slack=ROUNDING_TOLERANCES if archive is sample else None
    )
