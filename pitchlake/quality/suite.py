"""The data quality suite for staging models and marts, with helpers to find the failing rows and keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from pitchlake.functions.columns import union_all
from pitchlake.models import Models
from pitchlake.operators.joins import lookup_join
from pitchlake.quality.checks import (
    accepted_range,
    accepted_values,
    not_null,
    relationships,
    run_checks,
    unique,
    unique_combination,
)
from pitchlake.sources.tables import read_folder

XG_RANGE = (0, 1)
QUARANTINE_REASONS = (
    "missing_event_id",
    "missing_match_id",
    "unknown_match",
    "xg_out_of_range",
)


def quality_report(models: Models) -> DataFrame:
    """Return the failure count for every check in the suite."""
    event_checks = [
        relationships("match_id", models.stg_matches, "match_id"),
        not_null("match_id"),
        unique("event_id"),
        not_null("event_id"),
        accepted_range("shot_xg", *XG_RANGE),
    ]
    match_checks = [
        unique("match_id"),
        not_null("match_id"),
        accepted_range("home_score", least=0),
    ]
    player_checks = [unique("player_id"), not_null("player_id")]
    player_match_checks = [
        unique_combination("match_id", "player_id"),
        not_null("match_id"),
        accepted_range("total_goals", least=0),
    ]
    team_match_checks = [
        accepted_values("match_result", ["Win", "Loss", "Draw"]),
        accepted_range("possession_pct", 0, 100),
    ]
    return run_checks(
        {
            "stg_events": (models.stg_events, event_checks),
            "stg_matches": (models.stg_matches, match_checks),
            "stg_players": (models.stg_players, player_checks),
            "player_match_stats": (models.player_match_totals, player_match_checks),
            "team_match_stats": (models.team_match_stats, team_match_checks),
        }
    )


def find_duplicate_keys(stg_events: DataFrame, player_matches: DataFrame) -> DataFrame:
    """Return duplicate event ids and players who appear for multiple teams in one match."""
    failures_by_model = {
        "stg_events": unique("event_id").failing_keys(stg_events),
        "player_match_stats": unique_combination("match_id", "player_id").failing_keys(
            player_matches
        ),
    }
    duplicates = union_all(
        keys.withColumn("model", lit(model))
        for model, keys in failures_by_model.items()
    )
    return duplicates.select("model", "event_id", "match_id", "player_id", "row_count")


def with_row_quality_flags(events: DataFrame) -> DataFrame:
    """Add the three row-level quarantine flags to each event."""
    return events.withColumns(
        {
            "missing_event_id": not_null("event_id").fails,
            "missing_match_id": not_null("match_id").fails,
            "xg_out_of_range": accepted_range("shot_xg", *XG_RANGE).fails,
        }
    )


def with_unknown_match_flag(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Join the match columns and add `unknown_match`, which is true when a non-null `match_id` is not in `matches`."""
    joined = lookup_join(
        df, matches.withColumn("unknown_match", lit(False)), ["match_id"]
    )
    return joined.withColumn(
        "unknown_match", expr("coalesce(unknown_match, match_id IS NOT NULL)")
    )


def split_events(
    stg_events: DataFrame, matches: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the clean events and the quarantined events with their reasons, then read back and return both.

    A single pass writes the `verdict=clean` and `verdict=quarantine` partitions of `<out_dir>/checked_events`.
    """
    path = f"{out_dir}/checked_events"
    flagged = with_unknown_match_flag(
        with_row_quality_flags(stg_events), matches.select("match_id")
    )
    flagged = flagged.select(*stg_events.columns, *QUARANTINE_REASONS)
    verdict = expr(f"if({' OR '.join(QUARANTINE_REASONS)}, 'quarantine', 'clean')")
    writer = flagged.withColumn("verdict", verdict).write.partitionBy("verdict")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)

    clean_events = read_folder(
        flagged.sparkSession, f"{path}/verdict=clean", stg_events.schema
    )
    return clean_events, read_folder(
        flagged.sparkSession, f"{path}/verdict=quarantine", flagged.schema
    )
