"""Streaming data quality monitoring: daily counts of invalid and late events."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.dates import to_utc_date
from pitchlake.quality.suite import with_unknown_match_flag, with_row_quality_flags
from pitchlake.star.facts import fact_events
from pitchlake.streaming.runtime import Destination, LiveTable

LATE_AFTER_DAYS = 7

# Maps each metric to the SQL predicate for the rows it counts.
DAILY_COUNTS = {
    "event_rows": "true",
    "missing_event_id": "missing_event_id",
    "missing_match_id": "missing_match_id",
    "unknown_match": "unknown_match",
    "xg_out_of_range": "xg_out_of_range",
    "late_rows": f"datediff(landed_date, match_date) > {LATE_AFTER_DAYS}",
}


def daily_counts(flagged_events: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute counts per landing date, pre-aggregating events to a few rows per match and date before the join."""
    pre_aggregated = flagged_events.groupBy(*flagged_events.columns).count()
    count_exprs = {
        name: f"sum(if({condition}, count, 0))"
        for name, condition in DAILY_COUNTS.items()
    }
    joined = with_unknown_match_flag(
        pre_aggregated, matches.select("match_id", "match_date")
    )
    return joined.groupBy("landed_date").agg(*alias_columns(**count_exprs))


def monitor_quality(
    raw_events: DataFrame, matches: DataFrame, destination: Destination
) -> LiveTable:
    """Accumulate quality counts per UTC landing date, validating events against the static `matches` table."""
    flagged = with_row_quality_flags(fact_events(raw_events, ["landed_at"])).withColumn(
        "landed_date", to_utc_date("landed_at")
    )
    flagged = flagged.select(
        "match_id",
        "landed_date",
        "missing_event_id",
        "missing_match_id",
        "xg_out_of_range",
    )
    return destination.accumulate(
        flagged, ["landed_date"], lambda batch_df: daily_counts(batch_df, matches)
    )
