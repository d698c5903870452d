"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.marts.passing import IS_PASS
from pitchlake.marts.staging import with_season
from pitchlake.marts.teams import TEAM_SEASON_KEY

# 2^15 registers give a standard error of about 0.6%.
SKETCH_PRECISION = 15
# A percentile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
PERCENTILES = (25, 50, 75, 95)

DISTINCT_COUNT_COLUMNS = {
    "event_ids": ["event_id"],
    "matches": ["match_id"],
    "players": ["player_id"],
    "passing_pairs": ["player_id", "pass_recipient_id"],
}


def estimate_distinct_counts(fact_events: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate distinct events, matches, players and passing pairs per season and across 'all' seasons.

    The overall row merges the per-season HyperLogLog sketches, so the events are scanned once.
    """
    hashes = {
        name: f"if({' OR '.join(f'isnull({column})' for column in columns)}, NULL, xxhash64({', '.join(columns)}))"
        for name, columns in DISTINCT_COUNT_COLUMNS.items()
    }
    sketches = {
        name: f"hll_sketch_agg({name}, {SKETCH_PRECISION})"
        for name in DISTINCT_COUNT_COLUMNS
    }
    per_season = (
        with_season(fact_events.select("match_id", *alias_columns(**hashes)), matches)
        .groupBy(*alias_columns(season="coalesce(season, 'unknown')"))
        .agg(*alias_columns(event_rows="count(*)", **sketches))
    )
    merged = {name: f"hll_union_agg({name}, true)" for name in DISTINCT_COUNT_COLUMNS}
    overall = per_season.select(
        *alias_columns(
            season="'all'", event_rows="coalesce(sum(event_rows), 0)", **merged
        )
    )
    estimates = {
        name: f"hll_sketch_estimate({name})" for name in DISTINCT_COUNT_COLUMNS
    }
    return per_season.union(overall).select(
        "season", "event_rows", *alias_columns(**estimates)
    )


def estimate_pass_quantiles(
    distinct_events: DataFrame, matches: DataFrame
) -> DataFrame:
    """Estimate pass-length percentiles per team-season to distinguish short from direct passing."""
    passes = distinct_events.filter(f"{IS_PASS} AND pass_length IS NOT NULL")
    fractions = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    percentiles_expr = (
        f"percentile_approx(pass_length, array({fractions}), {QUANTILE_ACCURACY})"
    )
    percentile_cols = {
        f"p{percent}": f"lengths[{index}]" for index, percent in enumerate(PERCENTILES)
    }
    return (
        with_season(passes, matches)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*alias_columns(passes="count(*)", lengths=percentiles_expr))
        .select(*TEAM_SEASON_KEY, "passes", *alias_columns(**percentile_cols))
    )
