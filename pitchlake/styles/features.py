"""Team playing-style features: season aggregates and point-in-time pre-match features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.dates import date_to_season
from pitchlake.marts.staging import with_season
from pitchlake.marts.teams import TEAM_SEASON_KEY, dated_team_matches
from pitchlake.operators.joins import lookup_join

MIN_MATCHES_PER_PROFILE = 5

# Each of these features is the mean of a per-match value; ratios are averaged, not pooled.
MATCH_VALUES = {
    "avg_possession": "possession_pct",
    "avg_passes": "total_passes",
    "avg_shots": "total_shots",
    "avg_xg": "total_team_xg",
    "avg_pressures": "total_pressures",
    "avg_shot_quality": "try_divide(total_team_xg, total_shots)",
    "passing_intensity": "try_divide(total_passes, possession_pct)",
    "pressing_intensity": "try_divide(total_pressures, possession_pct)",
}

# Width is the standard deviation along x and depth along y, matching the existing names in the published tables.
NETWORK_FEATURES = {
    "unique_passers": "count(DISTINCT passer_player_id)",
    "avg_connection_strength": "avg(pass_count)",
    "team_width": "stddev_samp(passer_x)",
    "team_depth": "stddev_samp(passer_y)",
}

# Playing-style features in vector order, mapped to their standardised column names.
STYLE_FEATURES = {
    "avg_possession": "z_possession",
    "avg_passes": "z_passes",
    "avg_shots": "z_shots",
    "avg_xg": "z_xg",
    "pressing_intensity": "z_pressing",
    "avg_shot_quality": "z_shot_quality",
    "team_width": "z_width",
}

PREMATCH_FEATURES = (
    "avg_possession",
    "avg_passes",
    "avg_shots",
    "avg_xg",
    "avg_shot_quality",
    "pressing_intensity",
)


def profiled_team_seasons(team_matches: DataFrame, **measures: str) -> DataFrame:
    """Aggregate `measures` per team-season, keeping only those with enough matches for a profile."""
    return (
        team_matches.groupBy(
            "team_id", "team_name", *alias_columns(season=date_to_season("match_date"))
        )
        .agg(*alias_columns(matches_played="count(DISTINCT match_id)", **measures))
        .filter(f"matches_played >= {MIN_MATCHES_PER_PROFILE}")
    )


def team_season_features(
    team_match_stats: DataFrame, network: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return one row per profiled team-season with its match averages and passing network features."""
    avg_exprs = {name: f"avg({expr})" for name, expr in MATCH_VALUES.items()}
    network_features = (
        with_season(network, matches)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*alias_columns(**NETWORK_FEATURES))
    )
    profiles = profiled_team_seasons(team_match_stats, **avg_exprs)
    features = profiles.join(network_features, list(TEAM_SEASON_KEY), "left")
    return features.select(
        *profiles.columns, *(zeroifnull(name).alias(name) for name in NETWORK_FEATURES)
    )


def scaled_columns(standardised: DataFrame) -> DataFrame:
    """Expand each team-season's style `vector` into seven named columns."""
    feature_exprs = {
        name: f"vector[{index}]" for index, name in enumerate(STYLE_FEATURES.values())
    }
    return standardised.select(*TEAM_SEASON_KEY, *alias_columns(**feature_exprs))


def prematch_features(team_match_stats: DataFrame) -> DataFrame:
    """Compute each team's season-to-date averages before each match.

    The match date itself is excluded to prevent data leakage in training. The window runs over daily totals,
    so each partition has at most 366 rows regardless of how many matches the team plays.
    """
    team_matches = dated_team_matches(team_match_stats)
    daily_key = [*TEAM_SEASON_KEY, "match_date"]
    agg_exprs = {"prior_matches": "count(*)"}
    for name in PREMATCH_FEATURES:
        agg_exprs |= {
            f"sum_{name}": f"sum({MATCH_VALUES[name]})",
            f"count_{name}": f"count({MATCH_VALUES[name]})",
        }

    season_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("match_date")
    prior_days_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = (
        team_matches.groupBy(*daily_key)
        .agg(*alias_columns(**agg_exprs))
        .select(
            *daily_key,
            *(
                zeroifnull(F.sum(name).over(prior_days_window)).alias(name)
                for name in agg_exprs
            ),
        )
    )
    avg_exprs = {
        name: f"try_divide(sum_{name}, count_{name})" for name in PREMATCH_FEATURES
    }
    return lookup_join(team_matches, prior_totals, daily_key).select(
        "team_id",
        "match_id",
        "match_date",
        "season",
        "prior_matches",
        *alias_columns(**avg_exprs),
    )
