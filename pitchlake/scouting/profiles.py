"""Scouting profiles, each combining a team-season with its manager and style features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_first, expr, lit

from pitchlake.functions.columns import alias_columns, asc_nulls_last, require_columns
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.ordered import RangePartitionedRows
from pitchlake.operators.ranking import top_n_per_group
from pitchlake.sources.scratch import materialize
from pitchlake.styles.features import (
    MIN_MATCHES_PER_PROFILE,
    STYLE_FEATURES,
    profiled_team_seasons,
)

# Appended to the team name to form a placeholder when the manager is unknown.
PLACEHOLDER_MANAGER_SUFFIX = " Manager"
PREVIEW_ROWS = 20
HEADLINE_METRICS = ("avg_possession", "pressing_intensity", "avg_passes", "avg_xg")

TEAM_LABEL = "concat(team_name, ' (', season, ')')"


def with_manager_name(
    team_seasons: DataFrame, team_season_managers: DataFrame
) -> DataFrame:
    """Add the main manager's name to each team-season, falling back to a placeholder based on the team name."""
    names = team_season_managers.select(*TEAM_SEASON_KEY, "manager_name")
    return _fill_missing_manager_name(
        lookup_join(team_seasons, names, TEAM_SEASON_KEY, nulls_match=True)
    )


def _fill_missing_manager_name(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "manager_name",
        expr(f"coalesce(manager_name, team_name || '{PLACEHOLDER_MANAGER_SUFFIX}')"),
    )


def manager_profiles(features_with_manager: DataFrame, *keep: str) -> DataFrame:
    """Return style features with a profile id, labels and the `keep` columns. A label is null if any input is null."""
    return features_with_manager.select(
        *TEAM_SEASON_KEY,
        "team_name",
        "manager_name",
        *alias_columns(
            profile_id="concat(manager_name, ' (', team_name, ' ', season, ')')",
            team_label=TEAM_LABEL,
            display_label="concat(season, ' @ ', team_name, ' (', string(matches_played), ' matches)')",
        ),
        "matches_played",
        *STYLE_FEATURES,
        *keep,
    )


def load_profiles(
    df: DataFrame, min_matches: int = MIN_MATCHES_PER_PROFILE, keep: Sequence[str] = ()
) -> DataFrame:
    """Load profiles from a stored table, such as the published styles, matching column names case-insensitively."""
    required_columns = [
        *TEAM_SEASON_KEY,
        "team_name",
        "manager_name",
        "matches_played",
        *STYLE_FEATURES,
        *keep,
    ]
    eligible = require_columns(df, required_columns).filter(
        col("matches_played") >= min_matches
    )
    return manager_profiles(_fill_missing_manager_name(eligible), *keep)


def profile_names(
    sides: DataFrame, teams: DataFrame, team_season_managers: DataFrame
) -> DataFrame:
    """Return the team, season and manager of every profile from match data, without reading events."""
    named_sides = lookup_join(sides, teams.select("team_id", "team_name"), ["team_id"])
    return with_manager_name(profiled_team_seasons(named_sides), team_season_managers)


def selectable_managers(profiles: DataFrame) -> DataFrame:
    """Drop profiles with a null, blank or placeholder manager name. If none remain, return all with a non-null name."""
    name = col("manager_name")
    valid_profiles = profiles.filter(
        name.rlike(r"\P{IsWhite_Space}") & ~name.endswith(PLACEHOLDER_MANAGER_SUFFIX)
    )
    return (
        profiles.filter(name.isNotNull())
        if valid_profiles.isEmpty()
        else valid_profiles
    )


def manager_directory(profiles: DataFrame) -> DataFrame:
    """Return the selectable manager names, numbered in code point order."""
    names = profiles.groupBy("manager_name").agg(
        *alias_columns(profiles="count(*)", latest_season="max(season)")
    )
    sorted_names = RangePartitionedRows.of(
        selectable_managers(materialize(names)), [], ["manager_name"]
    )
    numbered = sorted_names.running_sums(list_position="1").to_frame()
    return numbered.select("manager_name", "list_position", "profiles", "latest_season")


def season_cards(
    published_styles: DataFrame, manager_name: str | None = None
) -> DataFrame:
    """Return the seasons of one or all selectable managers, with style and headline metrics."""
    cards = selectable_managers(
        load_profiles(published_styles, keep=["style_name"])
    ).select(
        "manager_name",
        *TEAM_SEASON_KEY,
        "display_label",
        "profile_id",
        "style_name",
        *HEADLINE_METRICS,
    )
    return (
        cards
        if manager_name is None
        else cards.filter(col("manager_name") == manager_name)
    )


def watchlist(features: DataFrame, team_names: Sequence[str]) -> DataFrame:
    """Return all season profiles whose team name exactly matches one of `team_names`."""
    return features.filter(col("team_name").isin(list(team_names)))


def preview(features: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of the feature table in display order, latest season first, with the total row count."""
    columns = ["team_id", "team_name", "season", "avg_possession", "pressing_intensity"]
    df = materialize(features.select(*columns))
    order = [desc_nulls_first("season"), *asc_nulls_last("team_name", "team_id")]
    top_rows = top_n_per_group(
        df.orderBy(*order).limit(num_rows), [lit(1)], order, num_rows, "list_position"
    )
    return top_rows.select(
        "list_position", *columns, lit(df.count()).cast("bigint").alias("total_rows")
    )
