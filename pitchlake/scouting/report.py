"""The scouting app's report for one manager's season."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, zip_with

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.scouting.comparisons import (
    SHORT_LABELS,
    comparison_matrix,
    explode_features,
)
from pitchlake.scouting.profiles import HEADLINE_METRICS, load_profiles
from pitchlake.scouting.twins import TwinSearch
from pitchlake.sources.scratch import materialize
from pitchlake.styles.features import STYLE_FEATURES

IDENTITY = (*TEAM_SEASON_KEY, "team_name", "manager_name", "style_name")


@dataclass(frozen=True)
class ScoutingReport:
    """The target's style and headline metrics, plus a feature comparison with its twins in long and wide format."""

    header: DataFrame
    comparison: DataFrame
    matrix: DataFrame


def scouting_report(
    published_styles: DataFrame,
    manager_name: str | None = None,
    season: str | None = None,
    team_id: int | None = None,
) -> ScoutingReport:
    """Build the report for a target selected as in `similar_managers`, using the published styles without refitting."""
    search = TwinSearch.of(
        load_profiles(published_styles, keep=["style_name"]),
        manager_name,
        season,
        team_id,
    )
    target = search.target_profile().select(
        "*", *alias_columns(rank="0", similarity_score="100D")
    )
    profiles = materialize(union_all([target, search.twins()]))
    target = profiles.filter("rank = 0")
    twins = profiles.filter("rank > 0").drop("vector")

    values = {
        "raw_value": array(*STYLE_FEATURES),
        "scaled_value": col("vector"),
        "scaled_gap": zip_with(
            "vector",
            search.of_target("vector"),
            lambda value, target_value: value - target_value,
        ),
    }
    by_feature = explode_features(
        profiles.withColumns(values),
        ["rank", *IDENTITY, "similarity_score"],
        SHORT_LABELS,
        values,
    )
    return ScoutingReport(
        header=target.select("profile_id", *IDENTITY, *HEADLINE_METRICS),
        comparison=by_feature.select(
            "rank", "feature", *IDENTITY, "similarity_score", *values
        ),
        matrix=comparison_matrix(twins, profiles, target),
    )
