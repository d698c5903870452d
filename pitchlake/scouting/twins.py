"""Manager similarity search: find the other managers ("twins") whose standardised profiles are nearest a target's."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, desc_nulls_last, lit, sqrt

from pitchlake.functions.columns import alias_columns, asc_nulls_last
from pitchlake.functions.vectors import squared_distance
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.operators.neighbours import CELL_SIZE, find_nearest_neighbours
from pitchlake.operators.ranking import top_n_per_group
from pitchlake.operators.scaling import Scaler, standardise
from pitchlake.scouting.profiles import load_profiles, selectable_managers
from pitchlake.styles.features import STYLE_FEATURES

log = logging.getLogger(__name__)

MAX_NEAREST_PROFILES = 10
MAX_TWINS = 5
# Approximate search settings: the fraction of the exact search radius to cover, and a smaller cell size.
APPROXIMATE_REACH = 0.5
APPROXIMATE_CELL_SIZE = 256

TARGET_KEY = ("target_team_id", "target_season")
# Metrics included in search results, mapped to the column names that hold the target's values.
KEY_METRICS = {
    "avg_possession": "target_possession",
    "pressing_intensity": "target_pressing",
    "avg_xg": "target_xg",
}


class NoProfilesError(LookupError):
    """Raised when the profile table is empty."""


class UnknownProfileError(LookupError):
    """Raised when no profile matches the target filters."""


def build_searchable_profiles(profiles: DataFrame) -> DataFrame:
    """Add the standardised feature `vector` used to compute distances between profiles."""
    return standardise(profiles, STYLE_FEATURES)[0]


def nearest_profiles(
    profiles: DataFrame,
    targets: DataFrame | None = None,
    reach: float = 1.0,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the ten nearest profiles of other managers for each target.

    Both inputs must come from `build_searchable_profiles`. `targets` defaults to every profile with a manager name.
    A `reach` below 1 makes the search approximate.
    """

    def to_points(df: DataFrame) -> DataFrame:
        return df.select(
            *alias_columns(
                id="struct(team_id, season)", scope="0", label="manager_name"
            ),
            "vector",
        )

    targets = (profiles if targets is None else targets).filter(
        "manager_name IS NOT NULL"
    )
    return find_nearest_neighbours(
        to_points(targets), to_points(profiles), MAX_NEAREST_PROFILES, reach, cell_size
    ).select(
        *alias_columns(
            target_team_id="target.team_id",
            target_season="target.season",
            target_manager="target_label",
        ),
        "rank",
        "candidate.*",
        *alias_columns(manager_name="candidate_label"),
        "distance",
    )


def find_manager_twins(
    profiles: DataFrame, targets: DataFrame | None = None
) -> DataFrame:
    """Return up to five similar managers per target. `targets` defaults to every profile with a manager name."""
    return _closest_per_manager(nearest_profiles(profiles, targets))


def _closest_per_manager(neighbours: DataFrame) -> DataFrame:
    """Deduplicate each target's neighbours to the closest profile per manager, then keep and score the top five."""
    deduplicated = top_n_per_group(
        neighbours, [*TARGET_KEY, "manager_name"], ["rank"], 1
    )
    top_managers = top_n_per_group(
        deduplicated, TARGET_KEY, ["rank"], MAX_TWINS, "rank"
    )
    return top_managers.select(
        "*", *alias_columns(similarity_score="100 / (1 + distance)")
    )


@dataclass(frozen=True)
class TwinSearch:
    """A single-target similarity search: profiles with their standardised `vector`, and the target row, if any."""

    profiles: DataFrame
    target: Row | None

    @classmethod
    def of(
        cls,
        profiles: DataFrame,
        manager_name: str | None,
        season: str | None,
        team_id: int | None,
    ) -> Self:
        """Standardise the profiles and select the target."""
        profiles = profiles.withColumn(
            "vector", Scaler.fit(profiles, STYLE_FEATURES).vector()
        )
        filters = {"manager_name": manager_name, "season": season, "team_id": team_id}
        return cls(profiles, _choose_target(profiles, filters))

    def of_target(self, column: str) -> Column:
        """Return the target's value for `column` as a typed literal."""
        return lit(self.target and self.target[column]).cast(
            self.profiles.schema[column].dataType
        )

    def target_profile(self) -> DataFrame:
        """Filter the profiles to the target's row."""
        same_team, same_season = (
            col(name).eqNullSafe(self.of_target(name)) for name in TEAM_SEASON_KEY
        )
        return self.profiles.filter(
            lit(self.target is not None) & same_team & same_season
        )

    def twins(self) -> DataFrame:
        """Return the profiles of the most similar managers, with `rank`, `distance` and `similarity_score`."""
        is_other_manager = ~col("manager_name").eqNullSafe(
            self.of_target("manager_name")
        )
        order_by = ["distance", *asc_nulls_last(*TEAM_SEASON_KEY)]
        neighbours = (
            self.profiles.filter(lit(self.target is not None) & is_other_manager)
            .withColumn(
                "distance", sqrt(squared_distance("vector", self.of_target("vector")))
            )
            .select(
                "*",
                *alias_columns(
                    target_team_id=self.of_target("team_id"),
                    target_season=self.of_target("season"),
                ),
            )
            .orderBy(*order_by)
            .limit(MAX_NEAREST_PROFILES)
        )
        return _closest_per_manager(
            top_n_per_group(
                neighbours, TARGET_KEY, order_by, MAX_NEAREST_PROFILES, "rank"
            )
        )


def similar_managers(
    stored_profiles: DataFrame,
    manager_name: str | None = None,
    season: str | None = None,
    team_id: int | None = None,
) -> DataFrame:
    """Return the managers most similar to one manager-season, alongside the target's key metrics.

    Omitted filters default to the first manager in the directory, that manager's latest season and the
    smallest team id. Raises if the given filters match nothing; with no filters and no target, returns no rows.
    """
    search = TwinSearch.of(
        load_profiles(stored_profiles), manager_name, season, team_id
    )
    return search.twins().select(
        "rank",
        *alias_columns(target_profile_id=search.of_target("profile_id")),
        *TEAM_SEASON_KEY,
        "team_name",
        "manager_name",
        "distance",
        "similarity_score",
        *KEY_METRICS,
        *(search.of_target(metric).alias(name) for metric, name in KEY_METRICS.items()),
    )


def _choose_target(
    profiles: DataFrame, filters: dict[str, str | int | None]
) -> Row | None:
    active_filters = {
        column: value for column, value in filters.items() if value is not None
    }
    candidates = (
        profiles if "manager_name" in active_filters else selectable_managers(profiles)
    )
    for column, value in active_filters.items():
        candidates = candidates.filter(col(column) == value)
    target = candidates.orderBy(
        "manager_name", desc_nulls_last("season"), *asc_nulls_last("team_id")
    ).first()
    if target is None and not active_filters:
        log.warning("the profile table has no manager to search for")
    elif target is None and profiles.isEmpty():
        raise NoProfilesError(
            "the profile table has no team-season with enough matches"
        )
    elif target is None:
        raise UnknownProfileError(f"no profile fits {active_filters}")
    return target
