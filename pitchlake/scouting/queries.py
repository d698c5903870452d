"""Scouting queries and similarity searches over the archive in `data_dir`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchlake.models import Archive
from pitchlake.plans.styles_build import publish_styles
from pitchlake.plans.warehouse import Warehouse
from pitchlake.scouting import comparisons, managers, profiles, requests, twins
from pitchlake.scouting.report import scouting_report
from pitchlake.scouting.similar_teams import similar_teams
from pitchlake.sources.scratch import materialize
from pitchlake.sources.tables import read_archive


def team_season_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main manager of each team-season."""
    return Archive(spark, data_dir).team_season_managers


def manager_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's manager spells with their validity dates."""
    archive = Archive(spark, data_dir)
    return managers.manager_spells(archive.managed_sides, archive.star("dim_manager"))


def manager_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team-season's style features with its manager, profile id and display labels."""
    return Archive(spark, data_dir).manager_profiles


def manager_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of selectable manager names."""
    archive = Archive(spark, data_dir)
    names = profiles.profile_names(
        archive.managed_sides, archive.stg_teams, archive.team_season_managers
    )
    return profiles.manager_directory(names)


def manager_season_cards(
    spark: SparkSession, data_dir: str, manager_name: str | None = None
) -> DataFrame:
    """Return the seasons of one or all selectable managers, with style and headline metrics."""
    published = publish_styles(Archive(spark, data_dir), Warehouse.temporary(spark))
    return profiles.season_cards(published.table, manager_name)


def team_profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows of the feature table in display order, with the total row count."""
    return profiles.preview(Archive(spark, data_dir).team_season_features)


def team_watchlist(
    spark: SparkSession, data_dir: str, team_names: Sequence[str] | None = None
) -> DataFrame:
    """Return all season profiles of the given teams, defaulting to the three most requested."""
    archive = Archive(spark, data_dir)
    if team_names is None:
        team_names = requests.most_requested_teams(archive.raw("scouting_requests"))
    return profiles.watchlist(archive.team_season_features, team_names)


def manager_similarity_search(
    spark: SparkSession,
    data_dir: str,
    manager_name: str | None = None,
    season: str | None = None,
    team_id: int | None = None,
) -> DataFrame:
    """Return the five other managers most tactically similar to one manager's season, with key metrics."""
    materialized_profiles = materialize(Archive(spark, data_dir).manager_profiles)
    return twins.similar_managers(materialized_profiles, manager_name, season, team_id)


def manager_scouting_report(
    spark: SparkSession,
    data_dir: str,
    manager_name: str | None = None,
    season: str | None = None,
    team_id: int | None = None,
) -> DataFrame:
    """Compare one manager's season with its twins on every feature, including each profile's style."""
    published = publish_styles(Archive(spark, data_dir), Warehouse.temporary(spark))
    return scouting_report(published.table, manager_name, season, team_id).comparison


def similar_teams_search(
    spark: SparkSession, data_dir: str, target_label: str | None = None
) -> DataFrame:
    """Return the ten same-style team-seasons closest in possession, for one target or for every team-season."""
    published = publish_styles(Archive(spark, data_dir), Warehouse.temporary(spark))
    return similar_teams(published.table, target_label)


def all_manager_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's twins: the five most tactically similar other managers."""
    return twins.find_manager_twins(_searchable_profiles(spark, data_dir))


def approx_manager_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's ten approximate nearest neighbours among other managers, probing only the closest cells."""
    searchable = _searchable_profiles(spark, data_dir)
    nearest = twins.nearest_profiles(
        searchable, reach=twins.APPROXIMATE_REACH, cell_size=twins.APPROXIMATE_CELL_SIZE
    )
    return nearest.select(*twins.TARGET_KEY, "team_id", "season", "rank", "distance")


def twin_feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every target with its twins on each style feature, both unscaled and standardised."""
    searchable = _searchable_profiles(spark, data_dir)
    return comparisons.feature_comparison(
        twins.find_manager_twins(searchable), searchable
    )


def twin_comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per target and feature, with the target and its twins as columns."""
    searchable = _searchable_profiles(spark, data_dir)
    return comparisons.comparison_matrix(
        twins.find_manager_twins(searchable), searchable
    )


def scouting_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scouting request's lookup status, with its profile and twins if found."""
    scouting_requests = read_archive(spark, data_dir, "scouting_requests")
    return requests.resolve_requests(
        scouting_requests, _searchable_profiles(spark, data_dir)
    )


def _searchable_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return twins.build_searchable_profiles(Archive(spark, data_dir).manager_profiles)
