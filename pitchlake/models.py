"""The model dependency graph, from the star schema to the scouting profiles.

Each model is a lazy DataFrame, defined on first access. Assigning a materialized table to an attribute makes
downstream models read that table instead. The first access to `distinct_events` also triggers duplicate detection.
"""

from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from pitchlake.marts import passing, players, staging, teams
from pitchlake.operators.joins import lookup_join
from pitchlake.scouting import managers, profiles
from pitchlake.sources.scratch import materialize
from pitchlake.sources.tables import read_archive
from pitchlake.star.catalog import TableSource, star_table
from pitchlake.star.facts import fact_events_with_type_name
from pitchlake.styles import features


class Models:
    """Models built on a star schema from any table source."""

    def __init__(self, star: TableSource):
        self.star = cache(star)

    def store_mart_events(self) -> None:
        """Materialize `mart_events` so that deduplication, the most expensive step, runs once for all marts."""
        self.mart_events = materialize(self.mart_events)

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.star("fact_events"))

    @cached_property
    def stg_matches(self) -> DataFrame:
        return staging.stg_matches(self.star("dim_match"))

    @cached_property
    def stg_players(self) -> DataFrame:
        return self.star("dim_player")

    @cached_property
    def stg_teams(self) -> DataFrame:
        return self.star("dim_team")

    @cached_property
    def stg_event_types(self) -> DataFrame:
        return self.star("dim_event_type")

    @cached_property
    def named_events(self) -> DataFrame:
        event_type_names = self.stg_event_types.select(
            "event_type_sk", "event_type_name"
        )
        return lookup_join(
            self.star("fact_events"), event_type_names, ["event_type_sk"]
        )

    @cached_property
    def distinct_events(self) -> DataFrame:
        return staging.distinct_events(self.named_events)

    @cached_property
    def unsifted_events(self) -> DataFrame:
        """The same rows as `distinct_events`, for queries that benefit from filter pushdown or read only the keys."""
        return staging.distinct_events(self.named_events, sift=False)

    @cached_property
    def mart_events(self) -> DataFrame:
        return self.distinct_events.selectExpr(*staging.MART_INPUT_COLUMNS)

    @cached_property
    def player_match_totals(self) -> DataFrame:
        return players.player_match_totals(self.mart_events)

    @cached_property
    def player_match_stats(self) -> DataFrame:
        return players.player_match_stats(
            self.player_match_totals, self.stg_matches, self.stg_players, self.stg_teams
        )

    @cached_property
    def player_season_totals(self) -> DataFrame:
        return players.player_season_totals(self.player_match_totals, self.stg_matches)

    @cached_property
    def player_season_aggregates(self) -> DataFrame:
        return players.player_season_aggregates(
            self.player_season_totals, self.stg_players, self.stg_teams
        )

    @cached_property
    def match_totals(self) -> DataFrame:
        return teams.match_totals(self.mart_events, self.stg_matches)

    @cached_property
    def team_match_stats(self) -> DataFrame:
        return teams.team_match_stats(self.match_totals, self.stg_teams)

    @cached_property
    def passing_network(self) -> DataFrame:
        return passing.passing_network(self.mart_events)

    @cached_property
    def team_season_features(self) -> DataFrame:
        return features.team_season_features(
            self.team_match_stats, self.passing_network, self.stg_matches
        )

    @cached_property
    def managed_sides(self) -> DataFrame:
        return managers.managed_sides(self.star("dim_match"))

    @cached_property
    def team_season_managers(self) -> DataFrame:
        return managers.team_season_managers(
            self.managed_sides, self.star("dim_manager")
        )

    @cached_property
    def managed_features(self) -> DataFrame:
        return profiles.with_manager_name(
            self.team_season_features, self.team_season_managers
        )

    @cached_property
    def manager_profiles(self) -> DataFrame:
        return profiles.manager_profiles(self.managed_features)


class Archive(Models):
    """Models computed directly from a directory of archive tables, without a materialized star schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = cache(partial(read_archive, spark, data_dir))
        super().__init__(partial(star_table, self.raw))

    @cached_property
    def named_events(self) -> DataFrame:
        return fact_events_with_type_name(self.raw("raw_events"))

    @cached_property
    def team_season_features(self) -> DataFrame:
        """Team-season features. First access materializes the events, which two lazy upstream marts both read."""
        self.store_mart_events()
        return super().team_season_features
