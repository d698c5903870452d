"""Resolution of scouting requests to profiles and their most similar managers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from pitchlake.functions.columns import alias_columns
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.operators.joins import semi_join, lookup_join
from pitchlake.scouting.twins import TARGET_KEY, find_manager_twins

WATCHLIST_SIZE = 3
REQUEST_KEY = ("team_name", "season")


def most_requested_teams(requests: DataFrame, limit: int = WATCHLIST_SIZE) -> list[str]:
    """Return the team names with the most distinct requests, breaking ties by name in ascending order."""
    by_team = requests.dropna(subset="team_name").groupBy("team_name")
    ranked = by_team.agg(*alias_columns(requests="count(DISTINCT request_id)")).orderBy(
        desc("requests"), "team_name"
    )
    return [row.team_name for row in ranked.take(limit)]


def resolve_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each request's lookup status, profile and twins. Twins are computed only for requested profiles.

    If multiple teams share the requested name, the result is marked ambiguous and uses the smallest team id.
    """
    requested_profiles = semi_join(
        profiles, requests.select(*REQUEST_KEY).distinct(), REQUEST_KEY
    )
    selected_profiles = (
        requested_profiles.groupBy(*REQUEST_KEY)
        .agg(
            *alias_columns(
                fitting="count(*)",
                taken="min(struct(isnull(team_id), team_id, profile_id))",
            )
        )
        .select(*REQUEST_KEY, "fitting", "taken.team_id", "taken.profile_id")
    )
    twins_by_target = (
        find_manager_twins(profiles, requested_profiles)
        .groupBy(*TARGET_KEY)
        .agg(
            expr("sort_array(collect_list(struct(rank, manager_name))).manager_name"),
            F.max("similarity_score"),
        )
        .toDF(*TEAM_SEASON_KEY, "names", "best_score")
    )
    results = lookup_join(
        selected_profiles, twins_by_target, TEAM_SEASON_KEY, nulls_match=True
    )
    return lookup_join(
        requests.select("request_id", *REQUEST_KEY).distinct(), results, REQUEST_KEY
    ).select(
        "request_id",
        *alias_columns(
            status="CASE WHEN fitting = 1 THEN 'found' WHEN fitting > 1 THEN 'ambiguous' ELSE 'not_found' END"
        ),
        "team_id",
        "profile_id",
        *alias_columns(
            twins="CASE WHEN fitting > 0 THEN coalesce(array_compact(names), array()) END"
        ),
        "best_score",
    )
