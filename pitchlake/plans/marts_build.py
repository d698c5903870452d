"""Modelling job that builds staging views and marts from a stored star schema, then runs the data tests."""

from pyspark.sql import DataFrame

from pitchlake.models import Models
from pitchlake.plans.warehouse import Warehouse
from pitchlake.quality.suite import quality_report
from pitchlake.session import run_concurrently
from pitchlake.star.catalog import TableSource

STAGING_VIEWS = (
    "stg_events",
    "stg_matches",
    "stg_players",
    "stg_teams",
    "stg_event_types",
)
MATCH_MARTS = ("player_match_stats", "team_match_stats", "passing_network")
MARTS = (*MATCH_MARTS, "player_season_aggregates")
TEST_RESULTS = "data_test_results"


def build_marts(star: TableSource, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the staging views, publish the marts and test results, and return them all keyed by name.

    Test failures are recorded in `data_test_results`; they do not drop rows or fail the job.
    """
    spark, models = warehouse.spark, Models(star)
    for view in STAGING_VIEWS:
        getattr(models, view).createOrReplaceTempView(view)

    models.store_mart_events()
    published = run_concurrently(
        spark, lambda mart: warehouse.publish(mart, getattr(models, mart)), MATCH_MARTS
    )

    models.player_match_totals = published["player_match_stats"]
    models.team_match_stats = published["team_match_stats"]
    downstream = {
        "player_season_aggregates": models.player_season_aggregates,
        TEST_RESULTS: quality_report(models),
    }
    published |= run_concurrently(
        spark, lambda name: warehouse.publish(name, downstream[name]), downstream
    )
    return {view: spark.table(view) for view in STAGING_VIEWS} | published
