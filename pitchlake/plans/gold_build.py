"""The reporting job: builds the gold tables for the dashboard pages and the scouting app from the stored marts."""

from pyspark.sql import DataFrame

from pitchlake.dashboards.matches import (
    match_comparison,
    player_contributions,
    pivot_match_sides,
)
from pitchlake.dashboards.seasons import (
    possession_trend,
    season_overview,
    shot_efficiency,
)
from pitchlake.functions.columns import require_columns
from pitchlake.models import Models
from pitchlake.networks.passing import degree_centrality, edge_frequency
from pitchlake.plans.styles_build import STYLES_TABLE, publish_styles
from pitchlake.plans.warehouse import Warehouse
from pitchlake.scouting.profiles import manager_profiles
from pitchlake.scouting.twins import find_manager_twins, build_searchable_profiles
from pitchlake.session import run_concurrently
from pitchlake.star.catalog import TableSource
from pitchlake.styles.reports import cluster_summary

# Maps each published table to the page that displays it.
GOLD_TABLE_PAGES = {
    "season_overview": "season",
    "possession_trend": "season",
    "shot_efficiency_drilldown": "season",
    "match_comparison": "match",
    "player_contributions": "match",
    "network_degree_centrality": "network",
    "network_edge_frequency": "network",
    "style_cluster_summary": "network",
    STYLES_TABLE: "scouting",
    "manager_profiles": "scouting",
    "all_manager_twins": "scouting",
}


def build_gold(
    star: TableSource, marts: TableSource, gold: Warehouse
) -> dict[str, DataFrame]:
    """Publish all tables in `GOLD_TABLE_PAGES`, overwriting existing data, and return the stored tables.

    Only the shot drill-down reads events. Styles are fitted once, and downstream tables read the published result.
    """
    models = Models(star)
    models.team_match_stats, models.passing_network = marts("team_match_stats"), marts(
        "passing_network"
    )
    published_styles = publish_styles(models, gold).table
    styles = require_columns(published_styles, ["cluster", "style_name"])
    tables = {
        "season_overview": season_overview(models.team_match_stats),
        "possession_trend": possession_trend(models.team_match_stats),
        "shot_efficiency_drilldown": shot_efficiency(
            models.unsifted_events, models.stg_matches
        ),
        "match_comparison": match_comparison(
            pivot_match_sides(models.team_match_stats, models.stg_matches)
        ),
        "player_contributions": player_contributions(marts("player_match_stats")),
        "network_degree_centrality": degree_centrality(models.passing_network),
        "network_edge_frequency": edge_frequency(
            models.passing_network, models.stg_players
        ),
        "style_cluster_summary": cluster_summary(styles),
        "manager_profiles": manager_profiles(styles),
        "all_manager_twins": find_manager_twins(
            build_searchable_profiles(manager_profiles(styles))
        ),
    }
    published = run_concurrently(
        gold.spark, lambda name: gold.publish(name, tables[name]), tables
    )
    return published | {STYLES_TABLE: published_styles}
