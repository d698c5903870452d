"""Centrality and community metrics for team passing networks, per match and per season."""

from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns
from pitchlake.marts.players import PLAYER_MATCH_KEY
from pitchlake.marts.staging import with_season
from pitchlake.marts.teams import TEAM_SEASON_KEY
from pitchlake.operators.graphs.batches import join_node_values
from pitchlake.operators.graphs.closeness import closeness
from pitchlake.operators.graphs.communities import detect_communities
from pitchlake.operators.graphs.pagerank import pagerank
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.ranking import with_group_totals, with_rank
from pitchlake.sources.scratch import materialize

EDGE_ENDPOINT_COLUMNS = ("passer_player_id", "recipient_player_id")


def _drop_null_keys(network: DataFrame) -> DataFrame:
    return network.dropna(subset=["match_id", "team_id", "passer_player_id"])


def _get_distinct_match_edges(network: DataFrame) -> DataFrame:
    """Sum passes per match, team, passer and recipient; the mart has multiple rows if a player has multiple nodes."""
    return (
        _drop_null_keys(network)
        .groupBy("match_id", "team_id", *EDGE_ENDPOINT_COLUMNS)
        .agg(*alias_columns(passes="sum(pass_count)"))
    )


def degree_centrality(network: DataFrame) -> DataFrame:
    """Compute each player's in/out passes, in/out degree and share of the team's weighted degree per match."""
    endpoints_expr = """inline(array(struct(passer_player_id AS player_id, passes AS sent, 0L AS received),
                           struct(recipient_player_id AS player_id, 0L AS sent, passes AS received)))"""
    player_degrees = (
        _get_distinct_match_edges(network)
        .selectExpr("match_id", "team_id", endpoints_expr)
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(
            *alias_columns(passes_out="sum(sent)", passes_in="sum(received)"),
            *alias_columns(
                out_degree="count_if(sent > 0)", in_degree="count_if(received > 0)"
            ),
        )
    )
    with_team_totals = with_group_totals(
        player_degrees, ["match_id", "team_id"], link_ends="sum(passes_out + passes_in)"
    )
    return with_team_totals.select(
        *player_degrees.columns,
        *alias_columns(centrality="(passes_out + passes_in) / link_ends"),
    )


def edge_frequency(network: DataFrame, players: DataFrame) -> DataFrame:
    """Count the matches and passes for each directed edge, ranked by total passes within the team."""
    edge_totals = (
        _get_distinct_match_edges(network)
        .groupBy("team_id", *EDGE_ENDPOINT_COLUMNS)
        .agg(*alias_columns(matches="count(*)", total_passes="sum(passes)"))
    )
    ranked = with_rank(edge_totals, ["team_id"], ["total_passes"], "team_rank")
    for role in ("passer", "recipient"):
        player_names = players.select("player_id", "player_name").toDF(
            f"{role}_player_id", f"{role}_name"
        )
        ranked = lookup_join(ranked, player_names, [f"{role}_player_id"])
    return ranked.select(
        "team_id",
        *EDGE_ENDPOINT_COLUMNS,
        "passer_name",
        "recipient_name",
        "matches",
        "total_passes",
        *alias_columns(passes_per_match="total_passes / matches"),
        "team_rank",
    )


def season_graphs(network: DataFrame, matches: DataFrame) -> DataFrame:
    """Build one directed graph per team-season, weighted by pass count and materialized for the graph algorithms."""
    edges = (
        with_season(_drop_null_keys(network), matches)
        .groupBy(
            *TEAM_SEASON_KEY,
            *alias_columns(source="passer_player_id", target="recipient_player_id"),
        )
        .agg(*alias_columns(weight="sum(pass_count)"))
    )
    return materialize(edges)


def player_pagerank(graphs: DataFrame) -> DataFrame:
    """Compute each player's weighted PageRank per team-season."""
    return pagerank(graphs, TEAM_SEASON_KEY).withColumnRenamed("node", "player_id")


def player_closeness(graphs: DataFrame) -> DataFrame:
    """Compute each player's harmonic closeness centrality per team-season."""
    return closeness(graphs, TEAM_SEASON_KEY).withColumnRenamed("node", "player_id")


def passing_communities(graphs: DataFrame) -> DataFrame:
    """Detect communities of players who pass to each other more than their pass volumes predict.

    Returns one row per player and team-season. `community_id` is the community's smallest player id, `passes`
    counts passes sent and received, and `passes_within` counts those inside the community. `modularity` scores
    the whole team-season: 0 is no better than chance, and values above about 0.3 indicate distinct communities.
    """
    members = detect_communities(graphs, TEAM_SEASON_KEY)
    endpoints_expr = "inline(array(struct(source AS node, target AS partner), struct(target AS node, source AS partner)))"
    edges = join_node_values(
        graphs.selectExpr(*TEAM_SEASON_KEY, "weight", endpoints_expr),
        members,
        TEAM_SEASON_KEY,
    )
    edges = join_node_values(
        edges,
        members.withColumnRenamed("community", "partner_community"),
        TEAM_SEASON_KEY,
        "partner",
    )
    player_totals = edges.groupBy(
        *TEAM_SEASON_KEY, *alias_columns(player_id="node", community_id="community")
    ).agg(
        *alias_columns(
            passes="sum(weight)",
            passes_within="sum(if(community = partner_community, weight, 0))",
        )
    )

    community_key = [*TEAM_SEASON_KEY, "community_id"]
    community_totals = player_totals.groupBy(*community_key).agg(
        *alias_columns(
            community_size="count(*)",
            volume="double(sum(passes))",
            inside="sum(passes_within)",
        )
    )
    modularity_expr = (
        "sum(inside) / sum(volume) - sum(volume * volume) / pow(sum(volume), 2)"
    )
    community_stats = with_group_totals(
        community_totals, TEAM_SEASON_KEY, modularity=modularity_expr
    ).drop("volume", "inside")
    return lookup_join(player_totals, community_stats, community_key, nulls_match=True)
