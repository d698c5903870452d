"""Compare the in-memory and join-based graph algorithms with reference implementations."""

import random
from itertools import permutations

import pytest

from pitchlake.operators.graphs.closeness import closeness
from pitchlake.operators.graphs.communities import detect_communities
from pitchlake.operators.graphs.components import connected_components
from pitchlake.operators.graphs.pagerank import pagerank
from pitchlake.sources.scratch import materialize
from tests.support.compare import assert_same_rows, group_rows, index_by_key
from tests.support.graphs import (
    exact_closeness,
    exact_components,
    exact_pagerank,
    modularity,
    get_nodes,
    solve_per_graph,
)

# With the lower limit, each test's large graph is processed with joins and its small graphs in memory.
PARAMETRIZE_MAX_EDGES = pytest.mark.parametrize("max_edges", [10_000, 30])
TEAM_SEASON = ("team_id", "season")


def make_edges(graph, triples):
    return [
        dict(zip(("source", "target", "weight"), triple), graph=graph)
        for triple in triples
    ]


def create_edges_df(spark, edges):
    return materialize(
        spark.createDataFrame(
            edges, "graph string, source bigint, target bigint, weight bigint"
        )
    )


@pytest.fixture
def mixed():
    """Edges of a large null-keyed graph with dangling nodes and self-loops, a single self-loop, and a short path."""
    rng = random.Random(5)
    weights = {
        (rng.randrange(140), rng.randrange(150)): rng.randint(1, 9) for _ in range(900)
    }
    return [
        *make_edges(
            None, [(*endpoints, weight) for endpoints, weight in weights.items()]
        ),
        *make_edges("loop", [(1, 1, 3)]),
        *make_edges("path", [(2**60, 2, 1), (2, -3, 5)]),
    ]


@pytest.mark.parametrize("max_edges, tolerance", [(10_000, 1e-10), (30, 1e-5)])
def test_pagerank(spark, mixed, max_edges, tolerance):
    ranks_df = pagerank(create_edges_df(spark, mixed), ["graph"], tolerance, max_edges)
    assert_same_rows(
        ranks_df,
        solve_per_graph(mixed, ["graph"], exact_pagerank),
        slack={"pagerank": tolerance},
    )


@PARAMETRIZE_MAX_EDGES
def test_closeness(spark, mixed, max_edges):
    actual_df = closeness(create_edges_df(spark, mixed), ["graph"], max_edges)
    assert_same_rows(actual_df, solve_per_graph(mixed, ["graph"], exact_closeness))


@PARAMETRIZE_MAX_EDGES
def test_components_span_long_chains_and_ignore_dangling_edges(spark, max_edges):
    chain = random.Random(6).sample(range(100), 100)
    pairs = [
        *zip(chain, [*chain[1:], None]),
        *((leaf, 200) for leaf in range(200, 230)),
    ]
    pairs += [(300, 999), (301, 999), (302, 303), (302, 303), (303, 302)]
    edges = make_edges(None, [(*pair, 1) for pair in pairs]) + make_edges(
        "other", [(5, 6, 1), (999, None, 1)]
    )
    actual_df = connected_components(
        create_edges_df(spark, edges).drop("weight"), ["graph"], max_edges
    )
    assert_same_rows(actual_df, solve_per_graph(edges, ["graph"], exact_components))


@PARAMETRIZE_MAX_EDGES
def test_detects_planted_communities(spark, max_edges):
    cliques = [range(start, start + 5) for start in (0, 10, 20, 30)]
    clique_edges = [
        (source, target, 9)
        for clique in cliques
        for source, target in permutations(clique, 2)
    ]
    edges = make_edges(
        None, [*clique_edges, (0, 11, 3), (12, 21, 3), (22, 31, 3)]
    ) + make_edges("loop", [(7, 7, 3)])
    expected = [
        {"graph": None, "node": node, "community": clique[0]}
        for clique in cliques
        for node in clique
    ]
    actual_df = detect_communities(create_edges_df(spark, edges), ["graph"], max_edges)
    assert_same_rows(
        actual_df, [*expected, {"graph": "loop", "node": 7, "community": 7}]
    )


def test_random_graph_communities_are_independent_of_max_edges(spark):
    rng = random.Random(7)
    weights = {
        (rng.randrange(40), rng.randrange(40)): rng.randint(1, 3) for _ in range(110)
    }
    edges_df = create_edges_df(
        spark,
        make_edges(
            None, [(*endpoints, weight) for endpoints, weight in weights.items()]
        ),
    )
    assert_same_rows(
        detect_communities(edges_df, ["graph"], max_edges=30),
        detect_communities(edges_df, ["graph"]),
    )


def test_large_graph_keeps_singleton_communities_when_no_merge_improves_modularity(
    spark,
):
    actual_df = detect_communities(
        create_edges_df(
            spark, make_edges("loops", [(node, node, 3) for node in range(5)])
        ),
        ["graph"],
        2,
    )
    assert sorted((row.node, row.community) for row in actual_df.collect()) == [
        (node, node) for node in range(5)
    ]


@pytest.mark.parametrize(
    "name, solve",
    [("network_pagerank", exact_pagerank), ("network_closeness", exact_closeness)],
)
def test_season_network_centrality(archive, name, solve):
    expected = solve_per_graph(archive.sql("season_graphs"), TEAM_SEASON, solve)
    for row in expected:
        row["player_id"] = row.pop("node")
    assert_same_rows(archive.query(name), expected)


def test_passing_communities_locally_maximise_modularity(archive):
    actual = group_rows(archive.query("network_communities"), *TEAM_SEASON)
    graphs = group_rows(archive.sql("season_graphs"), *TEAM_SEASON)
    assert actual.keys() == graphs.keys()
    for key, edges in graphs.items():
        membership = {
            player: row["community_id"]
            for (player,), row in index_by_key(actual[key], "player_id").items()
        }
        assert sorted(membership) == get_nodes(edges)
        score = modularity(edges, membership)
        assert score >= -1e-12
        for row in actual[key]:
            members = [
                player
                for player in membership
                if membership[player] == row["community_id"]
            ]
            assert (row["community_id"], row["community_size"]) == (
                min(members),
                len(members),
            )
            assert row["modularity"] == pytest.approx(score)
            for community_id in set(membership.values()):
                assert (
                    modularity(edges, membership | {row["player_id"]: community_id})
                    <= score + 1e-12
                )
