"""Community detection by modularity maximisation, treating edges as undirected.

Implements the Louvain method (Blondel et al., 2008) with synchronous updates, so the in-memory and join-based
implementations return the same result. In each iteration, every node proposes the move to a neighbouring community
with the highest modularity gain. The best proposal involving a community is its leader, and determines whether
nodes may only leave or only join it in that iteration. A move must match the direction of both its communities. It
is then accepted if it is the leader of both, or if its gain stays positive even with no edges to the other nodes
leaving or joining them. Every iteration therefore increases modularity. When no proposals remain, the communities
are aggregated into the nodes of a coarser graph, whose result is then refined on the finer graph.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from pitchlake.functions.columns import alias_columns
from pitchlake.operators.graphs.batches import (
    MAX_EDGES_IN_MEMORY,
    GraphBatch,
    join_node_values,
    run_graph_algorithm,
)
from pitchlake.operators.ranking import with_group_totals
from pitchlake.sources.scratch import ScratchTables, iterate, materialize


def detect_communities(
    edges: DataFrame, keys: Sequence[str], max_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Assign each `node` to a `community`, identified by its smallest node id. `weight` must hold positive counts."""

    def detect_with_joins(large_graphs: DataFrame) -> DataFrame:
        endpoints_expr = "inline(array(struct(source AS node, target AS other), struct(target AS node, source AS other)))"
        with ScratchTables(edges.sparkSession) as scratch:
            symmetric_edges = large_graphs.selectExpr(
                *keys, endpoints_expr, "double(weight) AS weight"
            )
            return scratch.result(_louvain_with_joins(symmetric_edges, keys, scratch))

    result_ddl = f"community {edges.schema['source'].dataType.simpleString()}"
    assignments = materialize(
        run_graph_algorithm(
            edges, keys, result_ddl, _louvain_in_memory, detect_with_joins, max_edges
        )
    )
    with_min_node = with_group_totals(
        assignments, [*keys, "community"], smallest="min(node)"
    )
    return with_min_node.select(*keys, "node", *alias_columns(community="smallest"))


def _louvain_in_memory(graphs: GraphBatch) -> dict[str, pa.Array]:
    symmetric_edges = np.stack(
        [np.r_[graphs.source, graphs.target], np.r_[graphs.target, graphs.source]]
    )
    weight = np.tile(graphs.weight, 2)
    total_degree = graphs.graph_total(np.bincount(symmetric_edges[0], weight))
    singletons = np.arange(len(graphs))

    def run_louvain(edges: np.ndarray) -> np.ndarray:
        community = _optimize_modularity_in_memory(
            *edges, weight, total_degree, singletons
        )
        if np.array_equal(community, singletons):
            return community
        return _optimize_modularity_in_memory(
            *edges, weight, total_degree, run_louvain(community[edges])[community]
        )

    return {"community": graphs.nodes["node"].take(run_louvain(symmetric_edges))}


def _optimize_modularity_in_memory(
    node: np.ndarray,
    neighbour: np.ndarray,
    weight: np.ndarray,
    total_degree: np.ndarray,
    community: np.ndarray,
) -> np.ndarray:
    node_count = len(community)
    community = community.copy()
    degree = np.bincount(node, weight, node_count)
    weight = np.where(node == neighbour, 0, weight)
    while True:
        pairs, pair_index = np.unique(
            node * node_count + community[neighbour], return_inverse=True
        )
        candidate, target = np.divmod(pairs, node_count)
        is_current = target == community[candidate]
        volume = np.bincount(community, degree, node_count)
        score = np.bincount(pair_index, weight) * total_degree[candidate] - degree[
            candidate
        ] * (volume[target] - is_current * degree[candidate])
        current_score = -degree * (volume[community] - degree)
        current_score[candidate[is_current]] = score[is_current]
        gain = score - current_score[candidate]

        gain_order = np.lexsort((target, candidate, -gain))[
            : np.count_nonzero(gain > 0)
        ]
        proposals = gain_order[
            np.sort(np.unique(candidate[gain_order], return_index=True)[1])
        ]
        if not len(proposals):
            return community
        candidate = candidate[proposals]
        gain = gain[proposals]
        # Interleave each proposal's source (even index) and target (odd index) community, by descending gain.
        affected_communities = np.column_stack(
            [community[candidate], target[proposals]]
        ).ravel()
        position = np.arange(len(affected_communities))
        _, first_index, group_index = np.unique(
            affected_communities, return_index=True, return_inverse=True
        )
        is_leader = first_index[group_index] == position
        matches_direction = first_index[group_index] % 2 == position % 2
        candidate_degree = np.repeat(degree[candidate], 2)
        competing_degree = (
            (
                np.bincount(group_index, candidate_degree * matches_direction)[
                    group_index
                ]
                - candidate_degree
            )
            .reshape(-1, 2)
            .sum(axis=1)
        )
        is_accepted = matches_direction.reshape(-1, 2).all(axis=1) & (
            is_leader.reshape(-1, 2).all(axis=1)
            | (gain > degree[candidate] * competing_degree)
        )
        community[candidate[is_accepted]] = target[proposals][is_accepted]


def _louvain_with_joins(
    edges: DataFrame, keys: Sequence[str], scratch: ScratchTables
) -> DataFrame:
    edges = scratch.store(
        edges.groupBy(*keys, "node", "other").agg(*alias_columns(weight="sum(weight)"))
    )
    degrees = edges.groupBy(*keys, "node").agg(*alias_columns(degree="sum(weight)"))
    singletons = with_group_totals(degrees, keys, total="sum(degree)").withColumn(
        "community", col("node")
    )
    nodes = _optimize_modularity_with_joins(edges, singletons, keys)

    def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        labelled = join_node_values(
            df,
            labels.select(*keys, "node", *alias_columns(label="community")),
            keys,
            column,
        )
        return labelled.withColumn(column, col("label")).drop("label")

    if not nodes.filter("community != node").isEmpty():
        coarse_assignments = _louvain_with_joins(
            relabel(relabel(edges, "node", nodes), "other", nodes), keys, scratch
        )
        nodes = _optimize_modularity_with_joins(
            edges, relabel(nodes, "community", coarse_assignments), keys
        )
    return nodes.select(*keys, "node", "community")


def _optimize_modularity_with_joins(
    edges: DataFrame, initial_nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def move_nodes(nodes: DataFrame) -> DataFrame:
        with_moves = join_node_values(
            nodes, _accept_moves(_propose_moves(edges, nodes, keys), keys), keys
        )
        updates = {
            "community": coalesce("target", "community"),
            "has_moved": col("target").isNotNull(),
        }
        return with_moves.withColumns(updates).drop("target")

    initial_state = initial_nodes.withColumn("has_moved", lit(True))
    return iterate(
        initial_state, move_nodes, lambda nodes: nodes.filter("has_moved").isEmpty()
    ).drop("has_moved")


def _propose_moves(
    edges: DataFrame, nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the best `target` community and its `gain` for each node that can increase modularity by moving."""
    volumes = nodes.groupBy(*keys, *alias_columns(node="community")).agg(
        *alias_columns(volume="sum(degree)")
    )
    assignments = nodes.select(*keys, "node", *alias_columns(target="community"))
    neighbour_communities = join_node_values(
        edges.filter("node != other"), assignments, keys, "other"
    ).drop("other")
    candidates = neighbour_communities.unionByName(
        assignments.withColumn("weight", lit(0.0))
    ).groupBy(*keys, "node", "target")
    candidates = join_node_values(
        join_node_values(
            candidates.agg(*alias_columns(weight="sum(weight)")),
            volumes,
            keys,
            "target",
        ),
        nodes,
        keys,
    )
    scores = candidates.withColumn(
        "pull",
        expr("weight * total - degree * (volume - if(target = community, degree, 0))"),
    )
    best_move_exprs = alias_columns(
        target="min(struct(-pull, target)).target",
        gain="max(pull) - max(if(target = community, pull, NULL))",
    )
    return (
        scores.groupBy(*keys, "node", "community", "degree")
        .agg(*best_move_exprs)
        .filter("gain > 0")
    )


def _accept_moves(proposals: DataFrame, keys: Sequence[str]) -> DataFrame:
    affected_communities_expr = "inline(array(struct(community AS touched, false AS joins), struct(target AS touched, true AS joins)))"
    with_community_totals = with_group_totals(
        proposals.selectExpr("*", affected_communities_expr),
        [*keys, "touched"],
        leader="min(struct(-gain, node, joins))",
        joining="sum(if(joins, degree, 0))",
        leaving="sum(if(joins, 0, degree))",
    )
    evaluated_moves = with_community_totals.groupBy(
        *keys, "node", "target", "gain", "degree"
    ).agg(
        *alias_columns(
            leads="bool_and(leader.node = node)",
            fits="bool_and(leader.joins = joins)",
            crowd="sum(if(joins, joining, leaving) - degree)",
        )
    )
    return evaluated_moves.filter("fits AND (leads OR gain > degree * crowd)").select(
        *keys, "node", "target"
    )
