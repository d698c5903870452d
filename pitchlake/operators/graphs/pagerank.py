"""Weighted PageRank by power iteration."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.operators.graphs.batches import (
    MAX_EDGES_IN_MEMORY,
    GraphBatch,
    join_node_values,
    get_distinct_nodes,
    run_graph_algorithm,
)
from pitchlake.operators.ranking import with_group_totals
from pitchlake.sources.scratch import iterate, materialize

DAMPING = 0.85
# Convergence threshold: iteration stops when no rank's relative change exceeds this value.
TOLERANCE = 1e-10


def pagerank(
    edges: DataFrame,
    keys: Sequence[str],
    tolerance: float = TOLERANCE,
    max_edges: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Compute the `pagerank` of each `node`. Ranks sum to 1 within each graph.

    The random walk either follows an outgoing edge with probability proportional to its positive `weight`, or
    teleports to a random node of the graph. Dangling nodes (no outgoing edges) always teleport.
    """
    return run_graph_algorithm(
        edges,
        keys,
        "pagerank double",
        lambda graphs: {"pagerank": _pagerank_in_memory(graphs, tolerance)},
        lambda large_graphs: _pagerank_with_joins(large_graphs, keys, tolerance),
        max_edges,
    )


def _pagerank_in_memory(graphs: GraphBatch, tolerance: float) -> np.ndarray:
    transition_probs = (
        DAMPING
        * graphs.weight
        / np.bincount(graphs.source, graphs.weight)[graphs.source]
    )
    node_counts = graphs.graph_total()
    rank = 1.0 / node_counts
    while True:
        incoming_rank = np.bincount(
            graphs.target, transition_probs * rank[graphs.source], minlength=len(graphs)
        )
        previous_rank = rank
        rank = incoming_rank + (1 - graphs.graph_total(incoming_rank)) / node_counts
        if np.all(np.abs(rank - previous_rank) <= tolerance * rank):
            return rank


def _pagerank_with_joins(
    edges: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    with_outgoing_weight = with_group_totals(
        edges, [*keys, "source"], outgoing="sum(weight)"
    )
    transition_probs = materialize(
        with_outgoing_weight.select(
            *keys,
            "source",
            "target",
            *alias_columns(share=f"{DAMPING}D * weight / outgoing"),
        )
    )

    def update_ranks(ranks: DataFrame) -> DataFrame:
        with_source_rank = join_node_values(transition_probs, ranks, keys, "source")
        contributions = with_source_rank.select(
            *keys, *alias_columns(node="target", flow="share * pagerank")
        )
        incoming_rank = (
            union_all([contributions, ranks])
            .groupBy(*keys, "node")
            .agg(
                *alias_columns(
                    followed="coalesce(sum(flow), 0)", previous="max(pagerank)"
                )
            )
        )
        return with_group_totals(
            incoming_rank, keys, jump="(1 - sum(followed)) / count(*)"
        ).select(*keys, "node", *alias_columns(pagerank="followed + jump"), "previous")

    def has_converged(ranks: DataFrame) -> bool:
        return ranks.filter(
            f"abs(pagerank - previous) > {tolerance!r}D * pagerank"
        ).isEmpty()

    initial_ranks = with_group_totals(
        get_distinct_nodes(edges, keys), keys, pagerank="1 / count(*)"
    )
    return iterate(
        initial_ranks.select("*", *alias_columns(previous="0D")),
        update_ranks,
        has_converged,
    ).drop("previous")
