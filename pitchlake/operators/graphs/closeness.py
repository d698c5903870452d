"""Harmonic closeness centrality using multi-source breadth-first search.

Each node's reachable set is stored as a bitset of 64-bit words. Every iteration ORs a node's bitset into those of
its predecessors, so the bits first set in iteration n identify the nodes exactly n hops away.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.operators.graphs.batches import (
    MAX_EDGES_IN_MEMORY,
    GraphBatch,
    join_node_values,
    get_distinct_nodes,
    run_graph_algorithm,
)
from pitchlake.operators.ordered import RangePartitionedRows
from pitchlake.operators.ranking import with_group_totals
from pitchlake.sources.scratch import iterate

WORD_BITS = 64


def closeness(
    edges: DataFrame, keys: Sequence[str], max_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Compute each node's harmonic `closeness`, `reachable` node count and `max_hops` along directed edges.

    `closeness` is the mean of 1/hops over the graph's other nodes; unreachable nodes contribute 0.
    """
    result_ddl = "reachable bigint, max_hops int, closeness double"
    return run_graph_algorithm(
        edges,
        keys,
        result_ddl,
        _closeness_in_memory,
        lambda large_graphs: _closeness_with_joins(large_graphs, keys),
        max_edges,
    )


def _closeness_in_memory(graphs: GraphBatch) -> dict[str, np.ndarray | pa.Array]:
    node_counts = graphs.graph_total()
    position = np.arange(len(graphs)) - np.searchsorted(graphs.graph, graphs.graph)
    node_bitmask = np.uint64(1) << (position % WORD_BITS).astype(np.uint64)
    reachable = np.zeros(len(graphs), np.int64)
    max_hops = np.zeros(len(graphs), np.int32)
    harmonic_sum = np.zeros(len(graphs))
    for word_index in range(position.max() // WORD_BITS + 1):
        has_word = node_counts[graphs.source] > word_index * WORD_BITS
        source = graphs.source[has_word]
        target = graphs.target[has_word]
        visited = np.where(
            position // WORD_BITS == word_index, node_bitmask, np.uint64(0)
        )
        for hops in count(1):
            previous_visited = visited.copy()
            np.bitwise_or.at(visited, source, previous_visited[target])
            frontier_size = np.bitwise_count(visited ^ previous_visited)
            if not frontier_size.any():
                break
            reachable += frontier_size
            harmonic_sum += frontier_size / float(hops)
            max_hops[(frontier_size > 0) & (max_hops < hops)] = hops
    return {
        "reachable": reachable,
        "max_hops": pa.array(max_hops, mask=reachable == 0),
        "closeness": harmonic_sum / np.maximum(node_counts - 1, 1),
    }


def _closeness_with_joins(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    nodes = (
        RangePartitionedRows.of(get_distinct_nodes(edges, keys), keys, ["node"])
        .running_sums(position="1")
        .to_frame()
    )
    node_bitmask = f"shiftleft(1L, int(position & {WORD_BITS - 1}))"
    initial_state = nodes.select(
        *keys,
        "node",
        *alias_columns(
            word=f"position DIV {WORD_BITS}",
            seen=node_bitmask,
            fresh=node_bitmask,
            harmonic="0D",
            max_hops="int(NULL)",
        ),
    )
    hop_counter = count(1)

    def expand_frontier(state: DataFrame) -> DataFrame:
        hops = next(hop_counter)
        messages = join_node_values(edges, state, keys, "target").filter("fresh != 0")
        merged = (
            union_all(
                [
                    state,
                    messages.select(
                        *keys, "word", *alias_columns(node="source", heard="fresh")
                    ),
                ]
            )
            .groupBy(*keys, "node", "word")
            .agg(
                *alias_columns(
                    seen="coalesce(max(seen), 0)", heard="coalesce(bit_or(heard), 0)"
                ),
                *alias_columns(
                    harmonic="coalesce(max(harmonic), 0)", max_hops="max(max_hops)"
                ),
            )
        )
        return merged.select("*", *alias_columns(fresh="heard & ~seen")).select(
            *keys,
            "node",
            "word",
            "fresh",
            *alias_columns(
                seen="seen | fresh",
                harmonic=f"harmonic + bit_count(fresh) / {hops}",
                max_hops=f"if(fresh = 0, max_hops, {hops})",
            ),
        )

    node_totals = (
        iterate(
            initial_state,
            expand_frontier,
            lambda state: state.filter("fresh != 0").isEmpty(),
        )
        .groupBy(*keys, "node")
        .agg(
            *alias_columns(
                reachable="sum(bit_count(seen)) - 1",
                max_hops="max(max_hops)",
                harmonic="sum(harmonic)",
            )
        )
    )
    return with_group_totals(node_totals, keys, others="count(*) - 1").select(
        *keys,
        "node",
        "reachable",
        "max_hops",
        *alias_columns(closeness="harmonic / greatest(others, 1)"),
    )
