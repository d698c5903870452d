"""Connected components."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from pitchlake.functions.columns import alias_columns
from pitchlake.operators.graphs.batches import (
    MAX_EDGES_IN_MEMORY,
    GraphBatch,
    join_node_values,
    run_graph_algorithm,
)
from pitchlake.operators.joins import semi_join
from pitchlake.operators.ranking import with_group_totals
from pitchlake.sources.scratch import iterate


def connected_components(
    edges: DataFrame, keys: Sequence[str], max_edges: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each `node` with its `component` (the smallest node id in it) and the component's `size`.

    The node set consists of the non-null `source` values. Edges are undirected, and are ignored if their
    `target` is null or is not a node of the same graph.
    """
    filled_edges = edges.withColumn("target", coalesce("target", "source"))
    result_ddl = (
        f"component {edges.schema['source'].dataType.simpleString()}, size bigint"
    )
    components = run_graph_algorithm(
        filled_edges,
        keys,
        result_ddl,
        _components_in_memory,
        lambda large_graphs: _components_with_joins(large_graphs, keys),
        max_edges,
    )
    return components.filter("size > 0")


def _components_in_memory(graphs: GraphBatch) -> dict[str, np.ndarray | pa.Array]:
    """Run union-find: hook each root to its smallest adjacent root and compress paths until no edge spans two trees."""
    is_node = np.bincount(graphs.source, minlength=len(graphs)) > 0
    source = graphs.source[is_node[graphs.target]]
    target = graphs.target[is_node[graphs.target]]
    root = np.arange(len(graphs))
    while np.any(root[source] != root[target]):
        endpoint_roots = np.stack([root[source], root[target]])
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while np.any(root != root[root]):
            root = root[root]
    sizes = np.bincount(root[is_node], minlength=len(graphs))
    return {"component": graphs.nodes["node"].take(root), "size": sizes[root]}


def _components_with_joins(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    nodes = edges.select(*keys, *alias_columns(node="source")).distinct()
    distinct_edges = edges.filter("source != target").distinct()
    valid_edges = semi_join(
        distinct_edges, nodes.toDF(*keys, "target"), [*keys, "target"], nulls_match=True
    )
    labelled = join_node_values(
        nodes, find_min_reachable_nodes(valid_edges, keys), keys
    ).select(*keys, "node", *alias_columns(component="coalesce(component, node)"))
    return with_group_totals(labelled, [*keys, "component"], size="count(*)")


def find_min_reachable_nodes(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Map each `node` to its `component`, the smallest node reachable over undirected `source`-`target` edges.

    The smallest node of each component gets no row of its own. Alternates large-star and small-star steps
    (Kiveris et al., 2014), which converge in a few iterations even on long chains.
    """

    def symmetrize(pairs: DataFrame) -> DataFrame:
        endpoints_expr = "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
        return pairs.selectExpr(*keys, endpoints_expr)

    def apply_star_steps(pairs: DataFrame) -> DataFrame:
        neighbours = with_group_totals(
            symmetrize(pairs), [*keys, "node"], smallest="min(least(node, other))"
        )
        large_star = neighbours.filter("other > node").select(
            *keys, *alias_columns(high="other", low="smallest")
        )
        smaller_neighbours = with_group_totals(
            large_star, [*keys, "high"], smallest="min(low)"
        )
        return smaller_neighbours.select(
            *keys, *alias_columns(high="if(low = smallest, high, low)", low="smallest")
        ).distinct()

    def is_star_forest(pairs: DataFrame) -> bool:
        degrees = (
            symmetrize(pairs)
            .groupBy(*keys, "node")
            .agg(*alias_columns(links="count(*)", lowest="min(other)"))
        )
        return degrees.filter("lowest < node AND links > 1").isEmpty()

    pairs = edges.select(
        *keys,
        *alias_columns(high="greatest(source, target)", low="least(source, target)"),
    )
    return iterate(
        pairs.filter("high > low").distinct(), apply_star_steps, is_star_forest
    ).toDF(*keys, "node", "component")
