"""Batched execution of graph algorithms over many graphs with skewed sizes.

Most graphs are small, such as a team-season or the events of one match. Iterative joins would shuffle the whole
table on every iteration, so small graphs are shuffled once and processed in memory, in batches. Edges are counted
per graph first, and any graph over the limit falls back to the algorithm's join-based implementation.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, pmod, xxhash64
from pyspark.sql.types import StructType

from pitchlake.operators.joins import anti_join, semi_join, lookup_join
from pitchlake.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 50_000
EDGES_PER_BATCH = 25_000


@dataclass(frozen=True)
class GraphBatch:
    """A batch of whole graphs sharing one node index, ordered by graph and then node id."""

    nodes: pa.Table
    graph: np.ndarray
    source: np.ndarray
    target: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_edges(cls, edges: pa.Table, keys: Sequence[str]) -> Self:
        """Build a batch from an edge table, assigning an index to each node."""
        endpoints = pa.concat_tables(
            edges.select([*keys, column]).rename_columns([*keys, "node"])
            for column in ("source", "target")
        )
        graph_ids = np.zeros(len(edges), dtype=np.int64)
        for key in keys:
            graph_ids = np.unique(
                graph_ids * len(endpoints) + _factorize(edges[key]), return_inverse=True
            )[1]
        graph_ids = np.tile(graph_ids, 2)
        _, first_index, node_index = np.unique(
            graph_ids * len(endpoints) + _factorize(endpoints["node"]),
            return_index=True,
            return_inverse=True,
        )
        weight = (
            edges["weight"].to_numpy()
            if "weight" in edges.column_names
            else np.ones(len(edges))
        )
        return cls(
            endpoints.take(first_index),
            graph_ids[first_index],
            *np.split(node_index, 2),
            weight.astype(float),
        )

    def __len__(self) -> int:
        return len(self.graph)

    def graph_total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Return, for each node, the sum of per-node `values` over its graph, or the graph's node count by default."""
        return np.bincount(self.graph, values)[self.graph]


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based, order-preserving integer codes. All nulls share one code."""
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
        - 1
    )


def run_graph_algorithm(
    edges: DataFrame,
    keys: Sequence[str],
    result_ddl: str,
    in_memory_fn: Callable[[GraphBatch], Mapping[str, np.ndarray | pa.Array]],
    join_based_fn: Callable[[DataFrame], DataFrame],
    max_edges: int,
) -> DataFrame:
    """Run an algorithm on each graph, returning one row per graph and `node` with the columns in `result_ddl`.

    `edges` must have the graph `keys` (nullable), non-null `source` and `target` columns, and optionally a
    `weight`. It is scanned more than once.
    """
    edge_counts = edges.groupBy(*keys).count()
    total_edges, largest_edge_count = edge_counts.selectExpr(
        "coalesce(sum(count), 1)", "coalesce(max(count), 0)"
    ).first()
    node_fields = (
        edges.select(*keys, col("source").alias("node")).schema.toNullable().fields
    )
    schema = StructType([*node_fields, *StructType.fromDDL(result_ddl)])

    def process_batch(batch: pa.Table) -> pa.Table:
        graphs = GraphBatch.from_edges(
            pa.table(batch.columns, names=batch.column_names), keys
        )
        return pa.table(
            {
                **dict(zip(graphs.nodes.column_names, graphs.nodes.columns)),
                **in_memory_fn(graphs),
            }
        )

    def process_small_graphs(small_graphs: DataFrame) -> DataFrame:
        batch_id = pmod(xxhash64(*keys), math.ceil(total_edges / EDGES_PER_BATCH))
        return (
            small_graphs.withColumn("batch", batch_id)
            .groupBy("batch")
            .applyInArrow(process_batch, schema)
        )

    if largest_edge_count <= max_edges:
        return process_small_graphs(edges)
    large_graph_keys = materialize(edge_counts.filter(f"count > {max_edges}"))
    small_graphs = anti_join(edges, large_graph_keys, keys, nulls_match=True)
    large_graphs = materialize(
        semi_join(edges, large_graph_keys, keys, nulls_match=True)
    )
    return process_small_graphs(small_graphs).unionByName(join_based_fn(large_graphs))


def get_distinct_nodes(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct `node` values of each graph."""
    return edges.select(
        *keys, explode(array("source", "target")).alias("node")
    ).distinct()


def join_node_values(
    df: DataFrame,
    node_values: DataFrame,
    keys: Sequence[str],
    node_column: str = "node",
) -> DataFrame:
    """Left join `node_values` to `df` on the graph `keys` and `node_column`, using null-safe equality."""
    return lookup_join(
        df,
        node_values,
        {**{key: key for key in keys}, node_column: "node"},
        nulls_match=True,
    )
