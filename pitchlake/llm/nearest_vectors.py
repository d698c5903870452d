"""Approximate maximum inner product search using LSH forests, calibrated to a target recall on the input data.

Vectors are hash-partitioned by id into bounded shards, so duplicate vectors do not cause skew. Each task builds the
forest for one shard and searches it with one bounded batch of queries; the per-shard top results are then merged.
The search budget is calibrated up front from the exact neighbours of a small sample of queries.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc, expr, size, xxhash64

from pitchlake.functions.columns import alias_columns, union_all
from pitchlake.llm.prefix_forest import PrefixForest
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.ranking import top_n_per_group
from pitchlake.sources.scratch import ScratchTables

MATCHES_SCHEMA = "query_id long, vec_id long, score double"
FOREST_BYTES_PER_ENTRY = 20
IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
            AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"""


def find_nearest_vectors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.97,
    trees: int = 64,
    calibration_size: int = 200,
    task_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and inner product `score` (double).

    Both inputs need `vec_id` and `embedding` columns. Every vector is indexed, and ties go to the smaller id. A query
    never matches its own id or a vector of a different dimension. Rows are ignored if the id or vector is null, or the
    vector is zero or has a null or non-finite component. For duplicate ids, the lexicographically smallest vector is used.

    The search budget is chosen to reach `target_recall` on a sample of `calibration_size` queries.
    `task_bytes` is the approximate size of a shard including its forest, and of a query batch.
    """
    with ScratchTables(vectors.sparkSession) as scratch:
        valid_vectors = scratch.store(_filter_valid_vectors(vectors))
        valid_queries = scratch.store(_filter_valid_vectors(queries))
        shard_count = f"ceil(count(*) * (8 * length + {FOREST_BYTES_PER_ENTRY * trees}) / {task_bytes})"
        shard_layout = scratch.store(
            valid_vectors.groupBy("length").agg(*alias_columns(shards=shard_count))
        )

        def group_by_shard(df: DataFrame, shard: str) -> GroupedData:
            sharded = lookup_join(df, shard_layout, ["length"]).withColumn(
                "shard", expr(shard)
            )
            return sharded.drop("shards").groupBy("length", "shard")

        def search_top_k(
            query_batch: DataFrame,
            search_fn: Callable[[pa.Table, pa.Table], pa.Table],
            schema: str,
        ) -> DataFrame:
            cogrouped = group_by_shard(
                query_batch, "explode(sequence(0, shards - 1))"
            ).cogroup(group_by_shard(valid_vectors, "pmod(hash(vec_id), shards)"))
            matches = cogrouped.applyInArrow(
                lambda visitors, shard: search_fn(visitors, shard), schema
            )
            return top_n_per_group(
                matches, ["query_id"], [desc("score"), "vec_id"], k, rank="rank"
            )

        calibration_queries = valid_queries.orderBy(xxhash64("vec_id")).limit(
            calibration_size
        )
        ground_truth = search_top_k(
            calibration_queries,
            partial(_exact_search, k, trees),
            f"{MATCHES_SCHEMA}, budget long",
        )
        # A budget of at least trees * (k + 1) entries guarantees k candidates other than the query itself.
        budget = math.ceil(
            ground_truth.selectExpr(
                f"greatest(percentile(budget, {target_recall}), {trees * (k + 1)})"
            ).first()[0]
        )

        num_batches = math.ceil(
            valid_queries.selectExpr(
                f"coalesce(sum(8 * length + 24 * {k}), 1)"
            ).first()[0]
            / task_bytes
        )
        approximate_search = partial(_forest_search, k, trees, budget)
        batch_results = [
            scratch.result(
                search_top_k(
                    valid_queries.filter(
                        f"pmod(xxhash64(vec_id), {num_batches}) = {batch_id}"
                    ),
                    approximate_search,
                    MATCHES_SCHEMA,
                )
            )
            for batch_id in range(num_batches)
        ]
    return union_all(batch_results).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.select("vec_id", "embedding").filter(IS_VALID_VECTOR)
    deduplicated = valid.groupBy(*alias_columns(vec_id="bigint(vec_id)")).agg(
        *alias_columns(embedding="min(embedding)")
    )
    return deduplicated.withColumn("length", size("embedding"))


def _ids_and_matrix(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = (
        vectors["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return vectors["vec_id"].to_numpy(), components.reshape(len(vectors), -1)


def _top_k_indices(
    scores: np.ndarray, ids: np.ndarray, query_id: int, k: int
) -> np.ndarray:
    """Return the indices of the k highest scores, excluding the query itself and breaking ties by smaller id."""
    cutoff = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
    candidate_indices = np.flatnonzero((scores >= cutoff) & (ids != query_id))
    return candidate_indices[
        np.lexsort((ids[candidate_indices], -scores[candidate_indices]))[:k]
    ]


def _to_arrow_table(
    column_names: list[str], chunks: list[tuple[np.ndarray, ...]]
) -> pa.Table:
    return pa.table(
        {
            name: np.concatenate(column)
            for name, column in zip(column_names, zip(*chunks))
        }
    )


def _forest_search(
    k: int, trees: int, budget: int, visitors: pa.Table, shard: pa.Table
) -> pa.Table:
    if not len(visitors) or not len(shard):
        return pa.table({})
    (query_ids, queries), (ids, vectors) = _ids_and_matrix(visitors), _ids_and_matrix(
        shard
    )
    matches = []
    for query_id, query, candidate_indices in zip(
        query_ids, queries, PrefixForest(vectors, trees).candidates(queries, budget)
    ):
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", vectors.take(candidate_indices, axis=0), query)
        top_k = _top_k_indices(scores, ids[candidate_indices], query_id, k)
        matches.append(
            (
                np.full(len(top_k), query_id),
                ids[candidate_indices[top_k]],
                scores[top_k],
            )
        )
    return _to_arrow_table(["query_id", "vec_id", "score"], matches)


def _exact_search(k: int, trees: int, visitors: pa.Table, shard: pa.Table) -> pa.Table:
    """Return each query's exact top k in the shard, with the budget the forest would need to find each match."""
    if not len(visitors) or not len(shard):
        return pa.table({})
    (query_ids, queries), (ids, vectors) = _ids_and_matrix(visitors), _ids_and_matrix(
        shard
    )
    forest = PrefixForest(vectors, trees)
    matches = []
    for query_id, query in zip(query_ids, queries):
        scores = np.einsum("ij,j->i", vectors, query)
        top_k = _top_k_indices(scores, ids, query_id, k)
        matches.append(
            (
                np.full(len(top_k), query_id),
                ids[top_k],
                scores[top_k],
                forest.budgets_to_reach(query, top_k),
            )
        )
    return _to_arrow_table(["query_id", "vec_id", "score", "budget"], matches)
