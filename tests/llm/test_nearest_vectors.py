"""Test the prefix forest index and approximate nearest-neighbour search against brute force."""

import numpy as np
import pytest

from pitchlake.llm.nearest_vectors import find_nearest_vectors
from pitchlake.llm.prefix_forest import PrefixForest
from pitchlake.llm.queries import embedding_neighbours
from pitchlake.llm.tables import read_corpus
from tests.llm.support import create_df, with_colliding_columns
from tests.support.compare import group_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(neighbours_df, vectors):
    """Return recall@20, asserting that each query has 20 results with exact scores in rank order."""
    ids, matrix = map(
        np.array, zip(*sorted(vectors.select("vec_id", "embedding").collect()))
    )
    results_by_query = group_rows(neighbours_df.orderBy("rank"), "query_id")
    hits = 0
    assert sorted(results_by_query) == [(query_id,) for query_id in ids[ids % 20 == 0]]
    for (query_id,), rows in results_by_query.items():
        scores = dict(zip(ids, (matrix * matrix[ids == query_id]).sum(axis=1)))
        del scores[query_id]
        assert [row["rank"] for row in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[row["vec_id"]] for row in rows], rel=1e-12
        )
        true_neighbours = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :20
        ]
        hits += len({row["vec_id"] for row in rows} & set(true_neighbours))
    return hits / (20 * len(results_by_query))


def test_recall_on_corpus(spark, samples_dir):
    corpus_path = f"{samples_dir}/sf0.1"
    assert (
        compute_recall(
            embedding_neighbours(spark, corpus_path),
            read_corpus(spark, corpus_path, "embeddings"),
        )
        >= 0.9
    )


def test_recall_across_shards_and_blocks_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 16)) * rng.lognormal(0, 0.5, size=(6000, 1))
    matrix[::3] = 3 * matrix[0]
    vectors = create_df(spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    neighbours_df = find_nearest_vectors(
        vectors.filter("vec_id % 20 = 0"), vectors, trees=16, task_bytes=150_000
    )
    assert compute_recall(neighbours_df, vectors) >= 0.9


def test_clustered_vectors_need_few_candidates_and_budgets_are_exact():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(200, 32)), 25, axis=0) + rng.normal(
        0, 0.1, size=(5000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    forest = PrefixForest(matrix, trees=16)
    min_budgets = forest.budgets_to_reach(matrix[0], np.arange(5000))
    for budget in (1, 50, 400, 5000, 10**6):
        assert (
            next(forest.candidates(matrix[:1], budget)).tolist()
            == np.flatnonzero(min_budgets <= budget).tolist()
        )
    assert np.count_nonzero(min_budgets <= min_budgets[:25].max()) < 100


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (4, [9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [7.0, 7.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors = with_colliding_columns(create_df(spark, rows, VECTOR_SCHEMA))
    neighbours_df = find_nearest_vectors(vectors.filter("vec_id % 20 = 0"), vectors)
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]
    assert find_nearest_vectors(vectors, vectors.limit(0)).collect() == []
    assert find_nearest_vectors(vectors.limit(0), vectors).collect() == []
