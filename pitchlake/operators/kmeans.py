"""Euclidean k-means that fits multiple initialisations and values of k in shared passes over the data.

Spark ML fits one initialisation of one k at a time, with one pass per iteration, so ten starts for seven values of k
would scan the table over a thousand times. Here the rows are hashed into blocks of bounded size, every run clusters
every block, and the resulting weighted centres are clustered recursively (Guha et al., 2003). Lloyd iterations over
all rows then refine each run until it converges. Only centres and per-cluster totals are collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pitchlake.functions.columns import alias_columns
from pitchlake.functions.vectors import to_matrix, squared_distance_matrix

NUM_STARTS = 10
SEED = 42
BLOCK_ROWS = 16_384
MAX_ITERATIONS = 300
# Full-table iterations stop once no centre moves by more than this squared distance.
CONVERGENCE_TOLERANCE = 1e-6
# Vectors within this squared distance are treated as equal, to allow for rounding in the mean of identical vectors.
ZERO_DISTANCE_TOLERANCE = 1e-20


class ConvergenceError(RuntimeError):
    """Raised when the best run has not converged within the maximum number of passes."""


@dataclass(frozen=True)
class Clustering:
    """Per-cluster statistics from assigning every vector to the nearest of `centres`."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    squared_distances: np.ndarray
    farthest_vector: np.ndarray
    farthest_distance: float

    @property
    def means(self) -> np.ndarray:
        """The mean vector of each cluster."""
        return self.sums / np.maximum(self.sizes, 1)[:, None]

    @property
    def costs(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its own mean."""
        mean_shift_cost = self.sizes * np.square(self.means - self.centres).sum(axis=1)
        return np.maximum(self.squared_distances - mean_shift_cost, 0)

    def next_centres(self, k: int, tolerance: float) -> np.ndarray | None:
        """Return the centres for the next Lloyd iteration, or None if they have converged.

        An empty or missing cluster is reinitialised at the vector farthest from its centre, unless all vectors
        already coincide with a centre.
        """
        centres = self.means[self.sizes > 0]
        if len(centres) < k and self.farthest_distance > ZERO_DISTANCE_TOLERANCE:
            return np.vstack([centres, self.farthest_vector])
        if (
            len(centres) == len(self.centres)
            and np.square(centres - self.centres).sum(1).max() <= tolerance
        ):
            return None
        return centres


def fit_kmeans(
    points: DataFrame,
    keys: Sequence[str],
    k_values: Sequence[int],
    num_starts: int = NUM_STARTS,
    seed: int = SEED,
    block_rows: int = BLOCK_ROWS,
    max_passes: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Return the best clustering of the standardised `vector` column for each k, or an empty dict for empty input.

    With fewer than k distinct vectors, each forms a cluster. All randomness derives from `seed` and the rows'
    `keys`, so partitioning does not affect the result. `points` is read several times and should be materialised.
    """
    active_centres, fits = (
        _init_centres(points, keys, k_values, num_starts, seed, block_rows),
        {},
    )
    for _ in range(max_passes):
        if not active_centres:
            break
        fits |= _assign_all(points, active_centres)
        updates = {
            (k, start): fits[k, start].next_centres(k, CONVERGENCE_TOLERANCE)
            for k, start in active_centres
        }
        active_centres = {
            run: centres for run, centres in updates.items() if centres is not None
        }

    def rounded_cost(run: tuple[int, int]) -> float:
        # Round to ten significant digits so that floating-point summation order cannot decide between equal fits.
        return float(f"{fits[run].costs.sum():.9e}")

    best_runs = (
        [
            min(((k, start) for start in range(num_starts)), key=rounded_cost)
            for k in k_values
        ]
        if fits
        else []
    )
    if active_centres.keys() & best_runs:
        raise ConvergenceError(f"k-means has not settled after {max_passes} passes")
    return {k: fits[k, start] for k, start in best_runs}


def _init_centres(
    points: DataFrame,
    keys: Sequence[str],
    k_values: Sequence[int],
    num_starts: int,
    seed: int,
    block_rows: int,
) -> dict[tuple[int, int], np.ndarray]:
    """Compute initial centres for every (k, start) run by recursively clustering blocks of rows."""
    runs = [(k, start) for k in k_values for start in range(num_starts)]

    def cluster_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        vectors = to_matrix(block["vector"])
        weights = block["weight"].to_numpy()
        block_run = block["run"][0].as_py()
        centres = []
        for run in range(len(runs)) if block_run is None else [block_run]:
            k, start = runs[run]
            fit = _fit_in_memory(
                vectors, weights, k, np.random.default_rng([seed, start, k])
            )
            centres += [
                {
                    "run": run,
                    "vector": mean,
                    "weight": size,
                    "origin": [block["block"][0].as_py(), cluster],
                }
                for cluster, (mean, size) in enumerate(
                    zip(fit.means.tolist(), fit.sizes)
                )
                if size
            ]
        return pa.Table.from_pylist(centres)

    # Input rows have a null `run` and are shared by all runs; centres are tagged with the run that produced them.
    level_df = points.select(
        *alias_columns(
            run="bigint(NULL)", weight="1D", place=xxhash64(lit(seed), *keys)
        ),
        "vector",
    )
    num_rows = points.count()
    while True:
        num_blocks = math.ceil(max(num_rows, 1) / max(block_rows, 2 * max(k_values)))
        grouped = level_df.withColumn("block", pmod("place", lit(num_blocks))).groupBy(
            "run", "block"
        )
        level_df = grouped.applyInArrow(
            cluster_block,
            "run bigint, vector array<double>, weight double, origin array<bigint>",
        )
        if num_blocks == 1:
            break
        level_df = level_df.withColumn("place", xxhash64("origin"))
        num_rows = num_blocks * max(k_values)
    rows = sorted(level_df.collect())
    return {
        runs[run]: np.array([row.vector for row in group])
        for run, group in groupby(rows, lambda row: row.run)
    }


def _assign_all(points: DataFrame, centres_by_run: Mapping) -> dict:
    """Assign every row to its nearest centre for all runs in a single pass."""
    centre_sets = list(centres_by_run.values())

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            fits = (
                _assign_clusters(vectors, np.ones(len(vectors)), centres)
                for centres in centre_sets
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "run": run,
                        "cluster": cluster,
                        "totals": [
                            fit.sizes[cluster],
                            fit.squared_distances[cluster],
                            *fit.sums[cluster],
                        ],
                        "farthest": [fit.farthest_distance, *fit.farthest_vector],
                    }
                    for run, fit in enumerate(fits)
                    for cluster in range(len(fit.centres))
                ]
            )

    sums_sql = ", ".join(
        f"sum(totals[{index}])" for index in range(2 + centre_sets[0].shape[1])
    )
    cluster_stats = (
        points.select("vector")
        .mapInArrow(
            compute_partial_stats,
            "run bigint, cluster bigint, totals array<double>, farthest array<double>",
        )
        .groupBy("run", "cluster")
        .agg(*alias_columns(totals=f"array({sums_sql})", farthest="max(farthest)"))
        .collect()
    )
    fits = {}
    for run, (run_key, centres) in enumerate(centres_by_run.items()):
        rows = sorted(row for row in cluster_stats if row.run == run)
        totals = np.array([row.totals for row in rows])
        farthest = np.array(rows[0].farthest)
        fits[run_key] = Clustering(
            centres,
            totals[:, 0],
            totals[:, 2:],
            totals[:, 1],
            farthest[1:],
            farthest[0],
        )
    return fits


def _assign_clusters(
    vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> Clustering:
    distance_matrix = squared_distance_matrix(centres, vectors)
    assignments = distance_matrix.argmin(axis=0)
    distances = distance_matrix.min(axis=0)

    def sum_by_cluster(values: np.ndarray | float) -> np.ndarray:
        return np.bincount(assignments, weights * values, minlength=len(centres))

    sums = np.column_stack([sum_by_cluster(feature) for feature in vectors.T])
    farthest = distances.argmax()
    return Clustering(
        centres,
        sum_by_cluster(1.0),
        sums,
        sum_by_cluster(distances),
        vectors[farthest],
        distances[farthest],
    )


def _fit_in_memory(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> Clustering:
    centres = _kmeans_plus_plus(vectors, weights, k, rng)
    for _ in range(MAX_ITERATIONS):
        fit = _assign_clusters(vectors, weights, centres)
        centres = fit.next_centres(k, ZERO_DISTANCE_TOLERANCE)
        if centres is None:
            break
    return fit


def _kmeans_plus_plus(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Pick centres with greedy k-means++: sample candidates by squared distance and keep the lowest-cost one."""
    centre_indices = [rng.choice(len(vectors), p=weights / weights.sum())]
    distances = squared_distance_matrix(vectors[centre_indices], vectors)[0]
    while len(centre_indices) < k and distances.max() > ZERO_DISTANCE_TOLERANCE:
        sampling_weights = weights * distances
        candidates = rng.choice(
            len(vectors),
            size=2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.minimum(
            distances, squared_distance_matrix(vectors[candidates], vectors)
        )
        best = (candidate_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        distances = candidate_distances[best]
    return vectors[centre_indices]
