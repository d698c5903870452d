"""Reference k-means implementation and clustering quality metrics."""

import numpy as np


def standardise_features(
    rows: list[dict], features, training_rows: list[dict] | None = None
) -> np.ndarray:
    def to_matrix(records):
        return np.array([[row[name] or 0.0 for name in features] for row in records])

    train = to_matrix(training_rows or rows)
    return (to_matrix(rows) - train.mean(axis=0)) / np.where(
        train.std(axis=0) > 1e-12, train.std(axis=0), 1
    )


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def cluster_means(vectors: np.ndarray, labels) -> dict[int, np.ndarray]:
    return {
        label: vectors[np.asarray(labels) == label].mean(axis=0)
        for label in sorted(set(labels))
    }


def clustering_cost(vectors: np.ndarray, labels) -> float:
    means = cluster_means(vectors, labels)
    return float(((vectors - np.array([means[label] for label in labels])) ** 2).sum())


def best_clustering_cost(vectors: np.ndarray, k: int, n_init: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = vectors[[rng.integers(len(vectors))]]
        while len(centroids) < k:
            weights = squared_distances(vectors, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    vectors[rng.choice(len(vectors), p=weights / weights.sum())],
                ]
            )
        for _ in range(60):
            labels = squared_distances(vectors, centroids).argmin(axis=1).tolist()
            centroids = np.array(list(cluster_means(vectors, labels).values()))
        costs.append(clustering_cost(vectors, labels))
    return min(costs)


def assert_good_clustering(vectors: np.ndarray, labels, k: int) -> None:
    """Assert that nearly all vectors are assigned to their nearest centroid, at a cost close to a reference fit's."""
    means = cluster_means(vectors, labels)
    assert len(means) == k
    nearest = np.array(list(means))[
        squared_distances(vectors, np.array(list(means.values()))).argmin(axis=1)
    ]
    assert (nearest == np.asarray(labels)).mean() >= 0.99
    assert clustering_cost(vectors, labels) <= 1.1 * best_clustering_cost(vectors, k)
