"""Single-machine reference implementation of k-means for validating the distributed fits."""

import numpy as np


def squared_distances(points, centroids):
    return np.square(points[:, None, :] - np.asarray(centroids)[None, :, :]).sum(axis=2)


def run_lloyd_kmeans(points, centroids):
    """Run Lloyd's algorithm and return the final labels and centroids. Empty clusters keep their centroids."""
    centroids, labels = np.array(centroids), None
    for _ in range(300):
        previous_labels = labels
        labels = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    return labels, centroids


def best_inertia(points, n_clusters, n_init=10):
    """Return the lowest inertia across ``n_init`` runs with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(99), []
    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < n_clusters:
            costs = squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=costs / costs.sum()))
        inertias.append(
            squared_distances(points, run_lloyd_kmeans(points, centroids)[1])
            .min(axis=1)
            .sum()
        )
    return min(inertias)
