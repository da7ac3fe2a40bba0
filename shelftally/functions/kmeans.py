"""Weighted k-means on a bounded-size summary of the data, used to initialize the centres of the distributed fit."""

import numpy as np

_MAX_ITERATIONS = 300
_SWAPS_PER_CENTRE = 4


def fit_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, n_init: int, seed: int
) -> np.ndarray:
    """Return the centres with the lowest weighted sum of squared distances over ``n_init`` random initializations.

    All runs may converge to the same local optimum, so the best one is refined by reinitializing each centre in turn.
    """
    rng = np.random.default_rng(seed)

    def fit(initial_centres: np.ndarray) -> np.ndarray:
        return _run_lloyd(
            points,
            weights,
            _init_kmeans_plus_plus(points, weights, initial_centres, n_clusters, rng),
        )

    def compute_cost(centres: np.ndarray) -> float:
        return weights @ _squared_distances(points, centres).min(axis=0)

    initial_indices = rng.choice(len(points), size=n_init, p=weights / weights.sum())
    best_centres = min(
        (fit(points[[index]]) for index in initial_indices), key=compute_cost
    )
    for swap in range(n_clusters * _SWAPS_PER_CENTRE):
        best_centres = min(
            best_centres,
            fit(np.delete(best_centres, swap % n_clusters, axis=0)),
            key=compute_cost,
        )
    return best_centres


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    return sum(
        (points[:, axis] - centres[:, [axis]]) ** 2 for axis in range(points.shape[1])
    )


def _init_kmeans_plus_plus(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    n_clusters: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the remaining centres with k-means++ (Arthur and Vassilvitskii, 2007), which favours distant points."""
    while len(centres) < n_clusters:
        min_distances = _squared_distances(points, centres).min(axis=0)
        sampling_weights = weights * min_distances if min_distances.any() else weights
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
    return centres


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until assignments converge, stopping before any iteration that would empty a cluster."""
    labels = _squared_distances(points, centres).argmin(axis=0)
    for _ in range(_MAX_ITERATIONS):
        cluster_weights = np.bincount(labels, weights, len(centres))
        if not cluster_weights.all():
            break
        new_centres = (
            np.column_stack(
                [np.bincount(labels, weights * values) for values in points.T]
            )
            / cluster_weights[:, None]
        )
        new_labels = _squared_distances(points, new_centres).argmin(axis=0)
        if np.array_equal(new_labels, labels):
            return new_centres
        if not np.bincount(new_labels, minlength=len(centres)).all():
            break
        centres, labels = new_centres, new_labels
    return centres
