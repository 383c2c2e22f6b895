"""Executor-side NumPy routines that run k-means computations on a partition of the points."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Points are stored as matrix columns, so every operation runs over long contiguous rows.
# A block of this many points stays in the CPU cache across all sets of centres.
_BLOCK_POINTS = 2048
_CORESET_ITERATIONS = 100


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize points into matrix blocks so that later passes skip the row conversion.

    Each point is stored as (1, squared norm, coordinates), the terms that ``tally`` sums.
    """
    for batch in batches:
        points = np.stack([column.to_numpy() for column in batch.columns])
        packed_points = np.vstack(
            [np.ones(batch.num_rows), np.square(points).sum(axis=0), points]
        )
        blocks = np.split(
            packed_points, range(_BLOCK_POINTS, batch.num_rows, _BLOCK_POINTS), axis=1
        )
        yield pa.record_batch(
            [pa.array([block.tobytes() for block in blocks])], ["block"]
        )


def tally(
    batches: Iterable[pa.RecordBatch], centre_sets: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """For each centre set, compute each cluster's point count, sum of squared norms and coordinate sums."""
    width = centre_sets[0].shape[1] + 2
    totals = [np.zeros((len(centres), width)) for centres in centre_sets]
    for block in _unpack_blocks(batches, width):
        for total, centres in zip(totals, centre_sets):
            total += _build_assignment_matrix(block[2:], centres) @ block.T
    yield _to_record_batch(totals)


def cross_tally(
    batches: Iterable[pa.RecordBatch],
    centre_sets: Sequence[np.ndarray],
    against: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """For each centre set, compute the contingency matrix between its clusters and those of ``against``."""
    totals = [np.zeros((len(centres), len(against))) for centres in centre_sets]
    for block in _unpack_blocks(batches, against.shape[1] + 2):
        reference_assignments = _build_assignment_matrix(block[2:], against).T
        for total, centres in zip(totals, centre_sets):
            total += (
                _build_assignment_matrix(block[2:], centres) @ reference_assignments
            )
    yield _to_record_batch(totals)


def propose_centres(
    coreset: pa.Table, cluster_counts: Sequence[int], seed: int
) -> pa.Table:
    """Compute initial centres for each cluster count from one restart's weighted coreset."""
    coreset = coreset.sort_by("draw")
    restart = coreset["start"][0].as_py()
    weights = coreset["weight"].to_numpy()
    points = (
        coreset["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(weights), -1)
        .T.copy()
    )
    initial_centres = []
    for k in cluster_counts:
        centres = _init_kmeans_plus_plus(
            points, weights, k, np.random.default_rng([seed, restart, k])
        )
        initial_centres.append(_refine_centres(points, weights, centres).ravel())
    return pa.table(
        {
            "start": [restart] * len(initial_centres),
            "clusters": list(cluster_counts),
            "centres": initial_centres,
        }
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer()).reshape(width, -1)


def _to_record_batch(totals: Sequence[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([np.concatenate(totals).ravel()])], ["totals"])


def _build_assignment_matrix(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return a one-hot (centres x points) matrix of nearest-centre assignments. Ties go to the first centre."""
    scores = centres @ points
    scores -= np.square(centres).sum(axis=1, keepdims=True) / 2
    is_nearest = scores == scores.max(axis=0)
    if np.count_nonzero(is_nearest) > points.shape[1]:
        is_nearest &= is_nearest.cumsum(axis=0) == 1
    return is_nearest.astype(float)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), keeping the lowest-cost candidate at each step."""

    def compute_costs(index: int) -> np.ndarray:
        return weights * np.square(points - points[:, [index]]).sum(axis=0)

    centre_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    costs = compute_costs(centre_indices[0])
    while len(centre_indices) < k and costs.any():
        candidates = rng.choice(
            len(weights), size=2 + int(np.log(k)), p=costs / costs.sum()
        )
        candidate_costs = [
            np.minimum(costs, compute_costs(candidate)) for candidate in candidates
        ]
        best_index = np.argmin([point_costs.sum() for point_costs in candidate_costs])
        centre_indices.append(candidates[best_index])
        costs = candidate_costs[best_index]
    return points[:, centre_indices].T


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    weighted_points = np.vstack([weights, points * weights]).T
    for _ in range(_CORESET_ITERATIONS):
        cluster_weights, weighted_sums = np.hsplit(
            _build_assignment_matrix(points, centres) @ weighted_points, [1]
        )
        new_centres = np.divide(
            weighted_sums,
            cluster_weights,
            out=centres.copy(),
            where=cluster_weights > 0,
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres
