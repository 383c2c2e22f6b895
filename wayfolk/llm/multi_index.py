"""Numerical routines for inner-product search with an inverted multi-index (Babenko and Lempitsky, 2012)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayfolk.llm.words import flag_run_starts, spread

_KMEANS_ITERATIONS = 15
_SCORE_BATCH_SIZE = 2**22


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors. A cell is a pair of centroids, one per half."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means on each half of ``sample``, whose rows must be in random order."""
        return cls(
            *(
                _fit_kmeans(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        """The number of cells."""
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells ordered by the summed distance (negative inner product) of their centroids to ``query``.

        Uses the multi-sequence algorithm: sort both centroid lists and keep the next pair of each active row in a heap.
        """
        first_half, second_half = np.array_split(query, 2)
        rows = sorted(
            zip(
                (self.first @ -first_half).tolist(),
                range(0, self.size, len(self.second)),
            )
        )
        columns = sorted(
            zip((self.second @ -second_half).tolist(), range(len(self.second)))
        )
        frontier = [(rows[0][0] + columns[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row][1] + columns[column][1]
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier, (rows[row][0] + columns[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(frontier, (rows[row + 1][0] + columns[0][0], row + 1, 0))

    def probe(
        self, query: np.ndarray, cell_sizes: list[int], entries_needed: int
    ) -> np.ndarray:
        """Return the nearest non-empty cells that cover ``entries_needed`` entries. Cells are always probed in full."""
        cells = []
        for cell in self.traverse(query):
            if entries_needed <= 0:
                break
            if cell_sizes[cell]:
                cells.append(cell)
                entries_needed -= cell_sizes[cell]
        return np.array(cells, np.int64)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """For each of ``queries`` (id, vector, cells), return the top ``k`` ``entries`` (id, vector, cell) in its cells."""
    results = [(np.empty(0, np.int64),) * 3 + (np.empty(0),)]
    if len(queries) and len(entries):
        entries = entries.sort_by([("cell", "ascending"), ("id", "ascending")])
        entries = entries.take(
            _limit_duplicate_vectors(
                np.column_stack([entries["cell"], matrix(entries["vector"])]), k + 1
            )
        )
        ids = entries["id"].to_numpy()
        cells = entries["cell"].to_numpy()
        vectors = matrix(entries["vector"])
        max_norm = np.linalg.norm(vectors, axis=1).max()
        for batch in queries.combine_chunks().to_batches(
            max(_SCORE_BATCH_SIZE // len(ids), 1)
        ):
            query_vectors = matrix(batch["vector"])
            scores = _score_probed_cells(query_vectors, batch["cells"], vectors, cells)
            for query_id, query, approx_scores in zip(
                batch["id"].to_pylist(), query_vectors, scores
            ):
                approx_scores[ids == query_id] = -np.inf
                candidates = _find_top_k_candidates(
                    approx_scores, k, slack=1e-12 * max_norm * np.linalg.norm(query)
                )
                # Sum sequentially so identical vectors get identical scores; a matrix product does not guarantee this.
                exact_scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
                top_k = np.lexsort((ids[candidates], -exact_scores))[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        cells[candidates[top_k]],
                        exact_scores[top_k],
                    )
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "cell", "score"],
    )


def _score_probed_cells(
    queries: np.ndarray, probed_cells: pa.Array, vectors: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Compute each query's inner product with the vectors in its probed cells. All other vectors score -inf."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    query_indices, _ = spread(probed_cells.value_lengths().to_numpy())
    flat_cells = probed_cells.flatten().to_numpy()
    cell_order = flat_cells.argsort(kind="stable")
    run_starts = np.flatnonzero(flag_run_starts(flat_cells[cell_order]))
    starts, stops = (
        cells.searchsorted(flat_cells[cell_order[run_starts]], side).tolist()
        for side in ("left", "right")
    )
    for query_rows, start, stop in zip(
        np.split(query_indices[cell_order], run_starts[1:]), starts, stops
    ):
        scores[query_rows, start:stop] = queries[query_rows] @ vectors[start:stop].T
    return scores


def _find_top_k_candidates(scores: np.ndarray, k: int, slack: float) -> np.ndarray:
    """Return the indices of the top ``k`` scores, plus any within ``slack`` of the k-th highest."""
    scored_indices = np.flatnonzero(scores > -np.inf)
    if len(scored_indices) <= k:
        return scored_indices
    return scored_indices[
        scores[scored_indices] >= np.partition(scores[scored_indices], -k)[-k] - slack
    ]


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each vector. Later ones lose every tie-break."""
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    order = row_bytes.argsort(kind="stable")
    _, duplicate_rank = spread(
        np.diff(
            np.flatnonzero(flag_run_starts(row_bytes[order])), append=len(row_bytes)
        )
    )
    return np.sort(order[duplicate_rank < max_copies])


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        for axis, values in enumerate(points.T):
            centroids[sizes > 0, axis] = (
                np.bincount(labels, values, len(centroids))[sizes > 0]
                / sizes[sizes > 0]
            )
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)
