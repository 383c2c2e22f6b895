"""Distributed k-means that fits multiple restarts and cluster counts in the same pass.

MLlib fits one restart of one cluster count at a time and does not accept initial centres, so an elbow analysis
would scan the data several thousand times. Here each iteration of Lloyd's algorithm is one Spark job
over all points, which aggregates cluster statistics for all active runs at once.

Initial centres come from k-means++ on a lightweight coreset (Bachem, Lucic and Krause, 2018), resampled
for each restart. This only speeds up convergence: every result is fitted and evaluated on all points.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wayfolk.functions.draws import uniform
from wayfolk.functions.formulas import double
from wayfolk.operators import kmeans_tasks
from wayfolk.operators.points import squared_distance, with_nearest_cluster

# Serialize the task code with each job so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kmeans_tasks)

MOST_ITERATIONS = 300
TOLERANCE = 1e-4
# Expected coreset size per restart, independent of the input size. A larger coreset means fewer full passes.
CORESET_POINTS = 16_384
# Above this partition count, partial aggregates are summed on the executors before being collected.
MOST_TALLIES_COLLECTED = 64

_ROUNDING = 1e-12


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and statistics of their assigned points. All arrays have one row per centre."""

    centres: np.ndarray
    members: np.ndarray
    within_ss: np.ndarray
    means: np.ndarray

    @classmethod
    def from_totals(cls, centres: np.ndarray, totals: np.ndarray) -> "Clustering":
        """Build from each centre's member count, sum of squared norms and coordinate sums."""
        counts = totals[:, 0]
        squared_norm_sums = totals[:, 1]
        coordinate_sums = totals[:, 2:]
        within_ss = (
            squared_norm_sums
            - 2 * (centres * coordinate_sums).sum(axis=1)
            + counts * np.square(centres).sum(axis=1)
        )
        within_ss[within_ss <= _ROUNDING * squared_norm_sums] = 0.0
        means = np.divide(
            coordinate_sums,
            counts[:, None],
            out=centres.copy(),
            where=counts[:, None] > 0,
        )
        return cls(centres, counts.astype(np.int64), within_ss, means)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each point to its nearest centre."""
        return float(self.within_ss.sum())

    @property
    def shift(self) -> float:
        """The sum of squared distances from each centre to its cluster's mean."""
        return float(np.square(self.means - self.centres).sum())


def has_converged(result: Clustering) -> bool:
    """Return whether the centre shift is within ``TOLERANCE``."""
    return result.shift <= TOLERANCE


class PointSet:
    """Points cached on the executors for repeated passes. Use as a context manager.

    ``df`` must have a ``user_id`` and non-null double ``columns``. It should be backed by a checkpoint or a
    stored table, from which Spark can recompute partitions if an executor is lost.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self.frame = df
        self.columns = list(columns)
        self._blocks = df.selectExpr(*columns).mapInArrow(
            kmeans_tasks.pack, "block binary"
        )

    def __enter__(self) -> "PointSet":
        self._blocks.persist()
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    @cached_property
    def whole(self) -> Clustering:
        """Statistics for all points as a single cluster centred on the global mean."""
        origin = np.zeros((1, len(self.columns)))
        (totals,) = self._totals([origin])
        return Clustering.from_totals(
            Clustering.from_totals(origin, totals).means, totals
        )

    def tally(self, centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
        """Compute cluster statistics for each set of centres in a single pass."""
        return [
            Clustering.from_totals(*pair)
            for pair in zip(centre_sets, self._totals(centre_sets))
        ]

    def overlaps(
        self, centre_sets: Sequence[np.ndarray], against: np.ndarray
    ) -> list[np.ndarray]:
        """Return a contingency matrix per centre set: its clusters (rows) by those of ``against`` (columns)."""
        return self._add_up(
            partial(kmeans_tasks.cross_tally, against=against),
            centre_sets,
            len(against),
        )

    def fit(
        self, cluster_counts: Sequence[int], starts: int, seed: int
    ) -> dict[int, list[Clustering]]:
        """Run ``starts`` independent restarts per cluster count, each until convergence or 300 iterations.

        No cluster is empty. With fewer distinct points than clusters, each distinct point forms its own cluster.
        """
        active_runs = self._starting_centres(cluster_counts, starts, seed)
        results = {}
        for _ in range(MOST_ITERATIONS):
            if not active_runs:
                break
            iteration_results = dict(
                zip(active_runs, self.tally(list(active_runs.values())))
            )
            results |= iteration_results
            next_centres = {
                run: self._next_centres(result, run[0])
                for run, result in iteration_results.items()
            }
            active_runs = {
                run: centres
                for run, centres in next_centres.items()
                if centres is not None
            }
        return {
            k: [results[run] for run in sorted(results) if run[0] == k]
            for k in cluster_counts
        }

    def refit(self, centres: np.ndarray) -> Clustering:
        """Iterate from the given centres until assignments stop changing. Empty clusters keep their centres."""
        for _ in range(MOST_ITERATIONS):
            (result,) = self.tally([centres])
            # Unchanged assignments give the same centres, up to floating-point error from summation order.
            if result.shift <= _ROUNDING**2:
                break
            centres = result.means
        return result

    def _next_centres(self, result: Clustering, k: int) -> np.ndarray | None:
        """Return the centres for the next iteration, or None if the run is finished."""
        non_empty_means = result.means[result.members > 0]
        if len(non_empty_means) < k and result.inertia > 0:
            return np.vstack([non_empty_means, self._farthest_point(non_empty_means)])
        if len(non_empty_means) < len(result.centres) or not (
            has_converged(result) or result.inertia == 0
        ):
            return non_empty_means
        return None

    def _farthest_point(self, centres: np.ndarray) -> np.ndarray:
        assigned_df = with_nearest_cluster(
            self.frame.select(self.columns), self.columns, dict(enumerate(centres))
        )
        return np.array(
            assigned_df.orderBy(desc("squared_distance"), *self.columns)
            .select(self.columns)
            .first()
        )

    def _starting_centres(
        self, cluster_counts: Sequence[int], starts: int, seed: int
    ) -> dict[tuple[int, int], np.ndarray]:
        """Return initial centres keyed by (cluster count, restart). Only centres are collected to the driver."""
        if not self.whole.members[0]:
            return {}
        init_centres = partial(
            kmeans_tasks.propose_centres, cluster_counts=list(cluster_counts), seed=seed
        )
        centres_df = (
            self._coresets(starts, seed)
            .repartition(starts, "start")
            .groupBy("start")
            .applyInArrow(
                lambda coreset: init_centres(coreset),
                "start bigint, clusters bigint, centres array<double>",
            )
        )
        return {
            (k, restart): np.reshape(centres, (-1, len(self.columns)))
            for restart, k, centres in centres_df.collect()
        }

    def _coresets(self, starts: int, seed: int) -> DataFrame:
        """Sample each coreset half uniformly and half by squared distance from the mean, to capture outliers."""
        (num_points,), (mean,), total_ss = (
            self.whole.members,
            self.whole.means,
            self.whole.inertia,
        )
        distance_weight = CORESET_POINTS / 2 / total_ss if total_ss else 0.0
        distance_expr = squared_distance(self.columns, mean)
        probability_expr = f"{double(CORESET_POINTS / 2 / num_points)} + {double(distance_weight)} * {distance_expr}"
        return (
            self.frame.selectExpr(
                "user_id", *self.columns, f"least(1D, {probability_expr}) AS chance"
            )
            .selectExpr("*", f"explode(sequence(1L, {starts}L)) AS start")
            .selectExpr("*", f"{uniform(seed, 'start', 'user_id')} AS draw")
            .where("draw < chance")
            .selectExpr(
                "start",
                "draw",
                "1D / chance AS weight",
                f"array({', '.join(self.columns)}) AS point",
            )
        )

    @cached_property
    def _partitions(self) -> int:
        return self.frame.select().rdd.getNumPartitions()

    def _totals(self, centre_sets: Sequence[np.ndarray]) -> list[np.ndarray]:
        return self._add_up(kmeans_tasks.tally, centre_sets, len(self.columns) + 2)

    def _add_up(
        self, partition_func: Callable, centre_sets: Sequence[np.ndarray], width: int
    ) -> list[np.ndarray]:
        """Run ``partition_func``, which yields ``width`` values per centre, on each partition and sum the results."""
        cluster_counts = [len(centres) for centres in centre_sets]
        flat_totals = np.zeros(sum(cluster_counts) * width)
        partial_totals_df = self._blocks.mapInArrow(
            partial(partition_func, centre_sets=centre_sets), "totals array<double>"
        )
        if self._partitions <= MOST_TALLIES_COLLECTED:
            for (totals,) in partial_totals_df.collect():
                flat_totals += totals
        else:
            for position, total in (
                partial_totals_df.selectExpr("posexplode(totals)")
                .groupBy("pos")
                .sum("col")
                .collect()
            ):
                flat_totals[position] = total
        return np.split(
            flat_totals.reshape(sum(cluster_counts), -1), np.cumsum(cluster_counts)[:-1]
        )


def select_best_result(results: Sequence[Clustering]) -> Clustering | None:
    """Return the first result with the lowest inertia, or None if there are no results."""
    return min(results, key=lambda result: result.inertia, default=None)
