"""Represent users as points in z-score space and compute their distances to cluster centres."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wayfolk.functions.formulas import (
    double,
    to_named_columns,
    with_formulas,
    with_columns_no_pushdown,
)
from wayfolk.operators.scaling import Scaler

Centres = Mapping[int, Sequence[float]]
"""Cluster centre coordinates, keyed by cluster ID."""

# Maximum number of terms to inline in distance expressions. The JVM no longer compiles them beyond this size.
MAX_INLINED_TERMS = 140


@dataclass(frozen=True)
class ClusterStats:
    """A cluster's size, centroid and mean squared distance to the centroid."""

    members: int
    centre: Sequence[float]
    variance: float


def coordinate_columns(scaler: Scaler) -> list[str]:
    """Return the names of the columns added by ``with_coordinates``."""
    return [f"{feature}_axis" for feature in scaler.features]


def with_coordinates(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add each user's z-scores as coordinate columns, imputing nulls with the mean (0)."""
    coordinate_exprs = [
        f"coalesce({scaler.z_score(feature)}, 0D)" for feature in scaler.features
    ]
    return with_formulas(df, dict(zip(coordinate_columns(scaler), coordinate_exprs)))


def squared_distance(columns: Sequence[str], centre: Sequence[float]) -> str:
    """Return a SQL expression for the squared Euclidean distance from a row to a fixed centre."""
    return "({})".format(
        " + ".join(
            f"pow({column} - {double(coord)}, 2D)"
            for column, coord in zip(columns, centre)
        )
    )


def squared_distances(
    columns: Sequence[str], centres: Iterable[Sequence[float]]
) -> str:
    """Return a SQL expression for the array of squared distances from a row to each centre."""
    centres = list(centres)
    if len(centres) * len(columns) <= MAX_INLINED_TERMS:
        return f"array({', '.join(squared_distance(columns, centre) for centre in centres)})"
    distance_expr = " + ".join(
        f"pow({column} - centre[{axis}], 2D)" for axis, column in enumerate(columns)
    )
    return f"transform({_array_literal([list(centre) for centre in centres], 'array<double>')}, centre -> {distance_expr})"


def with_distance_to_assigned_centre(
    labelled_df: DataFrame, columns: Sequence[str], centres: Centres
) -> DataFrame:
    """Add or replace ``squared_distance``, measured from each row to the centre of its assigned ``cluster``."""
    labelled_df = labelled_df.drop("squared_distance")
    if not centres:
        return labelled_df.selectExpr("*", "double(NULL) AS squared_distance")
    centres_expr = _array_literal(
        [list(centre) for centre in centres.values()], "array<double>"
    )
    assigned_centre_expr = f"element_at({centres_expr}, int(array_position({_array_literal(centres, 'int')}, cluster)))"
    distance_expr = " + ".join(
        f"pow({column} - _centre[{axis}], 2D)" for axis, column in enumerate(columns)
    )
    formulas = {"_centre": assigned_centre_expr, "squared_distance": distance_expr}
    return with_formulas(labelled_df, formulas).drop("_centre")


def with_nearest_cluster(
    points: DataFrame,
    columns: Sequence[str],
    centres: Centres,
    output_col: str = "cluster",
) -> DataFrame:
    """Add the nearest cluster and the ``squared_distance`` to its centre, breaking ties by lowest cluster ID.

    Returns an empty DataFrame if ``centres`` is empty.
    """
    if not centres:
        return points.selectExpr(
            "*", f"int(NULL) AS {output_col}", "double(NULL) AS squared_distance"
        ).where("false")
    cluster_ids = sorted(centres)
    distance_exprs = {
        "_distances": squared_distances(
            columns, (centres[cluster] for cluster in cluster_ids)
        )
    }
    nearest_expr = f"element_at({_array_literal(cluster_ids, 'int')}, int(array_position(_distances, _least)))"
    distances_df = with_formulas(
        with_columns_no_pushdown(points, distance_exprs),
        {"_least": "array_min(_distances)"},
    )
    return distances_df.selectExpr(
        *points.columns, f"{nearest_expr} AS {output_col}", "_least AS squared_distance"
    )


def compute_cluster_stats(
    labelled_df: DataFrame, columns: Sequence[str]
) -> dict[int, ClusterStats]:
    """Compute statistics for each ``cluster`` in a single pass, collecting one row per cluster to the driver."""
    agg_exprs = {
        "members": "count(*)",
        "centre": "array({})".format(", ".join(f"avg({column})" for column in columns)),
        "mean_square": f"avg({squared_distance(columns, [0.0] * len(columns))})",
    }
    rows = sorted(
        labelled_df.groupBy("cluster").agg(*to_named_columns(agg_exprs)).collect()
    )
    return {
        cluster: ClusterStats(
            size, centre, max(0.0, mean_square - sum(coord * coord for coord in centre))
        )
        for cluster, size, centre, mean_square in rows
    }


def cluster_means(labelled_df: DataFrame, columns: Sequence[str]) -> Centres:
    """Return the centroid of each ``cluster``."""
    return {
        cluster: stats.centre
        for cluster, stats in compute_cluster_stats(labelled_df, columns).items()
    }


def compute_silhouette_scores(
    labelled_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact mean silhouette score per cluster using squared Euclidean distance.

    A point's mean squared distance to a cluster's members equals its squared distance to the centroid plus
    the cluster variance, so no pairwise distances are needed.
    """
    cluster_stats = compute_cluster_stats(labelled_df, columns)
    if len(cluster_stats) < 2:
        return labelled_df.groupBy("cluster").agg(
            expr("count(*) AS members"), expr("0D AS mean_silhouette")
        )

    cluster_ids_expr = _array_literal(cluster_stats, "int")
    size_expr = f"{_array_literal(stats.members for stats in cluster_stats.values())}[own_place]"
    variances_expr = _array_literal(stats.variance for stats in cluster_stats.values())
    distance_exprs = {
        "to_centres": squared_distances(
            columns, (stats.centre for stats in cluster_stats.values())
        )
    }
    mean_distance_exprs = {
        "own_place": f"int(array_position({cluster_ids_expr}, cluster)) - 1",
        # Exclude the point itself from the intra-cluster mean, which is null for singleton clusters.
        "own": f"try_divide((to_centres[own_place] + {variances_expr}[own_place]) * {size_expr}, {size_expr} - 1)",
        "next_best": f"""array_min(transform(
            to_centres, (distance, place) -> if(place = own_place, NULL, distance + {variances_expr}[place])))""",
    }
    distances_df = with_formulas(
        with_columns_no_pushdown(labelled_df, distance_exprs), mean_distance_exprs
    )
    # Distances below 1e-12 are floating-point error from identical points.
    score_expr = "if(own IS NULL OR greatest(own, next_best) < 1e-12, 0D, (next_best - own) / greatest(own, next_best))"
    return distances_df.groupBy("cluster").agg(
        *to_named_columns(
            {"members": "count(*)", "mean_silhouette": f"avg({score_expr})"}
        )
    )


def _array_literal(values: Iterable, element_type: str = "double") -> str:
    """Return a SQL array expression that is a single literal in the query plan, regardless of cluster count."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"
