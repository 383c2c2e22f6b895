"""Distributed connected components, computed without collecting edges to the driver."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from wayfolk.operators.joins import lookup_join
from wayfolk.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

_SCHEMA = "node long, parent long"


def connected_components(
    edge_list: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``parent``, the smallest ID in its component.

    Root nodes are omitted. In each iteration, every task contracts its partition of the edges into stars,
    then pointer jumping redirects each edge to the node's grandparent. Edges are partitioned by child node,
    so a very large component does not cause skew.
    """
    oriented_edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("parent"),
    )
    edges = materialize(oriented_edges.where("node != parent"))
    partition_keys = ["node", "parent"]
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        stars = materialize(
            edges.repartition(num_partitions, *partition_keys)
            .mapInArrow(_contract_edges, _SCHEMA)
            .distinct()
        )
        min_parents = materialize(
            stars.groupBy(col("node").alias("parent")).agg(
                F.min("parent").alias("ahead")
            )
        )
        with_grandparents = materialize(
            lookup_join(stars, min_parents, "parent", "left", spread_by="node")
        )
        if (
            stars.count() == min_parents.count()
            and with_grandparents.where("ahead IS NOT NULL").isEmpty()
        ):
            return stars
        # Each node now has at most one edge per task, so it is safe to partition by node alone.
        edges = with_grandparents.selectExpr(
            "node", "coalesce(ahead, parent) AS parent"
        )
        partition_keys = ["node"]
    return materialize(edges.coalesce(1).mapInArrow(_contract_edges, _SCHEMA))


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.hstack(edge_arrays).astype(np.int64), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parents != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_child], "parent": nodes[parents[is_child]]})
