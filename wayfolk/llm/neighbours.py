"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

The two halves of each vector are quantised separately, and the pair of centroids identifies its cell. A query probes
cells in order of summed distance until it has enough candidates, which are reranked on the original vectors. The
required search depth depends on the data, so it is calibrated against a brute-force search on a sample of queries.

Entries are ordered by cell and split into equal-sized shards, so a large cell spans several shards. Each query is
routed only to the shards that contain its cells, and each task processes one shard and one block of queries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wayfolk.llm.multi_index import Codebooks, matrix, rerank
from wayfolk.llm.words import flag_run_starts, mix64, offsets, spread
from wayfolk.sizing import get_shuffle_partitions
from wayfolk.sources.literals import create_literal_df
from wayfolk.sources.scratch import materialize

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 512
# Approximate number of indexed vector components (entries times dimension) loaded per task.
COMPONENTS_PER_SHARD = 2**20

# Ratio of shard size to query block size.
_BLOCKS_PER_SHARD_SIZE = 4
_QUERY_BATCH_SIZE = 256
_CANDIDATE_SCHEMA = "query_id long, vec_id long, cell long, score double"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    sample_vectors: int = 16_384,
    sample_queries: int = 200,
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Find the approximate top ``k`` ``vectors`` by inner product for each query, excluding the query's own id.

    Both DataFrames must have vec_id and embedding. The result has query_id, a 1-based rank (smaller id first on ties),
    vec_id, the exact score in double precision, and ``sample_recall``, the recall measured on the sampled queries.

    A row is skipped if its id is null, or its vector is null, is all zeros, has a null or non-finite component, or
    does not have the most common dimension. Duplicate ids are resolved to the lexicographically smallest vector.
    Other columns are ignored. The result is empty if there are no vectors or no queries.

    Args:
        recall: the target fraction of true neighbours to retrieve on the sampled queries.
        sample_vectors: the maximum number of vectors used to fit the centroids. All vectors are indexed.
        sample_queries: the maximum number of queries also searched by brute force for calibration.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    most_common = (
        valid_vectors.groupBy(size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimension = most_common.length if most_common else 0
    entries = _deduplicate_by_id(valid_vectors, dimension)
    valid_queries = _deduplicate_by_id(_filter_valid_vectors(queries), dimension)
    if valid_queries.isEmpty():
        return create_literal_df(vectors.sparkSession, [], _RESULT_SCHEMA)

    index = _Index.build(
        entries, sample_vectors, max(components_per_shard // dimension, 1)
    )
    depth, sample_recall = index.calibrate(
        _sample_by_id_hash(valid_queries, sample_queries), k, recall
    )
    neighbours = index.search(valid_queries, k, depth)
    return neighbours.select(
        "query_id", "rank", "vec_id", "score", lit(sample_recall).alias("sample_recall")
    )


@dataclass(frozen=True)
class _Index:
    """A sharded inverted multi-index: entries (id, vector, cell), codebooks, cell sizes and rows per shard."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    shard_rows: int

    @classmethod
    def build(cls, vectors: DataFrame, sample_size: int, shard_rows: int) -> "_Index":
        num_centroids = min(
            math.ceil(math.sqrt(vectors.count() / ENTRIES_PER_CELL)), MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            matrix(_sample_by_id_hash(vectors, sample_size)["vector"]), num_centroids
        )
        schema = vectors.withColumn("cell", lit(0).cast("long")).schema
        entries = materialize(
            vectors.mapInArrow(partial(_assign_cells, codebooks=codebooks), schema)
        )
        cells, sizes = entries.groupBy("cell").count().toArrow().columns
        return cls(
            entries,
            codebooks,
            np.bincount(cells, sizes, codebooks.size).astype(np.int64),
            shard_rows,
        )

    def calibrate(self, sample: pa.Table, k: int, recall: float) -> tuple[int, float]:
        """Return the search depth (entries per query) that reaches ``recall`` on the sample, and the actual recall."""
        brute_force_fn = partial(_brute_force_search, queries=sample, k=k)
        ground_truth = (
            _select_top_k(self.entries.mapInArrow(brute_force_fn, _CANDIDATE_SCHEMA), k)
            .select("query_id", "cell")
            .toArrow()
        )
        query_ids, cells = (column.to_numpy() for column in ground_truth.columns)
        depths = np.zeros(len(ground_truth), np.int64)
        for query_id, query in zip(sample["id"].to_pylist(), matrix(sample["vector"])):
            probe_order = np.fromiter(self.codebooks.traverse(query), np.int64)
            visited_before = offsets(self.cell_sizes[probe_order])[
                probe_order.argsort()
            ]
            depths[query_ids == query_id] = (
                visited_before[cells[query_ids == query_id]] + 1
            )
        if not len(depths):
            return k + 1, 1.0
        depth = max(int(np.quantile(depths, recall, method="inverted_cdf")), k + 1)
        return depth, float(np.mean(depths <= depth))

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return each query's top ``k`` from the nearest cells that together contain at least ``depth`` entries."""
        layout = {"cell_sizes": self.cell_sizes, "shard_rows": self.shard_rows}
        schema = queries.selectExpr("*", "0L AS shard", "array(0) AS cells").schema
        route_fn = partial(
            _route_queries_to_shards, codebooks=self.codebooks, depth=depth, **layout
        )
        # Routing and reranking are expensive relative to their input size, so Spark must not coalesce their partitions.
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        routed_queries = materialize(
            queries.repartition(num_partitions, "id").mapInArrow(route_fn, schema)
        )
        num_blocks = ceil(count("*") * _BLOCKS_PER_SHARD_SIZE / self.shard_rows)
        block_counts = materialize(
            routed_queries.groupBy("shard").agg(num_blocks.alias("blocks"))
        )
        salted_queries = routed_queries.join(block_counts, "shard").withColumn(
            "block", pmod(xxhash64("id"), "blocks")
        )

        schema = self.entries.selectExpr("*", "0L AS shard").schema
        sharded_entries = self.entries.mapInArrow(
            partial(_assign_shards, **layout), schema
        ).join(block_counts, "shard")
        replicated_entries = sharded_entries.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        keys = ("shard", "block")
        query_groups, entry_groups = (
            df.drop("blocks").repartition(num_partitions, *keys).groupBy(*keys)
            for df in (salted_queries, replicated_entries)
        )
        return _select_top_k(
            query_groups.cogroup(entry_groups).applyInArrow(
                lambda query_block, shard: rerank(query_block, shard, k),
                _CANDIDATE_SCHEMA,
            ),
            k,
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    return materialize(
        df.where(size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_by_id_hash(df: DataFrame, sample_size: int) -> pa.Table:
    """Collect the rows with the lowest id hashes, in hash order. Only ids are ranked, to avoid shuffling vectors."""
    sampled_ids = df.select("id").orderBy(xxhash64("id")).limit(sample_size)
    return (
        df.join(broadcast(sampled_ids), "id")
        .withColumn("draw", xxhash64("id"))
        .toArrow()
        .sort_by("draw")
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


def _assign_cells(
    batches: Iterable[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield batch.append_column(
            "cell", pa.array(codebooks.cells(matrix(batch["vector"])))
        )


def _assign_shards(
    batches: Iterable[pa.RecordBatch], cell_sizes: np.ndarray, shard_rows: int
) -> Iterator[pa.RecordBatch]:
    cell_starts = offsets(cell_sizes)
    for batch in batches:
        cells = batch["cell"].to_numpy()
        id_hashes = mix64(batch["id"].to_numpy()).view(np.int64)
        yield batch.append_column(
            "shard",
            pa.array(
                (cell_starts[cells] + id_hashes % cell_sizes[cells]) // shard_rows
            ),
        )


def _route_queries_to_shards(
    batches: Iterable[pa.RecordBatch],
    codebooks: Codebooks,
    depth: int,
    cell_sizes: np.ndarray,
    shard_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per (query, shard) pair to search, listing the probed cells that overlap the shard."""
    sizes = cell_sizes.tolist()
    cell_offsets = offsets(cell_sizes)
    first_shard = cell_offsets[:-1] // shard_rows
    last_shard = (cell_offsets[1:] - 1) // shard_rows
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            query_batch = batch[start : start + _QUERY_BATCH_SIZE]
            probed_cells = [
                np.sort(codebooks.probe(query, sizes, depth))
                for query in matrix(query_batch["vector"])
            ]
            cells, (query_indices, _) = np.concatenate(probed_cells), spread(
                [len(query_cells) for query_cells in probed_cells]
            )
            probe_indices, shard_offsets = spread(
                last_shard[cells] - first_shard[cells] + 1
            )
            shards = first_shard[cells[probe_indices]] + shard_offsets
            run_starts = np.flatnonzero(
                flag_run_starts(query_indices[probe_indices], shards)
            )
            cell_lists = pa.ListArray.from_arrays(
                np.append(run_starts, len(probe_indices)),
                cells[probe_indices].astype(np.int32),
            )
            routed_queries = query_batch.take(query_indices[probe_indices[run_starts]])
            yield routed_queries.append_column(
                "shard", pa.array(shards[run_starts])
            ).append_column("cells", cell_lists)


def _brute_force_search(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact top ``k`` per batch by treating the whole batch as one probed cell."""
    full_scan_queries = queries.append_column("cells", pa.array([[0]] * len(queries)))
    for batch in filter(len, batches):
        ids = batch["id"].to_numpy()
        cells = batch["cell"].to_numpy()
        top_k = rerank(
            full_scan_queries,
            pa.table(
                {"id": ids, "vector": batch["vector"], "cell": np.zeros_like(ids)}
            ),
            k,
        )
        id_order = ids.argsort()
        original_cells = cells[
            id_order[ids[id_order].searchsorted(top_k["vec_id"].to_numpy())]
        ]
        yield from top_k.set_column(2, "cell", pa.array(original_cells)).to_batches()
