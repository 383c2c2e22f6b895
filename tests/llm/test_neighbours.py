"""Test multi-index nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.comparing import NO_BROADCASTS, configured, rows
from tests.llm.corpora import with_conflicting_columns, run_duckdb_query, frame
from wayfolk.llm.jobs import embedding_neighbours
from wayfolk.llm.multi_index import Codebooks
from wayfolk.llm.neighbours import find_nearest_neighbours


def brute_force_neighbours(vectors, queries, k):
    vectors = np.asarray(vectors, np.float32).astype(float)
    neighbours = []
    for query_id in queries:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, start=1)
        ]
    return neighbours


def recall(actual, expected):
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    retrieved, relevant = (
        {(query_id, vec_id, score) for query_id, _, vec_id, score, *_ in results}
        for results in (actual, expected)
    )
    return len(retrieved & relevant) / len(relevant)


def test_traverse_visits_all_cells_in_summed_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    inner_products = (codebooks.first @ query[:3])[:, None] + codebooks.second @ query[
        3:
    ]
    assert list(codebooks.traverse(query)) == list(np.argsort(-inner_products.ravel()))


def test_recall_on_sample_data(spark, sample_dir):
    vectors = run_duckdb_query(
        sample_dir, "SELECT embedding FROM embeddings ORDER BY vec_id"
    )["embedding"].to_pylist()
    actual = rows(embedding_neighbours(spark, sample_dir))
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, len(vectors), 20), 20))
        >= actual[0][-1]
        >= 0.95
    )


def test_recall_holds_for_unsampled_queries_with_varying_norms_and_cell_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 15)) * rng.lognormal(0, 0.3, (3000, 1))
    vectors[::3] = vectors[0]
    embeddings_df = frame(spark, "embeddings", enumerate(vectors.tolist()))
    with configured(spark, NO_BROADCASTS):
        options = {
            "sample_vectors": 500,
            "sample_queries": 60,
            "components_per_shard": 15 * 400,
        }
        actual = rows(
            find_nearest_neighbours(
                embeddings_df, embeddings_df.where("vec_id % 10 = 0"), 10, **options
            )
        )
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 3000, 10), 10)) >= 0.9
    )


def test_full_recall_is_exact_and_breaks_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(2).integers(1, 3, (200, 4)).astype(float)
    embeddings_df = frame(spark, "embeddings", enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id < 30"),
        5,
        recall=1.0,
        components_per_shard=4 * 64,
    )
    assert rows(neighbours_df.drop("sample_recall")) == brute_force_neighbours(
        vectors, range(30), 5
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0]), (2, [-2.0]), (2, [-2.0]), (3, [3.0]), (3, [4.0])]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0.0]),
        (7, [None]),
        (8, [math.nan]),
        (9, [math.inf]),
    ]
    invalid_rows += [(10, [1.0, 1.0]), (None, [9.0])]
    embeddings_df = with_conflicting_columns(
        frame(spark, "embeddings", valid_rows + invalid_rows), "id", "vector", "cell"
    )
    assert rows(
        find_nearest_neighbours(embeddings_df, embeddings_df).drop("sample_recall")
    ) == [
        (1, 1, 3, 3.0),
        (1, 2, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -6.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, -6.0),
    ]


@pytest.mark.parametrize("vectors", [[(0, [1.0, 2.0])], [(0, None)]])
def test_query_without_candidates_returns_no_rows(spark, vectors):
    embeddings_df = frame(spark, "embeddings", vectors)
    assert find_nearest_neighbours(embeddings_df, embeddings_df).collect() == []
