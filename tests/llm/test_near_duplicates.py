"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparing import NO_BROADCASTS, configured, rows
from tests.llm.corpora import with_conflicting_columns, frame, generate_prose, words
from wayfolk.llm import near_duplicates
from wayfolk.llm.components import connected_components
from wayfolk.llm.minhash import Banding, compute_signatures
from wayfolk.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from wayfolk.llm.words import mix64
from wayfolk.sources.literals import create_literal_df


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if component_id == high else component_id
            for node, component_id in labels.items()
        }
    return labels


def brute_force_near_duplicates(docs, width, threshold_percent):
    shingles = {}
    for doc_id, text in docs:
        tokens = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
    pairs = itertools.combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return sorted(
        (doc, len(shingles[doc]), component_id, doc == component_id)
        for doc, component_id in brute_force_components(shingles, edges).items()
    )


def generate_near_duplicates(seed, count):
    """Generate documents by mutating a few words of earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [words(seed, 60), words(seed + 1, 120)]
    while len(texts) < count:
        mutated = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            mutated[rng.randrange(len(mutated))] = f"w{rng.randrange(30)}"
        texts.append(mutated)
    return list(zip(rng.sample(range(-50, 10**12), count), map(" ".join, texts)))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_clusters_match_brute_force(spark, width, percent):
    docs = generate_near_duplicates(width, 200)
    clusters_df = cluster_near_duplicates(
        frame(spark, "documents", docs), width, percent / 100
    )
    assert rows(clusters_df) == brute_force_near_duplicates(docs, width, percent)


def test_no_edges_are_lost_when_bucket_hubs_are_dissimilar(spark, monkeypatch):
    def assign_single_bucket(df):
        return df.select(
            "doc", lit(0).alias("bucket"), lit(-99).cast("long").alias("hub")
        )

    monkeypatch.setattr(near_duplicates, "_band_stars", assign_single_bucket)
    docs = [(-99, generate_prose(0)), *generate_near_duplicates(7, 120)]
    with configured(spark, NO_BROADCASTS):
        assert rows(
            cluster_near_duplicates(frame(spark, "documents", docs), 3, 0.85)
        ) == brute_force_near_duplicates(docs, 3, 85)


def test_handles_edge_cases_and_pair_at_exact_threshold(spark):
    tokens = [f"w{i}" for i in range(24)]
    edge_cases = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "Hi  there"),
        (5, "hi\nTHERE"),
        (6, "É"),
        (7, "é"),
        (None, "hi there"),
    ]
    edge_cases += [
        (8, " ".join(tokens)),
        (9, " ".join(tokens[:20])),
        (10, " ".join(tokens[5:])),
    ]
    edge_cases += [
        (11, generate_prose(1)),
        (11, generate_prose(1)),
        (12, generate_prose(1)),
        (12, generate_prose(2)),
        (13, generate_prose(2)),
    ]
    docs = with_conflicting_columns(
        frame(spark, "documents", edge_cases), "repeat", "class"
    )

    assignments = rows(cluster_near_duplicates(docs)["doc_id", "component_id", "kept"])
    canonical_ids = {None: None, 5: 4, 9: 8, 12: 11, 13: 11}
    assert len(assignments) == len(edge_cases)
    assert set(assignments) == {
        (doc, canonical_ids.get(doc, doc), canonical_ids.get(doc, doc) == doc)
        for doc, _ in edge_cases
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df.select("doc_id")) == [
        (doc,) for doc in (None, 1, 2, 3, 4, 6, 7, 8, 10, 11)
    ]


@pytest.mark.parametrize("size", [10, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_empty_bins(size):
    hashes = mix64(np.arange(200 * size)).reshape(200, size)
    left = compute_signatures(list(hashes[:, : size * 8 // 10]), 128)
    right = compute_signatures(list(hashes[:, size // 5 :]), 128)
    assert np.isin(left, hashes).all()
    assert np.mean(left == right) == pytest.approx(0.6, abs=0.02)


def test_band_count_is_minimal_for_false_negative_rate():
    bands = Banding.ensuring(0.8, 1e-6, rows=5).bands
    assert (1 - 0.8**5) ** bands <= 1e-6 < (1 - 0.8**5) ** (bands - 1)


def test_connected_components_when_graph_spans_multiple_tasks(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long"), links_per_task=100
    )
    expected = brute_force_components(set(itertools.chain(*edges)), edges)
    assert rows(components_df) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
