"""Test the CRF against brute-force enumeration and the quality classifier against held-out labels."""

import itertools
import zlib

import numpy as np
import pytest

from tests.comparing import assert_tables_equal, index_by_key, rows
from tests.llm.corpora import (
    with_conflicting_columns,
    run_duckdb_query,
    frame,
    junk,
    generate_prose,
    write_corpus,
)
from wayfolk.llm.crf import ChainModel, forward_backward
from wayfolk.llm.jobs import quality_scores
from wayfolk.llm.quality import drop_low_quality, fit_quality_model, score_documents

TRAINING_DOCS = [
    (number, generate_prose(number) if number % 3 else junk(number))
    for number in range(120)
]
LABELS = [(number, int(number % 3 > 0)) for number in range(120)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        frame(spark, "documents", TRAINING_DOCS), frame(spark, "labels", LABELS)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 9]
    log_odds = rng.normal(0, 3, sum(lengths))
    transition = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for chain in np.split(log_odds, np.cumsum(lengths)[:-1]):
        labellings = np.array(list(itertools.product((0, 1), repeat=len(chain))))
        weights = np.exp(
            labellings @ chain
            + transition[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ labellings / weights.sum())
        np.add.at(
            transition_counts,
            (labellings[:, :-1], labellings[:, 1:]),
            weights[:, None] / weights.sum(),
        )
        log_partition += np.log(weights.sum())

    starts = np.concatenate([np.arange(length) == 0 for length in lengths])
    for actual, expected in zip(
        forward_backward(log_odds, transition, starts),
        (marginals, transition_counts, log_partition),
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


@pytest.mark.parametrize("shift", [1, -1])
def test_crf_learns_from_adjacent_features(shift):
    features = np.random.default_rng(0).normal(size=(2000, 1))
    states = (np.roll(features[:, 0], shift) > 0).astype(int)
    starts = np.arange(2000) % 200 == 0
    crf = ChainModel.fit(features, starts, states)
    assert np.mean((crf.marginals(features, starts) > 0.5) == states) > 0.97


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scored = quality_scores(spark, sample_dir).toArrow().to_pandas()
    assert len(scored) == 1000 and scored.score.between(0, 1).all()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    holdout = scored[scored.held_out].merge(
        run_duckdb_query(sample_dir, "FROM labels").to_pandas()
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 3 == 1))
        for doc_id, label in LABELS
    ]
    original_dir = write_corpus(
        tmp_path / "first", documents=TRAINING_DOCS, labels=LABELS
    )
    flipped_dir = write_corpus(
        tmp_path / "second", documents=TRAINING_DOCS[::-1], labels=flipped_labels
    )
    assert_tables_equal(
        quality_scores(spark, original_dir), quality_scores(spark, flipped_dir)
    )


def test_score_is_fraction_of_bytes_in_high_quality_lines(spark, model):
    parts = [
        (generate_prose(500, n_good), junk(501, n_bad))
        for n_good, n_bad in ((30, 5), (5, 30), (100, 20_000))
    ]
    docs = frame(spark, "documents", enumerate("\n".join(pair) for pair in parts))
    expected = [len(good.encode()) / len((good + bad).encode()) for good, bad in parts]
    scores = [
        score for _, score in rows(score_documents(docs, model)["doc_id", "score"])
    ]
    assert scores == pytest.approx(expected, abs=0.06)


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (None, generate_prose(700)),
        (4, generate_prose(701)),
        (4, generate_prose(701)),
        (5, junk(702)),
    ]
    docs = with_conflicting_columns(
        frame(spark, "documents", edge_cases), "score", "predicted"
    )
    scored = score_documents(docs, model)
    assert rows(scored.where("doc_id < 4").select("score")) == [(0,)] * 3
    predicted = rows(scored["doc_id", "predicted"])
    assert predicted == [(None, 1), (1, 0), (2, 0), (3, 0), (4, 1), (4, 1), (5, 0)]
    filtered = drop_low_quality(docs, model)
    assert filtered.schema == docs.schema and rows(filtered["doc_id", "score"]) == [
        (None, "extra"),
        *[(4, "extra")] * 2,
    ]


def test_fit_ignores_invalid_labels_and_duplicate_rows(spark, model):
    docs = frame(
        spark,
        "documents",
        [
            *TRAINING_DOCS,
            *TRAINING_DOCS[:9],
            (200, junk(1)),
            (201, junk(2)),
            (None, junk(3)),
        ],
    )
    labels = [
        *LABELS,
        *LABELS[:9],
        (200, 0),
        (200, 1),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    refitted = fit_quality_model(
        with_conflicting_columns(docs, "good", "draw"),
        with_conflicting_columns(frame(spark, "labels", labels)),
    )
    np.testing.assert_array_equal(refitted.emission, model.emission)


def test_fit_respects_sample_limits_and_defaults_to_neutral_scores(spark):
    docs = frame(spark, "documents", TRAINING_DOCS)
    labels = frame(spark, "labels", LABELS)
    for untrained in (
        fit_quality_model(docs, labels, sample_lines=3),
        fit_quality_model(docs, labels, sample_documents=0),
    ):
        assert {
            row["score"]
            for row in index_by_key(score_documents(docs, untrained), "doc_id").values()
        } == {0.5}
