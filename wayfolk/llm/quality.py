"""Score document quality as the fraction of the text that is in good lines.

A linear-chain conditional random field (CRF) labels each line good or bad, using the features of the line and
its two neighbours. A document's score is the length-weighted mean of its lines' marginal probabilities.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from wayfolk.llm.batches import configure_arrow_batch_size
from wayfolk.llm.crf import ChainModel
from wayfolk.llm.line_features import FEATURES, Lines
from wayfolk.llm.words import flag_run_starts, slice_bounds, slice_batches
from wayfolk.sources.literals import create_literal_df
from wayfolk.sources.scratch import materialize

QUALITY_THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 5000,
    sample_lines: int = 200_000,
) -> ChainModel:
    """Fit the CRF to ``docs`` (doc_id, text) and ``labels`` (doc_id, quality of 0 or 1).

    Training uses whole documents, sampled by id hash: at most ``sample_documents`` documents and ``sample_lines``
    lines in total. Lines inherit their document's label. Documents are concatenated in pairs so the model does not
    learn that a good line is never followed by a bad one. Each document's longest line is also added as its own
    sequence, so the model does not rely on neighbouring lines that single-line texts lack.

    Null, unmatched and conflicting labels are dropped, and duplicate rows count once.
    With no labels, the model gives every line a probability of 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").where("quality IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("int")).alias("good"))
        .where("good IN (0, 1)")
    )
    matched_labels = consistent_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", xxhash64("doc_id"))
    sampled_labels = materialize(matched_labels.orderBy("draw").limit(sample_documents))
    texts = (
        docs.select("doc_id", col("text").cast("string"))
        .join(broadcast(sampled_labels), "doc_id")
        .distinct()
    )
    schema = "draw long, good double, lines long, features binary"
    sample = materialize(
        configure_arrow_batch_size(texts).mapInArrow(_extract_line_features, schema)
    )

    total_lines, selected_hashes = 0, []
    for id_hash, line_count in sorted(sample.groupBy("draw").sum("lines").collect()):
        if total_lines + line_count <= sample_lines:
            total_lines += line_count
            selected_hashes.append((id_hash,))
    rows = sorted(
        sample.join(
            broadcast(
                create_literal_df(docs.sparkSession, selected_hashes, "draw long")
            ),
            "draw",
        ).collect()
    )
    return _fit(
        [np.frombuffer(row.features).reshape(-1, len(FEATURES)) for row in rows],
        [row.good for row in rows],
    )


def quality_score(model: ChainModel, text: Column) -> Column:
    """Return a quality score from 0 to 1, computed over all lines of ``text``. Null or blank texts score 0."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        slice_scores = [
            _score_texts(model, texts[start:stop])
            for start, stop in slice_bounds(texts)
        ]
        return pa.array(np.concatenate([[], *slice_scores]))

    return score(text.cast("string"))


def score_documents(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 if the score is at least 0.5.

    Each row is scored only on its full text, even if its id is null or duplicated. Empty input produces empty output.
    """
    scored = configure_arrow_batch_size(docs).withColumn(
        "score", quality_score(model, col("text"))
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: ChainModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Each row is scored only on its text."""
    return configure_arrow_batch_size(docs).where(
        quality_score(model, col("text")) >= threshold
    )


def _fit(doc_features: list[np.ndarray], labels: list[float]) -> ChainModel:
    examples = [
        (lines, int(label)) for lines, label in zip(doc_features, labels) if len(lines)
    ]
    longest_lines = [
        (lines[[lines[:, FEATURES.index("reliability")].argmax()]], label)
        for lines, label in examples
    ]
    line_counts = [len(lines) for lines, _ in examples + longest_lines]
    sequence_ids = np.repeat(
        np.concatenate(
            [np.arange(len(examples)) // 2, -1 - np.arange(len(longest_lines))]
        ),
        line_counts,
    )
    features = np.vstack(
        [
            np.empty((0, len(FEATURES))),
            *(lines for lines, _ in examples + longest_lines),
        ]
    )
    states = np.repeat(
        np.array([label for _, label in examples + longest_lines], np.int64),
        line_counts,
    )
    return ChainModel.fit(features, flag_run_starts(sequence_ids), states)


def _score_texts(model: ChainModel, texts: pa.Array) -> np.ndarray:
    lines = Lines.of(texts)
    marginals = model.marginals(lines.features, flag_run_starts(lines.text))
    weighted_sums = np.bincount(lines.text, marginals * lines.lengths, len(texts))
    # Round away floating-point noise so scores do not depend on how the texts are batched.
    return np.round(
        weighted_sums
        / np.maximum(np.bincount(lines.text, lines.lengths, len(texts)), 1),
        10,
    )


def _extract_line_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines = Lines.of(batch["text"])
        counts = np.bincount(lines.text, minlength=len(batch))
        features = [
            doc_features.tobytes()
            for doc_features in np.split(lines.features, np.cumsum(counts)[:-1])
        ]
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "good": batch["good"],
                "lines": counts,
                "features": features,
            }
        )
