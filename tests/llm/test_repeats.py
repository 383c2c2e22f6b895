"""Test substring deduplication against a brute-force sliding-window implementation."""

import random

import numpy as np
import pytest

from tests.comparing import NO_BROADCASTS, index_by_key, configured, rows
from tests.llm.corpora import with_conflicting_columns, frame, words
from wayfolk.llm.repeats import remove_repeats
from wayfolk.llm.rlz import Reference, find_long_factors


def brute_force_remove_repeats(docs, window):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(docs):
        tokens, removed = text.split(), set()
        for start in range(len(tokens) - window + 1):
            if tuple(tokens[start : start + window]) in seen:
                removed.update(range(start, start + window))
            seen.add(tuple(tokens[start : start + window]))
        deduplicated[doc_id] = [
            token for index, token in enumerate(tokens) if index not in removed
        ]
    return deduplicated


def generate_texts_with_repeats(seed, count):
    """Generate (doc_id, text) pairs mixing random words, copied excerpts, a common passage and repeated phrases."""
    rng = random.Random(seed)
    texts = [words(seed, 200)]
    while len(texts) < count:
        tokens = []
        for _ in range(rng.randint(0, 5)):
            source = rng.choice(texts)
            excerpt = source[rng.randint(0, len(source)) :][
                : rng.choice([4, 19, 20, 21, 90])
            ]
            repeated_phrase = words(rng.randrange(5), rng.randint(1, 4)) * rng.randint(
                1, 25
            )
            tokens += rng.choice(
                [words(rng.random(), 30), excerpt, texts[0][:26], repeated_phrase]
            )
        texts.append(tokens)
    return list(zip(rng.sample(range(-100, 10**12), count), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("window", "block_words", "rows_at_once"),
    [(20, 128, 10_000), (20, 7, 1), (3, 16, 9), (1, 1, 50)],
)
def test_remove_repeats_matches_brute_force(spark, window, block_words, rows_at_once):
    docs = generate_texts_with_repeats(window + block_words, 250)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_at_once)}
    ):
        result = index_by_key(
            remove_repeats(frame(spark, "documents", docs), window, block_words),
            "doc_id",
        )
    assert {
        doc_id: row["text"].split() for doc_id, row in result.items()
    } == brute_force_remove_repeats(docs, window)
    assert all(
        row["n_words"] - row["n_removed"] == len(row["text"].split())
        for row in result.values()
    )


def test_finds_repeat_across_factor_boundary():
    blocks = np.array([1, 2, 3, 4, 5, 9, 3, 4, 5, 6], np.uint64)
    reference = Reference(blocks, np.array([6] * 6 + [10] * 4), np.full(10, -1))
    assert list(find_long_factors(np.arange(1, 9, dtype=np.uint64), reference, 4)) == [
        (0, 5),
        (2, 6),
    ]


def test_handles_edge_cases_and_preserves_whitespace_around_removed_spans(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (4, "a b c"),
        (4, "a b c"),
        (5, "É\na  b\tc\nA b c"),
        (None, "a b c"),
    ]
    edge_cases.append((6, "z " * 200_000))
    result = remove_repeats(
        with_conflicting_columns(
            frame(spark, "documents", edge_cases), "spans", "source"
        ),
        window=3,
    )
    assert rows(result.drop("spans")) == [
        (None, "a b c", 3, 0),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "a b", 2, 0),
        *[(4, "a b c", 3, 0)] * 2,
        (5, "É\n\nA b c", 7, 3),
        (6, "z  ", 200_000, 199_999),
    ]
    assert rows(result.selectExpr("doc_id", "inline(spans)")) == [
        (5, 1, 4),
        (6, 1, 200_000),
    ]


def test_plan_shuffles_text_once_without_recomputation(spark, sample_dir, capsys):
    with configured(spark, NO_BROADCASTS):
        result = remove_repeats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
        result.toArrow()
        result.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert final_plan.count("PushedFilters: [IsNotNull(doc_id)]") == 1
    assert final_plan.count("MapInArrow") == 3
