"""Test benchmark decontamination against a brute-force sliding-window reference."""

import random
import re
from fractions import Fraction

import pytest

from tests.comparing import NO_BROADCASTS, index_by_key, configured, rows
from tests.llm.corpora import with_conflicting_columns, frame, words
from wayfolk.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contamination,
)


def brute_force_contamination(text, items, config):
    doc_words = re.findall("[a-z]+", text.lower())
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = re.findall("[a-z]+", item.lower())
        window_size = min(len(item), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        for window in (
            item[start : start + window_size]
            for start in range(len(item) - window_size + 1)
        ):
            for offset in range(len(doc_words) - window_size + 1):
                matches = [
                    doc_words[offset + n : offset + n + shingle_size]
                    == window[n : n + shingle_size]
                    for n in range(window_size - shingle_size + 1)
                ]
                if Fraction(sum(matches), len(matches)) >= Fraction(
                    str(config.containment)
                ):
                    hit_positions.update(range(offset, offset + window_size))
                    matched_ids.add(str(item_id))
    return sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(broadcast_bytes=0), MatchConfig(9, 0.6, 2)]
)
def test_hits_match_brute_force_sliding_window(spark, matching):
    rng = random.Random(0)

    def generate_text(length):
        return "".join(
            rng.choice(["a", "B", "cc"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(length)
        )

    items = [
        (item_id, generate_text(length))
        for item_id, length in enumerate([6, 9, 10, 11, 30, 30, 30], start=7)
    ]
    items += [(1, "solo"), (2, "two words")]
    docs = [
        (
            i,
            generate_text(rng.randint(0, 25))
            + rng.choice(items)[1][: rng.randint(0, 60)],
        )
        for i in range(120)
    ]
    with configured(spark, NO_BROADCASTS):
        flagged_df = flag_contamination(
            frame(spark, "documents", docs), frame(spark, "benchmark", items), matching
        )
        results_by_id = index_by_key(flagged_df, "doc_id")

    assert 20 < sum(row["contaminated"] for row in results_by_id.values()) < 120
    for doc_id, doc_text in docs:
        row, (hit_positions, item_ids) = results_by_id[
            doc_id
        ], brute_force_contamination(doc_text, items, matching)
        assert [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ] == hit_positions
        assert (row["n_hit"], row["item_ids"], row["contaminated"]) == (
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )


def test_edge_case_rows_are_evaluated_by_text(spark):
    leaked_text = " ".join(words(1, 10))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, leaked_text),
        (3, "clean"),
        (None, leaked_text),
        (None, "É"),
        (4, "é"),
        (4, "é"),
    ]
    edge_cases.append((5, " ".join([*words(2, 100_000), leaked_text])))
    docs = with_conflicting_columns(
        frame(spark, "documents", edge_cases), "spans", "n_hit", "position"
    )
    items = with_conflicting_columns(
        frame(
            spark,
            "benchmark",
            [(1, leaked_text), (1, leaked_text), (None, "é"), (2, None), (3, "?!")],
        ),
        "window",
    )

    assert rows(
        flag_contamination(docs, items)["doc_id", "n_words", "n_hit", "item_ids"]
    ) == [
        (None, 1, 0, []),
        (None, 10, 10, ["1"]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 1, 0, []),
        (3, 10, 10, ["1"]),
        *[(4, 1, 1, [])] * 2,
        (5, 100_010, 10, ["1"]),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes
    assert rows(clean_df["doc_id", "text"]) == [
        (None, "É"),
        (1, None),
        (2, ""),
        (3, "clean"),
    ]
    assert drop_contaminated(docs, items.limit(0)).count() == len(edge_cases)
