"""Test that licence notices are detected at any offset and that similar notices are distinguished."""

import random

from tests.comparing import index_by_key, rows
from tests.llm.corpora import with_conflicting_columns, run_duckdb_query, frame, words
from wayfolk.llm.jobs import license_notices
from wayfolk.llm.license_templates import LICENSES, License
from wayfolk.llm.licenses import scan_licenses


def test_each_notice_matches_only_its_license_at_any_offset(spark):
    notices = [
        (template.name, notice) for template in LICENSES for notice in template.notices
    ]
    cases = [
        (name, notice, " ".join(words(offset, offset)))
        for name, notice in notices
        for offset in range(0, 40, 3)
    ]
    docs = [
        (n, f"{prefix} {notice.upper()} {' '.join(words(n, 50))}")
        for n, (_, notice, prefix) in enumerate(cases)
    ]
    results_by_id = index_by_key(
        scan_licenses(frame(spark, "documents", docs)), "doc_id"
    )
    for doc_id, (name, notice, prefix) in enumerate(cases):
        start = len(prefix) + 1
        end = len(prefix) + 1 + len(notice.rstrip(")"))
        assert results_by_id[doc_id]["matches"] == [
            {"license": name, "start": start, "end": end, "containment": 1.0}
        ]


def test_lsh_banding_matches_exact_containment(spark):
    rng = random.Random(0)
    notice = [f"term{i}" for i in range(41)]
    docs, expected = [], {}
    for doc_id in range(300):
        edited = [word if rng.random() > 0.1 else "other" for word in notice]
        containment = (
            len(set(zip(edited, edited[1:])) & set(zip(notice, notice[1:]))) / 40
        )
        docs.append(
            (
                doc_id,
                " ".join(
                    words(doc_id, rng.randrange(300)) + edited + words(-doc_id, 300)
                ),
            )
        )
        expected[doc_id] = [containment] if containment >= 0.8 else []
    result_df = scan_licenses(
        frame(spark, "documents", docs),
        [License("Test", "copyleft", (" ".join(notice),))],
        0.8,
    )
    assert dict(rows(result_df["doc_id", "matches.containment"])) == expected
    assert [0.8] in expected.values() and [] in expected.values()


def test_notice_counts_match_regex_on_sample_data(spark, sample_dir):
    notice_pattern = (
        "MIT License|Apache License|General Public License|CC BY-NC|All rights reserved"
    )
    expected = run_duckdb_query(
        sample_dir,
        f"SELECT doc_id, len(regexp_extract_all(text, '(?i){notice_pattern}')) FROM documents",
    )
    assert rows(license_notices(spark, sample_dir)["doc_id", "n_notices"]) == rows(
        expected
    )


def test_handles_edge_cases_and_reports_most_restrictive_terms(spark):
    multi_license_text = (
        "Under the MIT license. " + "word " * 200_000 + "ALL RIGHTS\nRESERVED"
    )
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, "reserved"),
        (None, "cc0 1.0"),
        (5, multi_license_text),
        (5, multi_license_text),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            frame(spark, "documents", edge_cases).coalesce(1), "matches", "terms"
        )
    )
    assert rows(result_df["doc_id", "licenses", "terms"]) == [
        (None, ["CC0-1.0"], "public_domain"),
        *[(doc_id, [], None) for doc_id in (1, 2, 3, 4)],
        *[(5, ["LicenseRef-All-Rights-Reserved", "MIT"], "proprietary")] * 2,
    ]
