"""Test secret scan findings against reference regular expressions. All credentials here are fake."""

import hashlib
import re
from dataclasses import replace

from tests.comparing import rows
from tests.llm.corpora import run_duckdb_query, frame, write_corpus
from wayfolk.llm.jobs import secret_findings

HEX = "0123456789abcdef"
EDGE_CASE_TEXTS = [
    f'😀é API_Key\' : "{HEX}0123"',
    "token: secret: longenoughvalue",
    "passwd=12345678901 PASSWD=123456789012",
    "ſecret=notasecretatall to\u212aen=notasecreteither",
    f"AKIA{'X' * 13} AKIA{'X' * 14} {HEX[1:]} {HEX.upper()} secret=AKIA{'7' * 16}",
]


def summarize_reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            match.span()
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 12
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 18
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 16
        ],
    }
    all_spans = sorted(
        ((kind, *span) for kind, spans in spans_by_kind.items() for span in spans),
        key=lambda span: span[1],
    )
    serialized = ",".join(":".join(map(str, span)) for span in all_spans)
    return (
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_base_findings_match_reference_regexes(spark, sample_dir, tmp_path):
    docs = [
        *rows(run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents")),
        *enumerate([None, *EDGE_CASE_TEXTS], start=10**6),
    ]
    findings = secret_findings(spark, write_corpus(tmp_path, documents=docs))
    assert rows(findings) == [
        (doc_id, *summarize_reference_spans(text or "")) for doc_id, text in docs
    ]
