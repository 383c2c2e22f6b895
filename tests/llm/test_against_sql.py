"""Test jobs on sample, edge-case and empty tables, comparing with DuckDB where reference SQL exists."""

import pytest

from tests.comparing import NO_BROADCASTS, assert_tables_equal, configured
from tests.failures import simulate_executor_loss
from tests.llm.corpora import run_duckdb_query, generate_prose, words, write_corpus
from wayfolk.llm import jobs_sql
from wayfolk.llm.jobs import JOBS

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if hasattr(jobs_sql, name.upper())]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    long_text = " ".join(words(1, 5000))
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "Über ÜBER",
        generate_prose(1),
        generate_prose(1).upper(),
        long_text,
        f"{long_text} end",
        "x " * 99,
    ]
    documents = [
        *enumerate(texts),
        (6, generate_prose(1)),
        (7, generate_prose(2)),
        (None, generate_prose(1)),
        (-5, generate_prose(2) + "\x0b\u00a0\x1f."),
    ]
    benchmark = [(1, None), (2, ""), (3, "ONE"), (3, "one"), (None, "x x")]
    benchmark += [(item_id, generate_prose(1)[40:200]) for item_id in (9, 10)]
    html = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        long_text,
        long_text,
        long_text,
    ]
    pages = [(page_id, None, page) for page_id, page in enumerate(html)]
    pages += [(8, "a", long_text), (None, "b", long_text), (6, None, long_text)]
    return write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=documents,
        benchmark=benchmark,
        pages=pages,
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(spark, sample_dir, name):
    assert_tables_equal(
        JOBS[name](spark, sample_dir),
        run_duckdb_query(sample_dir, getattr(jobs_sql, name.upper())),
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_without_broadcasts_after_executor_loss(
    spark, odd_dir, name
):
    with configured(spark, NO_BROADCASTS):
        result = JOBS[name](spark, odd_dir)
        result.toArrow()
        simulate_executor_loss(spark)
        assert_tables_equal(
            result, run_duckdb_query(odd_dir, getattr(jobs_sql, name.upper()))
        )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, write_corpus(tmp_path)).collect() == []
