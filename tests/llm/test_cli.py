"""Test the corpus job CLI. The credential used here is fake."""

import pytest

from tests.comparing import rows
from tests.llm.corpora import write_corpus
from wayfolk.llm import __main__ as cli
from wayfolk.llm.jobs import JOBS


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_job_writes_state_and_result_to_output_dir(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    input_dir = write_corpus(tmp_path / "in", documents=[(1, "token=abcdefghijkl")])
    cli.main(
        ["secret_findings", "--input", input_dir, "--output", str(tmp_path / "out")]
    )
    assert rows(
        spark.read.parquet(capsys.readouterr().out.strip()).select("spans")
    ) == [("assign:0:18",)]
    assert (tmp_path / "out" / "secret_ledger").is_dir()
