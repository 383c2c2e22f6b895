"""Test CLI argument parsing and job execution."""

from datetime import date

import pytest

from tests.comparing import rows
from tests.warehouses import make_active_user_sessions, write_warehouse
from wayfolk import Settings, cli
from wayfolk.jobs import JOBS
from wayfolk.sources import Outputs


@pytest.fixture
def data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, config: spark)
    return write_warehouse(
        tmp_path / "in",
        users=[{"user_id": 4321}],
        sessions=make_active_user_sessions(4321, 3),
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    arguments = [
        "approx_feature_quantiles",
        "--input",
        "in",
        "--as-of",
        "2024-02-29",
        "--percents",
        "5",
        "95",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.as_of, options.percents, options.seed) == (
        date(2024, 2, 29),
        [5, 95],
        0,
    )


def test_writes_result_to_output_dir(spark, data, tmp_path):
    output_dir = str(tmp_path / "out")
    options = ["--session-threshold", "2", "--page-size", "2"]
    cli.main(
        ["session_extract_pages", "--input", data, "--output", output_dir, *options]
    )
    result = Outputs(spark, output_dir).table("results/session_extract_pages").read()
    assert rows(result.select("row_no", "page_no")) == [(1, 1), (2, 1), (3, 2)]


def test_prints_rows_when_output_dir_is_omitted(data, capsys):
    cli.main(
        [
            "stream_eligible_users",
            "--input",
            data,
            "--session-threshold",
            "1",
            "--files-per-batch",
            "1",
        ]
    )
    assert "4321" in capsys.readouterr().out


def test_sql_command_can_query_tables_and_job_results(data, capsys):
    statement = "SELECT count(*) * 1000 + max(total_sessions) FROM sessions JOIN user_volume USING (user_id)"
    cli.main(
        [
            "sql",
            statement,
            "--using",
            "user_volume",
            "--input",
            data,
            "--session-threshold",
            "2",
        ]
    )
    assert "3003" in capsys.readouterr().out


def test_spark_conf_values_can_contain_equals_sign():
    options = cli.build_parser().parse_args(
        ["trip_ledger", "--input", "in", "--conf", "a=-Db=c", "--conf", "d=e"]
    )
    assert dict(options.conf) == {"a": "-Db=c", "d": "e"}


@pytest.mark.parametrize(
    "wrong", [{"clusters": 0}, {"starts": 0}, {"session_threshold": -1}, {"seed": -1}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
