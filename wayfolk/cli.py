"""Command-line interface: ``python -m wayfolk JOB --input FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wayfolk.jobs import JOBS, register_views, run_job
from wayfolk.plans.brought_files import segment_files
from wayfolk.plans.labels import with_published_labels
from wayfolk.session import build_session
from wayfolk.settings import DEFAULT_SETTINGS, Settings
from wayfolk.sources import Outputs
from wayfolk.sources.dumps import import_dumps
from wayfolk.streaming import Pace

_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wayfolk").setLevel(logging.INFO)
    options.run(build_session(options.master, dict(options.conf)), options)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with three utility subcommands plus one per job, with options derived from its signature."""
    parser = argparse.ArgumentParser(
        prog="wayfolk", description="Customer segmentation and perk targeting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(run=handler)
        command.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting as KEY=VALUE",
        )
        return command

    command = add_command(
        "import", _run_import_command, inspect.getdoc(_run_import_command)
    )
    command.add_argument(
        "--dumps", required=True, help="folder of files or folders named <table>.csv"
    )
    command.add_argument("--warehouse", required=True, help="folder for the tables")
    _add_option(command, "load_date", date.today())

    command = add_command(
        "segment-files", _run_segment_files_command, inspect.getdoc(segment_files)
    )
    command.add_argument(
        "--profile", required=True, help="CSV file or folder with a row per user"
    )
    command.add_argument("--extract", help="CSV file or folder with a row per session")
    command.add_argument("--output", required=True, help="folder for the results")
    for name, default in asdict(DEFAULT_SETTINGS).items():
        _add_option(command, name, default)

    command = add_command("sql", _run_query_command, inspect.getdoc(_run_query_command))
    command.add_argument("statement")
    command.add_argument(
        "--using",
        nargs="*",
        default=[],
        choices=JOBS,
        metavar="JOB",
        help="jobs that it reads",
    )
    _add_job_options(command, asdict(DEFAULT_SETTINGS))

    for name, job in JOBS.items():
        command, parameters = (
            add_command(name, _run_job_command, inspect.getdoc(job)),
            inspect.signature(job).parameters,
        )
        _add_job_options(
            command,
            _get_cli_options(job)
            | (asdict(DEFAULT_SETTINGS) if "settings" in parameters else {}),
        )
        if "model_dir" in parameters:
            command.add_argument(
                "--model-dir",
                required=True,
                help="the model's table, such as <output>/fitted_model",
            )
        if "pace" in parameters:
            command.add_argument("--files-per-batch", type=int)
            command.add_argument(
                "--interval",
                help="keep running and look for new files this often, e.g. '1 minute'",
            )
    return parser


def _run_import_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a warehouse from CSV dumps of the booking site's database."""
    imported_tables = import_dumps(
        spark, options.dumps, options.warehouse, options.load_date
    )
    print(f"Imported {', '.join(imported_tables) or 'nothing'}")


def _run_segment_files_command(
    spark: SparkSession, options: argparse.Namespace
) -> None:
    segment_files(
        spark, options.profile, options.extract, options.output, _settings(options)
    )


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement against warehouse tables and job results."""
    data_dir = _resolve_data_dir(spark, options)
    register_views(
        spark,
        data_dir,
        options.using,
        output_dir=options.output,
        settings=_settings(options),
    )
    _write_or_show_result(spark.sql(options.statement), options)


def _run_job_command(spark: SparkSession, options: argparse.Namespace) -> None:
    cli_options = vars(options)
    derived_options = {
        "output_dir": options.output,
        "settings": _settings(options),
        "pace": Pace(cli_options.get("files_per_batch"), cli_options.get("interval")),
    }
    _write_or_show_result(
        run_job(
            spark,
            options.command,
            _resolve_data_dir(spark, options),
            **cli_options,
            **derived_options,
        ),
        options,
    )


def _resolve_data_dir(spark: SparkSession, options: argparse.Namespace) -> str:
    if options.labels_from:
        return with_published_labels(Outputs(spark, options.labels_from), options.input)
    return options.input


def _write_or_show_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    """Write the result under ``results/`` in the output directory, or show its first rows if no output is set."""
    if options.output:
        Outputs(result_df.sparkSession, options.output).within("results").table(
            options.command
        ).replace(result_df)
    else:
        result_df.show()


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(
        **{
            name: getattr(options, name, default)
            for name, default in asdict(DEFAULT_SETTINGS).items()
        }
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_job_options(
    command: argparse.ArgumentParser, defaults: Mapping[str, object]
) -> None:
    command.add_argument(
        "--input", required=True, help="folder of the warehouse tables"
    )
    command.add_argument(
        "--output",
        help="folder for stored tables and the result; without it, rows are shown",
    )
    command.add_argument(
        "--labels-from",
        help="output folder of tribe_labels_publish, whose labels are to be used",
    )
    for name, default in defaults.items():
        _add_option(command, name, default)


def _get_cli_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the job parameters that can be parsed from the command line, with their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if _infer_item_type(default) in _PARSERS
    }


def _infer_item_type(default: object) -> type:
    if isinstance(default, tuple):
        return type(default[0]) if default else str
    return type(default)


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    command.add_argument(
        f"--{name.replace('_', '-')}",
        type=_PARSERS[_infer_item_type(default)],
        nargs="*" if isinstance(default, tuple) else None,
        default=default,
        help="default: %(default)s",
    )
