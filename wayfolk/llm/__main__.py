"""Command-line interface for the corpus jobs: ``python -m wayfolk.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from wayfolk import build_session
from wayfolk.llm.jobs import JOBS
from wayfolk.sources import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result under ``results/`` in the output directory."""
    parser = argparse.ArgumentParser(
        prog="wayfolk.llm",
        description="Preparing a text corpus for training, on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        command.add_argument(
            "--input", required=True, help="folder of the corpus's tables"
        )
        command.add_argument(
            "--output",
            required=True,
            help="folder for the result and for what the job stores",
        )
        command.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )

    options = parser.parse_args(argv)
    spark = build_session(options.master)
    job = JOBS[options.job]
    output_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, options.input, **output_kwargs)
    print(
        Outputs(spark, options.output)
        .within("results")
        .table(options.job)
        .publish(result_df)
    )


if __name__ == "__main__":
    main()
