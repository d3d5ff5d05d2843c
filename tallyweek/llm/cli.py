"""Run a corpus job on a directory of input tables, and show or save the result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tallyweek.cli import parse_job_parameters
from tallyweek.llm.jobs import JOBS
from tallyweek.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyweek.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        job_parser.add_argument(
            "--data", default=".", help="folder of the input tables"
        )
        job_parser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a job parameter",
        )
        job_parser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        job_parser.add_argument(
            "--master", help="Spark master; by default that of spark-submit, or local"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    try:
        parameters = parse_job_parameters(args.job, args.set)
        result = args.job(build_session(args.master), args.data, **parameters)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=40)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"tallyweek.llm: {error}\n")
