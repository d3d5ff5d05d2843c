"""Command-line interface to list or run jobs, run SQL, ask a question or report on a CSV export."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from tallyweek.operators.exports import TreeLayout
from tallyweek.operators.ranking import select_latest_top_and_bottom
from tallyweek.plans.adhoc import QUERYABLE_TABLES
from tallyweek.plans.registry import JOBS
from tallyweek.plans.reports import question_to_report
from tallyweek.reports.metric_exports import build_export_digest
from tallyweek.session import build_session
from tallyweek.sources.csv_files import read_csv
from tallyweek.sources.sql_access import SqlSandbox
from tallyweek.sources.tables import Tables


def _layout(text: str) -> TreeLayout:
    """Parse a directory layout from a JSON object such as ``{"Networks/Acme": "daily_payouts"}``."""
    return {tuple(path.split("/", 1)): feed for path, feed in json.loads(text).items()}


# Converters for --set values, keyed by the job parameter's type annotation.
_TYPE_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    str: str,
    str | None: str,
    TreeLayout: _layout,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return

    # Invalid SQL is reported below as a one-line error, so suppress Spark's stack trace.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    try:
        result = args.action(build_session(args.master), args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"tallyweek: {error}\n")
    if args.save:
        result.write.parquet(args.save)
    elif "message" in result.columns:
        messages = [row.message for row in result.select("message").take(args.rows + 1)]
        if len(messages) > args.rows:
            messages[-1] = (
                f"Only the first {args.rows} messages are shown; use --rows or --save for the others."
            )
        print(*messages, sep="\n\n")
    else:
        result.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    common_options = argparse.ArgumentParser(add_help=False)
    common_options.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    common_options.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    common_options.add_argument(
        "--rows", type=int, default=50, help="rows to show when not saving"
    )
    table_options = argparse.ArgumentParser(add_help=False, parents=[common_options])
    table_options.add_argument("--data", default=".", help="folder of the input tables")

    parser = argparse.ArgumentParser(prog="tallyweek", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser("run", parents=[table_options], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    run_parser.set_defaults(action=_run)

    sql_parser = subparsers.add_parser(
        "sql", parents=[table_options], help="check and run a read-only query"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_sql)

    ask_parser = subparsers.add_parser(
        "ask",
        parents=[table_options],
        help="answer a question about channels or affiliates",
    )
    ask_parser.add_argument("question")
    ask_parser.set_defaults(action=_ask)

    export_options = argparse.ArgumentParser(add_help=False, parents=[common_options])
    export_options.add_argument("csv_path")
    export_options.add_argument(
        "--week", default="Week", help="column of the week number"
    )
    export_options.add_argument(
        "--entity", default="Channel", help="column of what is ranked"
    )
    rank_parser = subparsers.add_parser(
        "rank",
        parents=[export_options],
        help="best and worst of a CSV export's latest week",
    )
    rank_parser.set_defaults(action=_rank)

    digest_parser = subparsers.add_parser(
        "digest",
        parents=[export_options],
        help="the chat message on a CSV export's latest week",
    )
    digest_parser.add_argument(
        "--metric", action="append", help="column to rank on; by default all"
    )
    digest_parser.add_argument(
        "--brand", help="column of the brand, if there are several"
    )
    digest_parser.set_defaults(action=_digest)
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    return job(spark, args.data, **parse_job_parameters(job, args.set))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return SqlSandbox(Tables(spark, args.data), QUERYABLE_TABLES).query(args.statement)


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return question_to_report(spark, args.data, asked=[args.question])


def _rank(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    ranked_df = select_latest_top_and_bottom(
        read_csv(spark, args.csv_path), args.week, args.entity
    )
    return ranked_df.orderBy("metric", ranked_df["side"].desc(), "place")


def _digest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_export_digest(
        spark, args.csv_path, args.metric, args.week, args.entity, args.brand
    )


def parse_job_parameters(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` settings into keyword arguments for ``job``."""
    converters = {
        name: _TYPE_CONVERTERS[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in _TYPE_CONVERTERS
    }
    kwargs = {}
    for name, separator, raw_value in (setting.partition("=") for setting in settings):
        if not separator or name not in converters:
            raise ValueError(
                f"{job.__name__} takes --set NAME=VALUE for: {', '.join(converters) or 'nothing'}"
            )
        kwargs[name] = converters[name](raw_value)
    return kwargs
