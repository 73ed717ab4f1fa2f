"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Sequence

from tallyard.jobs import (
    ingest,
    merge,
    named_query,
    product_pairs,
    station_criticality,
    stream,
    superseded,
    word_count,
)
from tallyard.jobs.running import command_session
from tallyard.plans.catalogue import get_all_queries

JOBS = {
    "word-count": word_count,
    "product-pairs": product_pairs,
    "station-criticality": station_criticality,
    "ingest": ingest,
    "merge": merge,
    "stream": stream,
    "superseded": superseded,
    "query": named_query,
}


def spark_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Omitted job options are suppressed, so each job's own defaults apply."""
    parser = argparse.ArgumentParser(prog="tallyard")
    parser.add_argument(
        "--master", help="the cluster, if spark-submit does not name it"
    )
    parser.add_argument(
        "--conf",
        type=spark_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark option for a new session; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        job.add_arguments(subparser)
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def print_queries() -> None:
    for name, query in get_all_queries().items():
        summary = inspect.getdoc(query).partition("\n")[0]
        print(f"{name}: {summary}")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command, master, options = (
        arguments.pop(name) for name in ("command", "master", "conf")
    )
    if command == "list":
        print_queries()
    else:
        with command_session(f"tallyard {command}", master, dict(options)) as spark:
            JOBS[command].run(spark, **arguments)
