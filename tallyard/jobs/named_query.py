"""Run a named query over a directory of Parquet tables, and save or show its result."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyard.jobs.running import logged
from tallyard.plans.catalogue import get_all_queries
from tallyard.sinks.folders import write_table

SHOWN_ROWS = 20


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see 'tallyard list'"
    )
    parser.add_argument(
        "--data_dir", required=True, help="the folder of <table>.parquet"
    )
    parser.add_argument("--output_path", help="save the result here as Parquet")


@logged("query")
def run(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Overwrite ``output_path`` with the full result, or show the first rows if it is not set."""
    result = get_all_queries()[name](spark, data_dir)
    if output_path is not None:
        return write_table(result, output_path)
    result.show(SHOWN_ROWS)
    return result
