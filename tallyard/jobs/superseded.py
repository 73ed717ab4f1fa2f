"""List the obsolete directories of an incremental or streaming table."""

import argparse

from pyspark.sql import SparkSession

from tallyard.sinks.store import TableStore


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table_path", required=True, help="the table's folder")


def run(spark: SparkSession, table_path: str) -> list[str]:
    """Print the obsolete directories, one per line. Deletion is left to the storage owner."""
    directories = TableStore(spark, table_path).superseded_folders()
    for directory in directories:
        print(directory)
    return directories
