"""Merge one batch of rows into an incremental table, exactly once."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyard.incremental.pairs import ProductPairCounts
from tallyard.incremental.reviews import LatestReviews
from tallyard.incremental.stations import BusyIncidents, DailyOccupancy, TimeslotCounts
from tallyard.incremental.words import WordCounts
from tallyard.jobs.running import log, logged
from tallyard.sinks.folders import write_table

TABLES = {
    "word_counts": WordCounts,
    "product_pairs": ProductPairCounts,
    "latest_reviews": LatestReviews,
    "timeslot_counts": TimeslotCounts,
    "daily_occupancy": DailyOccupancy,
    "busy_incidents": BusyIncidents,
}


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("kind", choices=TABLES, help="what the table holds")
    parser.add_argument("--input_path", required=True, help="the delivery, as Parquet")
    parser.add_argument(
        "--table_path", required=True, help="the table's folder; made if missing"
    )
    parser.add_argument(
        "--delivery", help="the delivery's unique name (default: its path)"
    )
    parser.add_argument(
        "--output_path", help="also save the new result here, as plain Parquet"
    )


@logged("merge")
def run(
    spark: SparkSession,
    kind: str,
    input_path: str,
    table_path: str,
    delivery: str | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Merge the batch and return the table. Replaying a batch ID (``delivery``) is a no-op."""
    table = TABLES[kind](spark, table_path)
    delivery = delivery or input_path
    if not table.apply(spark.read.parquet(input_path), delivery):
        log.info("%s was merged before; nothing to do", delivery)
    return (
        table.read() if output_path is None else write_table(table.read(), output_path)
    )
