"""Load raw review, register or station files into a typed table, quarantining invalid lines."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.jobs.running import logged
from tallyard.sinks.folders import write_table
from tallyard.sources.review_files import check_reviews
from tallyard.sources.station_files import check_register, check_station_list
from tallyard.sources.verdicts import STATUS_OK
from tallyard.workspace import Scratch

READERS = {
    "reviews": check_reviews,
    "register": check_register,
    "stations": check_station_list,
}


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("kind", choices=READERS, help="what the files hold")
    parser.add_argument("--input_path", required=True, help="a file, folder or glob")
    parser.add_argument(
        "--table_path", required=True, help="the Parquet table of good rows"
    )
    parser.add_argument(
        "--quarantine_path", required=True, help="the Parquet table of bad lines"
    )


@logged("ingest")
def run(
    spark: SparkSession,
    kind: str,
    input_path: str,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Overwrite the target and quarantine tables, and return the union of the written rows.

    Readings are partitioned by ``reading_date``. The quarantine has ``status`` and ``bad_line``.
    """
    if table_path.rstrip("/") == quarantine_path.rstrip("/"):
        raise ValueError("the table and the quarantine need different folders")
    is_valid = F.col("status") == STATUS_OK
    with Scratch(spark) as scratch:
        # Parse once, which also ensures both outputs come from the same snapshot of the input.
        parsed = scratch.store(READERS[kind](spark, input_path))
        valid_df = parsed.filter(is_valid).drop("status", "bad_line")
        if kind == "register":
            with_date = valid_df.withColumn("reading_date", F.col("ts").cast("date"))
            table = write_table(with_date, table_path, partition_by="reading_date")
        else:
            table = write_table(valid_df, table_path)
        quarantine = write_table(
            parsed.filter(~is_valid).select("status", "bad_line"), quarantine_path
        )
    stored = table.withColumn("status", F.lit(STATUS_OK)).unionByName(
        quarantine, allowMissingColumns=True
    )
    return stored.select(*parsed.columns)
