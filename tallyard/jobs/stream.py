"""Keep a table up to date by streaming Parquet files from an input directory."""

import argparse

from pyspark.sql import SparkSession

from tallyard.jobs.running import logged
from tallyard.sinks.folders import write_table
from tallyard.sources.streams import read_stream
from tallyard.streaming.base import StreamJob
from tallyard.streaming.reviews import FirstReviewFeed, ProductPairStream
from tallyard.streaming.stations import (
    BusyIncidentStream,
    CriticalityReportStream,
    SlidingCriticalityStream,
    StationStatusStream,
)
from tallyard.streaming.words import WordCountStream

STREAMS = {
    "word_counts": WordCountStream,
    "first_reviews": FirstReviewFeed,
    "product_pairs": ProductPairStream,
    "criticality_report": CriticalityReportStream,
    "sliding_criticality": SlidingCriticalityStream,
    "busy_incidents": BusyIncidentStream,
    "station_status": StationStatusStream,
}


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("kind", choices=STREAMS, help="what the table holds")
    parser.add_argument(
        "--input_path", required=True, help="the folder in which files arrive"
    )
    parser.add_argument(
        "--table_path", required=True, help="the folder of output and progress"
    )
    parser.add_argument(
        "--stations_path", help="the station list, for criticality_report"
    )
    parser.add_argument(
        "--files_per_batch", type=int, help="take at most this many files at once"
    )
    parser.add_argument(
        "--every_seconds",
        type=int,
        help="keep running at this interval (default: catch up, stop)",
    )
    parser.add_argument(
        "--output_path", help="after catching up, save the result as plain Parquet"
    )


@logged("stream")
def run(
    spark: SparkSession,
    kind: str,
    input_path: str,
    table_path: str,
    stations_path: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    output_path: str | None = None,
) -> StreamJob:
    """Start or resume the stream, await termination, and return the job for reading its table."""
    options = {}
    if STREAMS[kind] is CriticalityReportStream:
        if stations_path is None:
            raise ValueError(f"{kind} needs stations_path")
        options["stations"] = spark.read.parquet(stations_path)
    job = STREAMS[kind](spark, table_path, **options)
    source = read_stream(spark, input_path, job.source_table, files_per_batch)
    job.start(source, every_seconds).awaitTermination()
    if output_path is not None:
        write_table(job.read(), output_path)
    return job
