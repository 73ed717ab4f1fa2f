"""Streaming readers for Parquet directories, with explicit schemas."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tallyard.sources.tables import table_path
from tallyard.workspace import new_scratch_path

# The columns of each table that the streaming jobs read.
STREAM_SCHEMAS = {
    "text_lines": "line string",
    "reviews": "user_id string, product_id string",
    "station_readings": "station bigint, used_slots string, free_slots string, ts timestamp_ntz",
}

FILES_PER_REPLAYED_BATCH = 4


def read_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``source_dir``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first split into files of
    consecutive rows in the shared directory, so that each batch resembles real incoming data.
    """
    source_dir = table_path(data_dir, table_name)
    df = spark.read.schema(STREAM_SCHEMAS[table_name]).parquet(source_dir)
    if len(df.inputFiles()) < n_batches:
        rows_per_file = ceil(df.count() / (n_batches * FILES_PER_REPLAYED_BATCH))
        source_dir = new_scratch_path(spark, table_name)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
        df = spark.read.schema(df.schema).parquet(source_dir)
    return read_stream(
        spark, source_dir, table_name, ceil(len(df.inputFiles()) / n_batches)
    )
