"""Backfill incremental tables and streaming outputs in the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.incremental.base import IncrementalTable
from tallyard.sources.streams import replay_table
from tallyard.streaming.base import StreamJob
from tallyard.workspace import new_scratch_path


def backfill_table(
    table_cls: type[IncrementalTable], df: DataFrame, delivered_by: str
) -> DataFrame:
    """Load all earlier batches at once, merge in the latest batch, and return the table.

    The latest batch consists of the rows with the maximum value in the ``delivered_by`` column.
    """
    table = table_cls(
        df.sparkSession, new_scratch_path(df.sparkSession, table_cls.__name__)
    )
    latest_batch_key = df.agg(F.max(delivered_by)).first()[0]
    table.apply(df.filter(F.col(delivered_by) < latest_batch_key), "history")
    table.apply(
        df.filter(F.col(delivered_by) == latest_batch_key),
        f"{delivered_by}={latest_batch_key}",
    )
    return table.read()


def backfill_stream(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Replay a streaming job's entire source table in micro-batches and return the job's output."""
    job = job_cls(spark, new_scratch_path(spark, job_cls.__name__), **options)
    return job.catch_up(replay_table(spark, data_dir, job_cls.source_table))
