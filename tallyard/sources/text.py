"""Readers for plain text files."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.settings import get_task_slots

# HTTP sources support neither listing nor input splits, so one machine would fetch everything.
WEB_SCHEMES = ("http", "https")


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    if urlsplit(path).scheme in WEB_SCHEMES:
        raise ValueError(
            f"copy {path} to storage that the cluster can read, such as HDFS or S3"
        )
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``line`` from a file, directory or glob, given as a path or storage URL.

    Input with few splits, such as a single compressed file, is repartitioned across all cores.
    """
    lines = _scan_text(spark, path)
    task_slots = get_task_slots(spark)
    return (
        lines.repartition(task_slots)
        if 2 * lines.rdd.getNumPartitions() <= task_slots
        else lines
    )


def read_lines_with_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``line`` along with the path of its source ``file``."""
    return _scan_text(spark, path).select(
        "line", F.col("_metadata.file_path").alias("file")
    )


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the first non-empty ``line`` of each ``file`` that has one."""
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = _scan_text(spark, path).select("line", "_metadata.file_path", position)
    non_empty_lines = lines.toDF("line", "file", "place").filter(F.col("line") != "")
    return non_empty_lines.groupBy("file").agg(F.min_by("line", "place").alias("line"))
