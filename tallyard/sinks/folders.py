"""Writers that overwrite their output directory on each run."""

import re

from pyspark.sql import DataFrame, DataFrameWriter

from tallyard.filesystem import Location

# Matches Spark writer output: part files, partition directories, markers and checksums.
OUTPUT_FILE_PATTERN = re.compile(
    r"\.?(part-.*|_SUCCESS.*|_temporary|spark-staging-.*)|\w+=.*"
)

# Preserve whitespace in values and escape embedded quotes by doubling them.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` contains anything but Spark output."""
    target = Location(df.sparkSession, path)
    if target.is_file() or not all(map(OUTPUT_FILE_PATTERN.fullmatch, target.names())):
        raise FileExistsError(
            f"{path} holds something other than earlier output; not replacing it"
        )
    return df.write.mode("overwrite")


def write_text(lines_df: DataFrame, path: str) -> None:
    """Write a single string column, one line per row."""
    _get_overwrite_writer(lines_df, path).text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers. Sort order is preserved when files are read in name order."""
    _get_overwrite_writer(df, path).options(**CSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    A partitioned table is rebalanced first: small partitions get one file, and skewed partitions
    are split across multiple tasks.
    """
    if partition_by is None:
        _get_overwrite_writer(df, path).parquet(path)
    else:
        rebalanced_df = df.hint("rebalance", partition_by)
        _get_overwrite_writer(rebalanced_df, path).partitionBy(partition_by).parquet(
            path
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
