"""Readers for stored Parquet tables, including those that archive raw files line by line."""

from pyspark.sql import DataFrame, SparkSession

from tallyard.settings import get_task_slots
from tallyard.workspace import new_scratch_path


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_text_table(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` with enough parallelism for text parsing, which costs far more than I/O.

    A Parquet file can be split only between row groups and may have just one, so a table with a few
    modestly sized files is repartitioned across all cores. Large tables are never shuffled here.
    """
    df = read_table(spark, data_dir, table_name).select(*columns)
    task_slots = get_task_slots(spark)
    needs_repartition = (
        df.rdd.getNumPartitions() <= task_slots
        and 2 * len(df.inputFiles()) <= task_slots
    )
    return df.repartition(task_slots) if needs_repartition else df


def export_lines_to_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Export archived lines as text files under the shared directory and return the output path.

    No job depends on which file a line is in, so each task writes the lines it reads in their
    stored order. This avoids a shuffle, and no single task has to write a huge file.
    """
    output_dir = new_scratch_path(spark, table_name)
    read_table(spark, data_dir, table_name).select("line").write.text(output_dir)
    return output_dir
