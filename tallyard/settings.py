"""Size thresholds that select operator execution strategies. They do not affect results.

Each field can be set per session as ``spark.tallyard.<field>``.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass, fields
from math import ceil

from pyspark.sql import SparkSession

from tallyard.session import session_options

CONFIG_PREFIX = "spark.tallyard."


@dataclass(frozen=True)
class Settings:
    hot_key_rows: int = 100_000
    """Row count above which a hot key is split across multiple tasks."""

    broadcast_rows: int = 200_000
    """Maximum measured row count for broadcasting a narrow table of IDs and numeric values."""

    tile_rows: int = 1_000
    """Approximate rows per tile side in pair generation. Groups larger than this are tiled."""

    pairs_per_task: int = 500_000
    """Maximum number of pairs per core to process directly, without pruning passes."""

    pairs_per_row: int = 25
    """Identical baskets are merged if that saves more than this many pairs per shuffled row."""

    rows_per_task: int = 1_000_000
    """Target rows per task when grouping or sorting data with a known row count."""

    cell_points: int = 256
    """Point count above which a grid cell is subdivided before computing distances."""

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        values = {
            f.name: int(spark.conf.get(CONFIG_PREFIX + f.name, str(f.default)))
            for f in fields(cls)
        }
        for name, value in values.items():
            if value < 1:
                raise ValueError(f"{CONFIG_PREFIX}{name} must be positive, got {value}")
        return cls(**values)


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return ``spark.sql.files.maxPartitionBytes``, the target input size per task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_tasks_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Estimate the task count for ``n_bytes`` of data, with at least one task per core."""
    return max(get_task_slots(spark), ceil(n_bytes / get_max_partition_bytes(spark)))


def estimate_tasks_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Estimate the task count to fit ``n_rows`` in memory, with at least one task per core."""
    return max(get_task_slots(spark), ceil(n_rows / Settings.of(spark).rows_per_task))


def size_partitions_for_rows(
    spark: SparkSession, n_rows: float
) -> AbstractContextManager[None]:
    """Return a context manager that sizes scan and shuffle partitions for ``n_rows``.

    Spark sizes tasks by compressed bytes, but narrow rows use far more memory in a hash table.
    Unlike ``repartition``, this preserves partial aggregation, which mitigates key skew.
    """
    n_tasks = estimate_tasks_for_rows(spark, n_rows)
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.shuffle.partitions": str(n_tasks),
    }
    return session_options(spark, options if n_tasks > get_task_slots(spark) else {})
