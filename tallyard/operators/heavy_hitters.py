"""Approximate heavy-hitter detection in a single pass with bounded memory."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.workspace import materialize_with_metrics


def find_heavy_hitters(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return the values that make up at least ``share`` of ``column``, with a count ``estimate``.

    Each partition builds its own frequent-items sketch and the counts are summed per value, so no
    single task has to merge all the sketches. For N non-null values, an estimate is off by at most
    ``error * N``, regardless of row order or partitioning. Every value with at least ``share * N``
    occurrences is returned, and none with fewer than ``(share - 1.5 * error) * N``.
    """
    if not 0 < error < share:
        raise ValueError(f"error must lie between 0 and share, got {error} and {share}")

    # Overcounting and top-k truncation each use less than half of a partition's error budget.
    top_k = ceil(2 / error)
    max_tracked = ceil(6 / error)
    sketch = F.call_function(
        "approx_top_k", F.col(column), F.lit(top_k), F.lit(max_tracked)
    )
    by_partition = df.dropna(subset=column).groupBy(
        F.spark_partition_id().alias("task")
    )
    summaries, metrics = materialize_with_metrics(
        by_partition.agg(F.count("*").alias("n"), sketch.alias("counters")),
        n=F.sum("n"),
    )

    counters = summaries.select(F.inline("counters").alias(column, "estimate"))
    estimates = counters.groupBy(column).agg(F.sum("estimate").alias("estimate"))
    return estimates.filter(F.col("estimate") >= (share - error) * (metrics["n"] or 0))
