"""Ranking without shuffling a whole table or group into a single partition.

Callers must supply a sort order without ties so that ranks are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.workspace import materialize

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or ``per`` group, with a 1-based ``rank``.

    Each task keeps only its local top ``k`` rows per group before the shuffle, so a huge group
    costs no more than a small one. For groups, Spark applies this optimization only for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    other_cols = [name for name in df.columns if name not in per]
    candidates = df if per else df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates.select(*per, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= k
    )


def add_global_rank(
    df: DataFrame, order_by: SortOrder, accumulate: str | None = None
) -> DataFrame:
    """Add a global ``rank`` and, if ``accumulate`` names a column, its ``running_total``.

    Rows are range-partitioned and numbered within each partition. Only the partition totals, one
    row per shuffle partition, go through a single task. The sort is checkpointed because its range
    boundaries are sampled and could differ between evaluations.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    amount = F.col(accumulate) if accumulate else F.lit(0)

    def sum_preceding_partitions(total: Column) -> Column:
        return F.sum(total).over(Window.orderBy("_range")) - total

    offsets = sorted_df.groupBy("_range").agg(
        (sum_preceding_partitions(F.count("*")) + 1 - F.min("_place")).alias(
            "_rank_offset"
        ),
        sum_preceding_partitions(F.sum(amount)).alias("_earlier_total"),
    )
    new_cols = [(F.col("_place") + F.col("_rank_offset")).alias("rank")]
    if accumulate:
        local_running_total = F.sum(amount).over(
            Window.partitionBy("_range").orderBy("_place")
        )
        new_cols.append(
            (F.col("_earlier_total") + local_running_total).alias("running_total")
        )
    return sorted_df.join(F.broadcast(offsets), "_range").select(*new_cols, *df.columns)
