"""Self-joins within groups, split into tiles of bounded size.

A large group is split into *blocks*, and each pair of blocks, a *tile*, gets its own join key. Each
pair of rows is therefore joined exactly once, and no task processes an entire large group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.skew import HotKeys
from tallyard.settings import Settings, get_shuffle_partitions, get_task_slots


@dataclass(frozen=True)
class Groups:
    """Group size statistics for a table, computed once and used to plan pair generation.

    ``sizes`` has each group's keys and ``_size``. A group is *large* if it exceeds ``tile_rows``.
    """

    keys: tuple[str, ...]
    sizes: DataFrame
    settings: Settings
    n_groups: int
    n_large: int
    n_rows: int
    n_pairs: float
    largest: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        settings = Settings.of(df.sparkSession)
        sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
        size = F.col("_size")
        totals = sizes.agg(
            F.count("*").alias("n_groups"),
            F.count_if(size > settings.tile_rows).alias("n_large"),
            F.sum(size).alias("n_rows"),
            F.sum(count_possible_pairs(size)).alias("n_pairs"),
            F.max(size).alias("largest"),
        ).first()
        stats = {name: value or 0 for name, value in totals.asDict().items()}
        return cls(tuple(keys), sizes, settings, **stats)

    @property
    def large(self) -> DataFrame:
        return self.sizes.filter(F.col("_size") > self.settings.tile_rows)

    @cached_property
    def hot(self) -> HotKeys:
        return HotKeys.from_sizes(self.sizes, self.keys, "_size", self.largest)

    def n_tasks(self, max_tasks: int) -> int:
        """Return the number of tasks to use, based on the pair count.

        Adaptive query execution sizes tasks by their input, a poor predictor of the pair count.
        """
        required_tasks = int(self.n_pairs / self.settings.pairs_per_task)
        return max(
            get_task_slots(self.sizes.sparkSession), min(required_tasks, max_tasks)
        )

    def join(self, left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
        """Join ``left`` and ``right`` within each group and filter the pairs by ``condition``.

        Both sides must contain rows of the profiled table and share only the key columns.
        """
        if self.n_large:
            joined = self._join_blocks(
                self._with_blocks(left), self._with_blocks(right)
            )
            return joined.filter(condition).drop("_row", "_column")
        return self._spread_join(left, right, self.keys).filter(condition)

    def tiles(
        self, df: DataFrame, element: Column, constant_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per tile, with the sorted elements of its ``left`` and ``right`` blocks.

        ``right`` is null when a block is paired with itself. ``constant_cols`` are extra columns to
        keep, which must have a single value per group.
        """
        keys = [*self.keys, *constant_cols]
        elements = F.sort_array(F.collect_list(element)).alias("left")
        if not self.n_large:
            unsplit_groups = self._spread(df, self.keys).groupBy(*keys).agg(elements)
            return unsplit_groups.withColumn("right", F.lit(None))
        blocks = (
            self._with_blocks(df).groupBy(*keys, "_block", "_n_blocks").agg(elements)
        )
        right_blocks = blocks.drop(*constant_cols).withColumnRenamed("left", "right")
        right = F.when(F.col("_row") != F.col("_column"), F.col("right")).alias("right")
        return self._join_blocks(blocks, right_blocks).select(*keys, "left", right)

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Add the group's ``_n_blocks`` and assign each row to a ``_block`` by its hash."""
        n_blocks = F.ceil(F.coalesce("_size", F.lit(1)) / self.settings.tile_rows).cast(
            "int"
        )
        block = F.pmod(F.xxhash64(*df.columns), n_blocks).cast("int")
        with_sizes = self.hot.join(df, self.large, self.keys, "left")
        return with_sizes.withColumns({"_n_blocks": n_blocks, "_block": block}).drop(
            "_size"
        )

    def _join_blocks(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Replicate each block once per block on the other side, then join on the tile key."""

        def replicate_to_tiles(
            df: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            block_ids = F.explode(F.sequence(F.lit(0), F.col("_n_blocks") - 1))
            replicated = df.withColumnRenamed("_block", block_col).withColumn(
                other_block_col, block_ids
            )
            return replicated.drop("_n_blocks")

        left = replicate_to_tiles(left, "_row", "_column")
        right = replicate_to_tiles(right, "_column", "_row")
        return self._spread_join(left, right, [*self.keys, "_row", "_column"])

    def _spread(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.repartition(
            self.n_tasks(get_shuffle_partitions(df.sparkSession)), *keys
        )

    def _spread_join(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return (
            self._spread(left, keys)
            .hint("merge")
            .join(self._spread(right, keys), list(keys))
        )


def count_possible_pairs(size: Column) -> Column:
    """Return the number of pairs in a group, as a double to avoid integer overflow."""
    return size / 2 * (size - 1)


def suffix_pair_columns(
    df: DataFrame, side: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Suffix all columns except ``keys`` with the pair side, ``a`` or ``b``."""
    return df.toDF(*(name if name in keys else f"{name}_{side}" for name in df.columns))
