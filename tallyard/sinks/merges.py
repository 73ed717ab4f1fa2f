"""Copy-on-write merges that read and rewrite only the affected partitions of a table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.sinks.store import Snapshot, Transaction
from tallyard.workspace import materialize_with_metrics


@dataclass(frozen=True)
class Changes:
    """Materialized incoming rows and the partitions they affect."""

    rows: DataFrame
    partition_by: str
    partitions: frozenset[str]

    @classmethod
    def by_column(cls, df: DataFrame, partition_by: str) -> "Changes":
        """Build changes for a table partitioned by a low-cardinality column, such as a date."""
        partition_values = F.collect_set(partition_by).cast("array<string>")
        materialized_df, metrics = materialize_with_metrics(df, values=partition_values)
        return cls(materialized_df, partition_by, frozenset(metrics["values"]))

    def touches(self, partition: str) -> bool:
        return partition in self.partitions

    def stored(self, snapshot: Snapshot, table: str) -> DataFrame:
        """Read existing rows from the affected partitions, projected to the incoming columns."""
        if not snapshot.has_table(table):
            return self.rows.limit(0)
        return snapshot.read(table, self.touches).select(*self.rows.columns)

    def replace(
        self, transaction: Transaction, table: str, merged_df: DataFrame
    ) -> None:
        transaction.rewrite(table, merged_df, self.partition_by, self.touches)


def upsert(
    transaction: Transaction,
    table: str,
    changes: Changes,
    key_cols: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert the incoming rows, matching on ``key_cols`` with null-safe equality.

    An incoming row that fails the ``keep`` predicate deletes the matching stored row instead.
    """
    existing_df = changes.stored(transaction, table).alias("old")
    join_condition = reduce(
        and_, (F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in key_cols)
    )
    unchanged_df = existing_df.join(changes.rows.alias("new"), join_condition, "anti")
    incoming_df = changes.rows if keep is None else changes.rows.filter(keep)
    changes.replace(transaction, table, unchanged_df.unionByName(incoming_df))
