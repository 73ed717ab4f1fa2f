"""Base classes for incremental tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from tallyard.sinks.store import TableStore, Transaction


class StoredResult(ABC):
    """A result that is persisted across runs in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""


class IncrementalTable(StoredResult):
    """A stored result that merges new batches without reprocessing earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = TableStore(spark, path)

    def apply(self, df: DataFrame, batch_name: str, sequence: int = 0) -> bool:
        """Merge a named batch idempotently; return False if it was already applied.

        An ordered source, such as a stream, reuses one name and increments ``sequence``. The merge
        is atomic: an interrupted run leaves the table unchanged.
        """
        if self.store.snapshot().has_applied(batch_name, sequence):
            return False
        with self.store.transaction(batch_name, sequence) as transaction:
            self.merge(transaction, df)
        return True

    @abstractmethod
    def merge(self, transaction: Transaction, df: DataFrame) -> None:
        """Write a batch's changes within ``transaction``."""
