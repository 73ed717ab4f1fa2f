"""Incrementally maintained word counts."""

from pyspark.sql import DataFrame

from tallyard.analytics.words import word_counts
from tallyard.incremental.base import IncrementalTable
from tallyard.sinks.layers import add_counts, read_counts
from tallyard.sinks.store import Transaction


class WordCounts(IncrementalTable):
    """Counts per ``word``, before (``n_before``) and after (``n``) the latest batch of lines."""

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        add_counts(transaction, "counts", word_counts(batch_df), ["n"])

    def read(self) -> DataFrame:
        return read_counts(self.store.snapshot(), "counts", ["n"]).select(
            "word", "n_before", "n"
        )
