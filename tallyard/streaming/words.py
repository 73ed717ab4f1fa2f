"""Running word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.analytics.words import word_counts
from tallyard.sinks.layers import append
from tallyard.sinks.store import Transaction
from tallyard.streaming.base import TableStreamJob


class WordCountStream(TableStreamJob):
    """Maintains the count ``n`` of every ``word`` with at least ``min_length`` code points."""

    source_table = "text_lines"

    def __init__(self, spark: SparkSession, path: str, min_length: int = 0):
        super().__init__(spark, path)
        self.min_length = min_length

    def updates(self, source: DataFrame) -> DataFrame:
        return word_counts(source, min_length=self.min_length)

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        append(transaction, "counts", batch_df.hint("rebalance"), _newest)

    def read(self) -> DataFrame:
        return _newest(self.store.snapshot().read("counts"))


def _newest(counts: DataFrame) -> DataFrame:
    """Return each word's latest count, which is its maximum since running counts only increase."""
    return counts.groupBy("word").agg(F.max("n").alias("n"))
