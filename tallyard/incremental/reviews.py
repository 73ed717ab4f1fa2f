"""Incrementally maintained latest review per user and product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.analytics.baskets import filter_reviews_with_keys
from tallyard.incremental.base import IncrementalTable
from tallyard.sinks.layers import append
from tallyard.sinks.store import Transaction

KEY_COLUMNS = ("user_id", "product_id")
VALUE_COLUMNS = ("review_id", "review_time", "score", "summary")


class LatestReviews(IncrementalTable):
    """The latest review (by time, then ID) and ``n_reviews`` for each user and product.

    Null times sort as the earliest, and the result does not depend on batch order. Each batch
    appends only its own latest reviews; deduplication across batches happens on read.
    """

    def merge(self, transaction: Transaction, batch_df: DataFrame) -> None:
        incoming = _get_latest_reviews(
            filter_reviews_with_keys(batch_df).withColumn("n_reviews", F.lit(1))
        )
        append(transaction, "reviews", incoming, _get_latest_reviews)

    def read(self) -> DataFrame:
        return _get_latest_reviews(self.store.snapshot().read("reviews"))


def _get_latest_reviews(reviews: DataFrame) -> DataFrame:
    latest = reviews.groupBy(*KEY_COLUMNS).agg(
        F.max_by(F.struct(*VALUE_COLUMNS), F.struct("review_time", "review_id")).alias(
            "review"
        ),
        F.sum("n_reviews").alias("n_reviews"),
    )
    return latest.select(*KEY_COLUMNS, "review.*", "n_reviews")
