"""Streaming jobs for reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyard.analytics.baskets import filter_reviews_with_keys
from tallyard.incremental.pairs import ProductPairCounts
from tallyard.operators.skew import deduplicate_within_batches
from tallyard.sources.streams import STREAM_SCHEMAS
from tallyard.streaming.base import StreamJob, TableStreamJob


class FirstReviewFeed(StreamJob):
    """Appends each (``user_id``, ``product_id``) pair to the ``feed`` directory exactly once."""

    source_table = "reviews"

    def writer(self, source: DataFrame) -> DataStreamWriter:
        distinct_pairs = deduplicate_within_batches(
            filter_reviews_with_keys(source).select("user_id", "product_id")
        ).distinct()
        return distinct_pairs.writeStream.format("parquet").option(
            "path", f"{self.path}/feed"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(STREAM_SCHEMAS["reviews"]).parquet(
            f"{self.path}/feed"
        )


class ProductPairStream(TableStreamJob, ProductPairCounts):
    """Maintains product pair counts, applying each micro-batch as a delivery.

    Baskets are kept in the stored table rather than in per-user streaming state, where one huge
    basket would have to fit into a single task.
    """

    source_table = "reviews"

    def read(self) -> DataFrame:
        return ProductPairCounts.read(self).drop("n_before")
