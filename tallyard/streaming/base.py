"""Base classes for starting and resuming streams that maintain a stored table.

No job sets a watermark, because late data must never be dropped. State is therefore kept on disk
in RocksDB, unless the session configures another state store.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyard.incremental.base import IncrementalTable, StoredResult
from tallyard.session import session_options

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(StoredResult):
    """A streaming job that stores both its output and its checkpoint under ``path``.

    Keeping them together means that neither can be reset without the other. Restarting a job on the
    same path resumes from the checkpoint.
    """

    source_table: str
    """The name of the job's input table."""

    def start(
        self, source: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query with an ``every_seconds`` trigger, or ``availableNow`` if it is None."""
        writer = self.writer(source).option(
            "checkpointLocation", f"{self.path}/_progress"
        )
        if every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        options = {
            key: self.spark.conf.get(key, default)
            for key, default in STATE_STORE_DEFAULTS.items()
        }
        with session_options(self.spark, options):
            return writer.start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(source).awaitTermination()
        return self.read()

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""


class TableStreamJob(StreamJob, IncrementalTable):
    """An incremental table fed by a stream, with each micro-batch applied as one delivery."""

    def updates(self, source: DataFrame) -> DataFrame:
        """Return the stream whose updated rows are merged. Defaults to the source itself."""
        return source

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self.updates(source)
            .writeStream.outputMode("update")
            .foreachBatch(self.commit_batch)
        )

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.apply(batch_df, "stream", batch_id):
            # The last run stopped after the table commit but before the checkpoint commit. The
            # replayed batch must still be evaluated to update the stream's state store.
            batch_df.write.format("noop").mode("append").save()
