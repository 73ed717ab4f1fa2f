"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from tallyard.filesystem import Location
from tallyard.session import session_options

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Once a table is written, its upstream shuffle files are no longer needed.
DROP_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_app_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


class ManagedTempDir(Location):
    """A randomly named directory owned by this run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` eagerly and truncate its lineage with a reliable checkpoint."""
    get_app_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also collect small aggregate metrics.

    ``DataFrame.observe`` would avoid the second read, but in Spark 4.1 it leaves the session unable
    to apply MLlib models.
    """
    materialized_df = materialize(df)
    return materialized_df, dict(
        zip(metrics, materialized_df.agg(*metrics.values()).collect()[0])
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.count()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet, which is compact and supports column pruning."""
    return _write_and_read_parquet(df, new_scratch_path(df.sparkSession, "table"))


class Scratch(ManagedTempDir):
    """A context manager for temporary tables in the shared directory, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_app_checkpoint_dir(spark), "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize_as_parquet`, but readable only until the ``with`` block exits."""
        return _write_and_read_parquet(df, f"{self.path}/{uuid.uuid4().hex}")


def _write_and_read_parquet(df: DataFrame, path: str) -> DataFrame:
    with session_options(df.sparkSession, DROP_SHUFFLE_FILES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
