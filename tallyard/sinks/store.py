"""Partitioned Parquet tables that are updated atomically, one delivery at a time.

Overwriting partitions in place loses data if the job stops midway. Instead, changed partitions are
written next to the old ones, and a small JSON manifest, published last, lists the current ones::

    <store>/<table>/version=<number>-<random>/<partition column>=<value>/part-*.parquet
    <store>/_commits/<number>.json

The manifest also records the applied deliveries, which makes applying one idempotent. A store
supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.filesystem import Location
from tallyard.workspace import ManagedTempDir

PartitionFilter = Callable[[str], bool]


def every_partition(value: str) -> bool:
    return True


class Snapshot:
    """A view of a store's tables as of one commit."""

    def __init__(self, root: Location, manifest: dict):
        self._root = root
        self._record = manifest

    @property
    def number(self) -> int:
        """The sequential commit number, or 0 for an empty store."""
        return self._record["number"]

    @property
    def tables(self) -> list[str]:
        return list(self._record["tables"])

    def has_applied(self, delivery_id: str, sequence: int = 0) -> bool:
        return self._record["applied"].get(delivery_id, -1) >= sequence

    def has_table(self, table: str) -> bool:
        return table in self._record["tables"]

    def versions(self, table: str) -> dict[str, str]:
        """Map each partition value of a table to the name of its version directory."""
        return (
            self._record["tables"][table]["versions"] if self.has_table(table) else {}
        )

    def folders(self) -> set[str]:
        """Return the paths of all version directories referenced by this snapshot."""
        return {
            f"{self._root.path}/{table}/{version}"
            for table in self.tables
            for version in self.versions(table).values()
        }

    def paths(self, table: str) -> dict[str, str]:
        """Map each partition value of a table to its directory path."""
        partition_column = self._record["tables"].get(table, {}).get("partition_by")
        return {
            value: f"{self._root.path}/{table}/{version}/{partition_column}={value}"
            for value, version in self.versions(table).items()
        }

    def sizes(self, table: str) -> dict[str, int]:
        """Return the size in bytes of each partition of a table."""
        spark = self._root.spark
        return {
            value: Location(spark, path).size()
            for value, path in self.paths(table).items()
        }

    def read(
        self, table: str, partition_filter: PartitionFilter = every_partition
    ) -> DataFrame:
        """Read the partitions of a table whose values, as strings, pass ``partition_filter``."""
        if not self.has_table(table):
            raise LookupError(f"{self._root.path} has no table {table} yet")
        table_metadata = self._record["tables"][table]
        spark = self._root.spark
        base_path = f"{self._root.path}/{table}"
        schema = StructType.fromJson(table_metadata["schema"])
        paths = [
            path for value, path in self.paths(table).items() if partition_filter(value)
        ]
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        df = spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        return df.select(*schema.names)


class Transaction(Snapshot):
    """An uncommitted snapshot. Its changes are visible only to itself until it is published."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base._root, copy.deepcopy(base._record) | {"number": base.number + 1}
        )
        self.written: list[ManagedTempDir] = []

    def rewrite(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        should_replace: PartitionFilter,
        gather: bool = True,
    ) -> None:
        """Overwrite the partitions matching ``should_replace`` with ``df``, keeping all others.

        With ``gather``, rows are first rebalanced by the partition column to limit the file count.
        """
        version_dir = ManagedTempDir(
            self._root.spark, f"{self._root.path}/{table}", f"version={self.number}"
        )
        self.written.append(version_dir)
        output_df = df.hint("rebalance", partition_by) if gather else df
        output_df.write.partitionBy(partition_by).parquet(version_dir.path)

        written_values = [
            name.partition("=")[2] for name in version_dir.names(f"{partition_by}=*")
        ]
        unexpected_values = [
            value for value in written_values if not should_replace(value)
        ]
        if unexpected_values:
            raise ValueError(
                f"rows of {table} lie outside the replaced partitions: {unexpected_values}"
            )
        retained_versions = {
            value: name
            for value, name in self.versions(table).items()
            if not should_replace(value)
        }
        self._record["tables"][table] = {
            "schema": df.schema.jsonValue(),
            "partition_by": partition_by,
            "versions": retained_versions
            | dict.fromkeys(written_values, version_dir.name),
        }

    def publish(self, delivery_id: str, sequence: int) -> None:
        self._record["applied"][delivery_id] = sequence
        draft = self._root / "_commits" / f"{uuid.uuid4().hex}.draft"
        draft.create_text(json.dumps(self._record))
        draft.publish_as(_get_commit_path(self._root, self.number))


class TableStore:
    """A directory of tables that are committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Location(spark, path.rstrip("/"))
        self._written: list[ManagedTempDir] = []
        commits = (self._root / "_commits").names("*.json")
        self._newest = int(commits[-1].removesuffix(".json")) if commits else 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        while _get_commit_path(self._root, self._newest + 1).exists():
            self._newest += 1
        return self._snapshot_at(self._newest)

    def superseded_folders(self) -> list[str]:
        """List version directories that neither of the last two commits references, for cleanup.

        Directories of a commit that may still be in progress are excluded.
        """
        latest = self.snapshot()
        referenced_dirs = (
            latest.folders() | self._snapshot_at(latest.number - 1).folders()
        )
        candidate_dirs = {
            f"{self._root.path}/{table}/{name}"
            for table in latest.tables
            for name in (self._root / table).names("version=*")
            if int(name.removeprefix("version=").partition("-")[0]) <= latest.number
        }
        return sorted(candidate_dirs - referenced_dirs)

    @contextmanager
    def transaction(self, delivery_id: str, sequence: int = 0) -> Iterator[Transaction]:
        """Yield a transaction and commit it unless the block raises.

        Versions written by this instance are deleted once two consecutive commits do not reference
        them, so readers of the previous snapshot have time to finish. Versions from earlier runs
        are kept.
        """
        base = self.snapshot()
        transaction = Transaction(base)
        try:
            yield transaction
            transaction.publish(delivery_id, sequence)
        finally:
            self._written += transaction.written
        referenced_dirs = base.folders() | transaction.folders()
        for version_dir in self._written:
            if version_dir.path not in referenced_dirs:
                version_dir.remove()
        self._written = [
            version_dir
            for version_dir in self._written
            if version_dir.path in referenced_dirs
        ]

    def _snapshot_at(self, commit_number: int) -> Snapshot:
        if commit_number > 0:
            manifest = json.loads(
                _get_commit_path(self._root, commit_number).read_text()
            )
        else:
            manifest = {"number": 0, "applied": {}, "tables": {}}
        return Snapshot(self._root, manifest)


def _get_commit_path(root: Location, commit_number: int) -> Location:
    return root / f"_commits/{commit_number:012d}.json"
