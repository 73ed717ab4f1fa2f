"""File operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage the cluster can access.
"""

import fnmatch

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a path or URL."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves identically on every node."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern.

        The directory path itself is not globbed. A missing directory yields an empty list.
        """
        entries = self._system.listStatus(self._hadoop_path) if self.exists() else []
        return sorted(
            fnmatch.filter([entry.getPath().getName() for entry in entries], pattern)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new file; fail if it already exists."""
        stream = self._system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Rename a completed file to ``target``; fail if the target already exists."""
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)
