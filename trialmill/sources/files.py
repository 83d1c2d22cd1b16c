"""Lightweight metadata operations through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_of = self._hadoop.Path
        hadoop_path = self._path_of(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the full path of ``name`` in this directory."""
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._files.exists(self._path_of(self.child(name)))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names in subdirectory ``name``, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path_of(self.child(name)))
            if self.exists(name)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def count_files(self, name: str) -> int:
        """Count the Spark part files in subdirectory ``name``."""
        return len(
            self._files.listStatus(
                self._path_of(self.child(name)), self._hadoop.GlobFilter("part-*")
            )
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path_of(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        target_path = self._path_of(self.child(name))
        temp_path = self._path_of(
            target_path.getParent(), f"_pending-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.child(name))
