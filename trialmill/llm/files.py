"""Executor-side I/O for custom file formats on a shared disk, HDFS or an object store.

An output folder is complete once Spark has committed its manifest, a Parquet table with one row per file.
Readers only use files listed in the manifest, so they never see orphaned output from failed or retried tasks.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from trialmill.sources.files import Folder

_MANIFEST_NAME = "manifest"


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which must be absent or empty so nothing is overwritten."""
    folder = Folder(spark, path)
    if folder.names(""):
        raise FileExistsError(f"{path} is not empty")
    return folder.path


def write_manifest(files_df: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing job defined by ``files_df``, then commit and return its manifest."""
    files_df.write.parquet(f"{folder}/{_MANIFEST_NAME}")
    return read_manifest(files_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed folder, with one row per file."""
    return spark.read.parquet(f"{folder}/{_MANIFEST_NAME}")


def task_file_name(prefix: str, file_index: int) -> str:
    """Return the name of the current task's file at ``file_index``. Names sort in partition order."""
    return f"{prefix}-{TaskContext.get().partitionId():08d}-{file_index:06d}"


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream that writes to ``address`` atomically via a temporary file."""
    filesystem, path = _locate(address)
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/_pending-{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _locate(address)
    return filesystem.open_input_file(path)


def _locate(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, location = address.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + location.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        f"s3:{location}" if scheme == "s3a" else address
    )
