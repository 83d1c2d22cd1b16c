"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialmill.llm.arrays import pack, run_offsets, unpack
from trialmill.sources.files import Folder
from trialmill.sources.scratch import materialize, new_scratch_path

# Intermediate arrays use tens of bytes per byte of text. An oversized text gets its own batch and is never split.
BATCH_BYTES = 2 << 20

_FAN_IN = 8
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Columns = Sequence[np.ndarray | pa.Array | Sequence]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields zero or more sets of columns matching ``schema``."""
    build_batch = _result_builder(df, schema)
    return df.mapInArrow(
        lambda batches: map(build_batch, func(_limit_batch_bytes(batches))), schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch to produce columns matching ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. Callers must bound the group size.

    If ``beside`` is given, it is cogrouped on ``keys`` and its group is passed as a second batch.
    """
    build_batch = _result_builder(df, schema)

    def process_group(*tables: pa.Table) -> pa.Table:
        return pa.Table.from_batches([build_batch(func(*map(as_batch, tables)))])

    if beside is None:
        return df.groupBy(*keys).applyInArrow(
            lambda group: process_group(group), schema
        )
    return (
        df.groupBy(*keys)
        .cogroup(beside.groupBy(*keys))
        .applyInArrow(lambda left, right: process_group(left, right), schema)
    )


def sum_vectors(
    df: DataFrame, to_vector: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Map each batch to an integer vector of length ``size`` and return the element-wise sum.

    Each task emits one vector. Tree aggregation ensures that no process receives more than a few of them.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield [pack(sum(map(to_vector, batches), np.zeros(size, np.int64)), [0, size])]

    def sum_partials(vectors: pa.RecordBatch) -> np.ndarray:
        return unpack(vectors["vector"], np.int64)[0].reshape(-1, size).sum(axis=0)

    def reduce_node(vectors: pa.RecordBatch) -> Columns:
        return vectors["node"][:1], pack(sum_partials(vectors), [0, size])

    n_nodes = df.rdd.getNumPartitions()
    partial_sums = map_partitions(df, sum_partition, "vector binary").withColumn(
        "node", F.spark_partition_id()
    )
    while n_nodes > _FAN_IN:
        n_nodes = math.ceil(n_nodes / _FAN_IN)
        by_parent = partial_sums.withColumn(
            "node", F.col("node") % n_nodes
        ).repartitionById(n_nodes, "node")
        partial_sums = map_groups(
            by_parent, ["node"], reduce_node, "node int, vector binary"
        )
    return sum_partials(as_batch(partial_sums.toArrow()))


def as_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert the table to a single record batch, even if it is empty."""
    return pa.RecordBatch.from_arrays(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage so that it is computed once and survives executor loss."""
    with sparing_disk(df.sparkSession):
        return materialize(df, label)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and eager shuffle file cleanup to reduce disk usage.

    Shuffle files are no longer needed once the result is materialized.
    """
    original_conf = {name: spark.conf.get(name) for name in _LOW_DISK_CONF}
    try:
        for name, value in _LOW_DISK_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _result_builder(df: DataFrame, schema: str) -> Callable[[Columns], pa.RecordBatch]:
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package as a zip file so that executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    parent_dir, file_name = f"{new_scratch_path(spark, 'library')}.zip".rsplit("/", 1)
    folder = Folder(spark, parent_dir)
    folder.create_file(file_name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.child(file_name))


def _limit_batch_bytes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_bytes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(run_offsets(np.cumsum(row_bytes) // BATCH_BYTES)):
            yield batch.slice(start, end - start)
