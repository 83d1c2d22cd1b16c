"""Materialize intermediate tables in the shared directory configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trialmill.session import is_local, run_concurrently

SCRATCH_DIR_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless the session is local."""
    scratch_dir = (
        spark.conf.get(SCRATCH_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SCRATCH_DIR_CONF} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trialmill-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{shared_folder(spark)}/trialmill-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they are computed once and survive executor loss.

    Unlike ``checkpoint()``, Parquet gives the planner accurate size statistics and supports column pruning.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *[partial(materialize, df, label) for label, df in tables.items()]
    )


def materialize_with_counts(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        label,
    )
    return materialized_df, {name: observation.get.get(name) or 0 for name in metrics}


@contextmanager
def bucketed_table(
    spark: SparkSession, schema: str, key: str, n_buckets: int
) -> Iterator[str]:
    """Create an empty bucketed table and yield its name. The table and its directory are deleted on exit.

    Tables with the same bucket count can be grouped and joined on ``key`` without a shuffle.
    """
    table_name = f"trialmill_{uuid.uuid4().hex}"
    table_path = new_scratch_path(spark, "buckets")
    escaped_path = table_path.replace("\\", "\\\\").replace("'", "\\'")
    layout_ddl = (
        f"CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
    )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        spark.sql(f"CREATE TABLE {table_name} ({schema}) USING parquet {layout_ddl}")
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        fs.delete(hadoop_path, True)


class IterationCheckpoint:
    """Checkpoint for an iterative computation, exposing the materialized ``rows`` and their count as ``size``.

    Each version is written to a new directory and the previous one is then deleted, so no unevaluated
    DataFrame may depend on an earlier version of ``rows``.
    """

    def __init__(self, rows: DataFrame, label: str) -> None:
        self._label = label
        self._write(rows)

    def replace(self, rows: DataFrame) -> None:
        """Replace the checkpoint with ``rows``, which may be derived from the current version."""
        spark = rows.sparkSession
        previous_path = spark._jvm.org.apache.hadoop.fs.Path(self._own_folder)
        self._write(rows)
        previous_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            previous_path, True
        )

    def _write(self, rows: DataFrame) -> None:
        path = new_scratch_path(rows.sparkSession, self._label)
        observation = Observation()
        self.rows = _write_and_read(
            rows.observe(observation, F.count("*").alias("size")), path
        )
        self._own_folder, self.size = path, observation.get.get("size") or 0


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
