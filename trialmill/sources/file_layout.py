"""Sorting and bucketing of a table's Parquet files, and catalog registration for bucketed reads."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialmill.functions import quoted, sql_text
from trialmill.operators.pushdown import isin_strings

_BUCKET = "stored_bucket"
_FOLDER = "stored_folder"
_CATALOG_LOCK = Lock()


@dataclass(frozen=True)
class FileLayout:
    """A table's physical layout: files are sorted by ``order`` and written with the Parquet ``options``.

    If ``buckets`` is set, each file holds one hash bucket of the ``bucket_by`` column, so identically bucketed
    tables join on it without a shuffle. ``hidden`` columns are internal to the layout and not exposed to readers.
    """

    order: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None
    buckets: int = 0
    hidden: Sequence[str] = ()

    def clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition a full table by bucket and ``order`` into evenly sized partitions."""
        if not self.buckets:
            return df.repartitionByRange(*self.order)
        return (
            self._with_bucket(df).repartitionByRange(_BUCKET, *self.order).drop(_BUCKET)
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance a batch of rows by bucket to avoid writing unnecessary small files."""
        return (
            self._with_bucket(df).hint("rebalance", _BUCKET).drop(_BUCKET)
            if self.buckets
            else df
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory using this layout."""
        if not self.buckets:
            sorted_df = df.sortWithinPartitions(*self.order) if self.order else df
            sorted_df.write.save(path, "parquet", **self.options)
            return
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        table_name = f"trialmill_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self.buckets, self.bucket_by).sortBy(*self.order)
        writer.saveAsTable(table_name, "parquet", path=path, **self.options)
        df.sparkSession.sql(f"DROP TABLE {table_name}")

    def read(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read directories that were written with this layout.

        Bucketing can only be declared in the catalog, so the directories are registered as partitions of an external
        table shared by all versions of the stored table. A partition filter selects those of a single version.
        """
        if not self.buckets:
            return spark.read.schema(schema).parquet(*paths)
        parent_path = paths[0].rpartition("/")[0]
        partition_paths = {path.rpartition("/")[2]: path for path in paths}
        table_ddl = (
            f"({schema.toDDL()}, {_FOLDER} STRING) USING parquet PARTITIONED BY ({_FOLDER}) "
            f"CLUSTERED BY ({quoted(self.bucket_by)}) INTO {self.buckets} BUCKETS LOCATION {sql_text(parent_path)}"
        )
        table_name = f"trialmill_{hashlib.sha256(table_ddl.encode()).hexdigest()[:32]}"
        partition_specs = [
            f"PARTITION ({_FOLDER} = {sql_text(value)}) LOCATION {sql_text(partition_paths[value])}"
            for value in partition_paths
        ]
        with _CATALOG_LOCK:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
            spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return (
            spark.table(table_name)
            .filter(isin_strings(_FOLDER, partition_paths))
            .drop(_FOLDER)
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _BUCKET, F.pmod(F.hash(self.bucket_by), F.lit(self.buckets))
        )


def bloom_filter_options(column: str, expected_ndv: int) -> dict[str, str]:
    """Return Bloom filter options for row group skipping on an unsorted column. ``expected_ndv`` is per row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.expected.ndv#{column}": str(expected_ndv),
        f"parquet.bloom.filter.fpp#{column}": "0.001",
    }
