"""A versioned table store with atomic multi-table commits.

Spark writes each table to a new directory under ``data/``. A numbered manifest under ``versions/`` then lists
the directories that make up every table. Readers use the latest manifest, so they never see partial writes, and
a failed job needs no rollback. Files are never overwritten or deleted. Updates are copy-on-write: a job marks
the affected files as retired (logically deleted) and appends their replacements.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from trialmill.functions.dates import utc_now
from trialmill.operators.columns import conform_to_schema
from trialmill.operators.pushdown import isin_strings
from trialmill.session import run_concurrently
from trialmill.sources.csv_io import read_csv, write_csv
from trialmill.sources.file_layout import FileLayout
from trialmill.sources.files import Folder

log = logging.getLogger(__name__)

# Column added by ``Snapshot.stored``: each row's ``<directory>/<file>`` path, which stays valid if the store is moved.
FILE_COLUMN = "stored_file"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Snapshot:
    """The tables of a store at a given version. Version 0 is an empty store with no commits."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        version: int,
        manifest: Mapping[str, Any],
    ) -> None:
        self.spark = spark
        self.version = version
        self.notes: dict[str, Any] = dict(manifest.get("notes", {}))
        self._root = root
        self._tables: dict[str, dict[str, Any]] = dict(manifest.get("tables", {}))

    @property
    def names(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._tables)

    def schema(self, name: str) -> StructType:
        """Return a table's schema, including hidden columns."""
        return StructType.fromJson(self._entry(name)["schema"])

    def layout(self, name: str) -> FileLayout:
        """Return a table's file layout."""
        return FileLayout(**self._entry(name).get("layout", {}))

    def retired_files(self, name: str) -> list[str]:
        """Return the logically deleted files in a table's directories, as ``FILE_COLUMN`` values."""
        return self._entry(name).get("retired", [])

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, oldest first."""
        return self._entry(name).get("borrowed", []) + list(
            map(self._root.child, self._entry(name)["folders"])
        )

    def table(
        self, name: str, partition_values: Collection[Any] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the partitions matching ``partition_values``."""
        folders = self.folders(name)
        return self.read(
            name,
            (
                folders
                if partition_values is None
                else _filter_partition_folders(folders, partition_values)
            ),
        )

    def read(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read the given directories of a table."""
        entry = self._entry(name)
        if not folders or entry.get("layout") or entry.get("retired"):
            return self.stored(name, folders).drop(
                FILE_COLUMN, *self.layout(name).hidden
            )
        if entry["format"] == "csv":
            return read_csv(self.spark, list(folders), self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(*folders)

    def stored(self, name: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a Parquet table, or only the given ``folders``, including hidden columns and ``FILE_COLUMN``."""
        folders = self.folders(name) if folders is None else folders
        retired_files = self.retired_files(name)
        if not folders:
            return conform_to_schema(
                self.spark.range(0).select(),
                self.schema(name).add(FILE_COLUMN, "string"),
            )
        df = self.layout(name).read(self.spark, folders, self.schema(name))
        df = df.withColumn(
            FILE_COLUMN,
            F.substring_index(df.metadataColumn("_metadata")["file_path"], "/", -2),
        )
        # File name filters are applied during scan planning, so retired files are never opened.
        return (
            df.filter(~isin_strings(FILE_COLUMN, retired_files))
            if retired_files
            else df
        )

    def edit(self) -> Transaction:
        """Start a transaction for the next version. Tables that it does not write are left unchanged."""
        return Transaction(
            self.spark,
            self._root,
            self.version + 1,
            {"tables": self._tables, "notes": self.notes},
        )

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self._tables:
            raise LookupError(
                f"no table {name!r} has been published in {self._root.path}"
            )
        return self._tables[name]


class Transaction(Snapshot):
    """The uncommitted next version of a store. It reads its own writes, which others cannot see until ``commit``."""

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        as_csv: bool = False,
        layout: FileLayout | None = None,
    ) -> DataFrame:
        """Overwrite a table and return it, read back from storage. Later appends use the same ``layout``."""
        folder = _new_data_folder(name)
        if as_csv:
            write_csv(df, self._root.child(folder))
        else:
            (layout or FileLayout()).write(df, self._root.child(folder))
        self._record(name, df.schema, [folder], "csv" if as_csv else "parquet")
        if layout:
            self._update(name, layout=asdict(layout))
        return self.table(name)

    def write_all(
        self, tables: Mapping[str, DataFrame], *, as_csv: bool = False
    ) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *[partial(self.write, *table, as_csv=as_csv) for table in tables.items()],
        )

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing one."""
        self._record(name, schema, [])

    def borrow(self, name: str, schema: StructType, folders: Sequence[str]) -> None:
        """Replace a table with references to external Parquet files, without copying them."""
        self._record(name, schema, [])
        self._tables[name]["borrowed"] = list(folders)

    def borrow_table(self, name: str, source: Snapshot) -> None:
        """Shallow-clone a table from another store, referencing its files in place."""
        self._tables[name] = source._entry(name) | {
            "borrowed": source.folders(name),
            "folders": [],
        }

    def add_column(self, name: str, column: str, data_type: DataType) -> None:
        """Add a column to a table's schema if missing. No files are rewritten; it reads as null where absent."""
        if column not in self.schema(name).names:
            self._update(
                name, schema=self.schema(name).add(column, data_type).jsonValue()
            )

    def retire(self, name: str, files: Collection[str]) -> None:
        """Logically delete ``files`` (``FILE_COLUMN`` values). Directories with no active files are dropped from the table."""
        retired_files = sorted({*self.retired_files(name), *files})
        retired_counts = Counter(map(_get_data_folder, retired_files))
        folders = self._tables[name]["folders"]
        affected_folders = set(map(_get_data_folder, files)) & set(folders)
        fully_retired_folders = {
            folder
            for folder in affected_folders
            if retired_counts[folder] == self._root.count_files(folder)
        }
        self._update(
            name,
            folders=[
                folder for folder in folders if folder not in fully_retired_folders
            ],
            retired=[
                file
                for file in retired_files
                if _get_data_folder(file) not in fully_retired_folders
            ],
        )

    def drop(self, *names: str) -> None:
        """Drop tables from this version. They remain available in earlier versions."""
        for name in names:
            self._tables.pop(name, None)

    def append(
        self, name: str, df: DataFrame, *, replacing: Collection[str] = ()
    ) -> DataFrame:
        """Append rows by column name, creating the table if needed, and return them, read back from storage.

        Directories in ``replacing`` are removed from the table: pass those whose data is included in ``df``.
        """
        if name not in self._tables:
            self.create(name, df.schema)
        schema = self.schema(name)
        if unknown_columns := sorted(set(df.columns) - set(schema.names)):
            raise ValueError(f"table {name!r} has no columns {unknown_columns}")
        folder = _new_data_folder(name)
        layout = self.layout(name)
        layout.write(
            layout.gathered(conform_to_schema(df, schema)), self._root.child(folder)
        )
        retained_folders = [
            existing
            for existing in self._tables[name]["folders"]
            if self._root.child(existing) not in replacing
        ]
        self._update(name, folders=[*retained_folders, folder])
        return self.read(name, [self._root.child(folder)])

    def append_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        *,
        replacing: Collection[Any] = (),
    ) -> None:
        """Append one directory per value of the integer or date ``partition_column``, which is not itself stored.

        Existing directories for the partition values in ``replacing`` are removed from the table.
        """
        existing_folders = self._tables[name]["folders"] if name in self._tables else []
        replaced_folders = set(_filter_partition_folders(existing_folders, replacing))
        retained_folders = [
            folder for folder in existing_folders if folder not in replaced_folders
        ]
        self._record(
            name,
            df.drop(partition_column).schema,
            retained_folders + self._write_partitioned(name, df, partition_column),
        )

    def write_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in a single pass over ``df``, to avoid recomputing an expensive input.

        ``target_table`` gives each row's table name, and ``columns_by_table`` lists each table's columns.
        """
        folders = self._write_partitioned(
            "split", df.withColumn("table", target_table), "table"
        )
        for name, columns in columns_by_table.items():
            self._record(
                name,
                df.select(*columns).schema,
                _filter_partition_folders(folders, [name]),
            )

    def commit(self, **notes: Any) -> Snapshot:
        """Publish this version. Raises ``FileExistsError`` if another job has committed since the transaction began."""
        manifest = {
            "published_at": utc_now().isoformat(),
            "notes": self.notes | notes,
            "tables": self._tables,
        }
        self._root.create_text(
            _manifest_name(self.version), json.dumps(manifest, sort_keys=True)
        )
        return Snapshot(self.spark, self._root, self.version, manifest)

    def _write_partitioned(
        self, label: str, df: DataFrame, partition_column: str
    ) -> list[str]:
        folder = _new_data_folder(label)
        df.write.partitionBy(partition_column).parquet(self._root.child(folder))
        return [
            f"{folder}/{subfolder}"
            for subfolder in self._root.names(folder)
            if subfolder.startswith(f"{partition_column}=")
        ]

    def _update(self, name: str, **changes: Any) -> None:
        self._tables[name] = self._tables[name] | changes

    def _record(
        self,
        name: str,
        schema: StructType,
        folders: list[str],
        file_format: str = "parquet",
    ) -> None:
        self._tables[name] = {
            "format": file_format,
            "schema": schema.toNullable().jsonValue(),
            "folders": folders,
        }


def open_store(spark: SparkSession, path: str, version: int | None = None) -> Snapshot:
    """Return the latest snapshot of the store at ``path``, or the given ``version``."""
    root = Folder(spark, path)
    version = max(_list_versions(root), default=0) if version is None else version
    return Snapshot(
        spark,
        root,
        version,
        json.loads(root.read_text(_manifest_name(version))) if version else {},
    )


def publish(
    target_path: str,
    tables: Mapping[str, DataFrame],
    *,
    as_csv: bool = False,
    **notes: Any,
) -> Snapshot:
    """Atomically overwrite ``tables`` in the store at ``target_path``."""
    transaction = open_store(
        next(iter(tables.values())).sparkSession, target_path
    ).edit()
    transaction.write_all(tables, as_csv=as_csv)
    snapshot = transaction.commit(**notes)
    for name in tables if as_csv else ():
        log.info(
            "the current export of %s is %s; earlier folders are obsolete",
            name,
            *snapshot.folders(name),
        )
    return snapshot


def find_unreferenced_folders(
    spark: SparkSession, path: str, keep_versions: int = 2
) -> list[str]:
    """List data directories not referenced by the latest ``keep_versions`` versions, for a retention job to expire.

    Uncommitted directories of running jobs are included, so only expire those older than the longest job duration.
    """
    root = Folder(spark, path)
    referenced_folders = set()
    for version in sorted(_list_versions(root), reverse=True)[:keep_versions]:
        for entry in json.loads(root.read_text(_manifest_name(version)))[
            "tables"
        ].values():
            referenced_folders.update(
                folder.split("/")[1] for folder in entry["folders"]
            )
    return [
        root.child(f"data/{name}")
        for name in root.names("data")
        if name not in referenced_folders
    ]


def _list_versions(root: Folder) -> list[int]:
    """Find version numbers by listing the manifests, since a retention job may have left gaps."""
    return [
        int(name.partition(".")[0])
        for name in root.names("versions")
        if name[0].isdigit()
    ]


def _manifest_name(version: int) -> str:
    return f"versions/{version:010d}.json"


def _new_data_folder(label: str) -> str:
    return f"data/{label}-{uuid.uuid4().hex}"


def _get_data_folder(file: str) -> str:
    return f"data/{file.partition('/')[0]}"


def _filter_partition_folders(
    folders: Sequence[str], partition_values: Collection[Any]
) -> list[str]:
    formatted_values = {
        _NULL_PARTITION if value is None else str(value) for value in partition_values
    }
    return [
        folder for folder in folders if folder.rpartition("=")[2] in formatted_values
    ]
