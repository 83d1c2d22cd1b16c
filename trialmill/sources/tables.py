"""Access the ``model.SCHEMAS`` tables in a data directory, each either a store table or a plain ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trialmill.model import SCHEMAS, Warehouse
from trialmill.sources.scratch import new_scratch_path
from trialmill.sources.store import Snapshot, open_store, publish


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from the file footers."""
    return _read(open_store(spark, data_dir), data_dir, name)


def read_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the three warehouse tables from a data directory. Published tables come from the same snapshot."""
    return Warehouse.read(partial(_read, open_store(spark, data_dir), data_dir))


def copy_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    target_path: str | None = None,
) -> str:
    """Copy the named tables to the store at ``target_path``, skipping existing ones, and return the store's path.

    Without a target path, create a scratch store that references the source files instead of rewriting them.
    """
    if not target_path:
        source = open_store(spark, data_dir)
        target_path = new_scratch_path(spark, "copy")
        transaction = open_store(spark, target_path).edit()
        for name in table_names:
            if name in source.names:
                transaction.borrow_table(name, source)
            else:
                transaction.borrow(name, SCHEMAS[name], [f"{data_dir}/{name}.parquet"])
        transaction.commit()
        return target_path
    existing_names = open_store(spark, target_path).names
    if missing_tables := {
        name: read_table(spark, data_dir, name)
        for name in table_names
        if name not in existing_names
    }:
        publish(target_path, missing_tables)
    return target_path


def store_result(df: DataFrame, name: str, target_path: str | None = None) -> DataFrame:
    """Publish a table to the store at ``target_path``, or a new scratch store, and return it, read back from storage."""
    return publish(
        target_path or new_scratch_path(df.sparkSession, name), {name: df}
    ).table(name)


def _read(store: Snapshot, data_dir: str, name: str) -> DataFrame:
    if name in store.names:
        return store.table(name).select(*SCHEMAS[name].names)
    return store.spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
