"""Register published tables in the Spark catalog so that SQL can query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.functions import quoted, sql_text
from trialmill.sources.store import publish


def publish_named_table(df: DataFrame, table_name: str, target: str) -> DataFrame:
    """Publish ``df`` to the store at ``target`` and register it in the catalog as the external table ``table_name``.

    A refresh only updates the table location, so the table is never missing or partially written, and running
    queries can still read their files. ``table_name`` may be qualified with a database.
    """
    spark = df.sparkSession
    unqualified_name = table_name.rpartition(".")[2]
    table_exists = spark.catalog.tableExists(table_name)
    if table_exists and spark.table(table_name).dtypes != df.dtypes:
        raise ValueError(f"the table {table_name} exists with other columns")
    snapshot = publish(target, {unqualified_name: df})
    (location,) = snapshot.folders(unqualified_name)
    if table_exists:
        spark.sql(
            f"ALTER TABLE {'.'.join(map(quoted, table_name.split('.')))} SET LOCATION {sql_text(location)}"
        )
        spark.catalog.refreshTable(table_name)
    else:
        spark.catalog.createTable(
            table_name, location, "parquet", snapshot.schema(unqualified_name)
        )
    return spark.table(table_name)
