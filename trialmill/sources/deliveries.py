"""Read a directory of delivered files into a table with one row per file, as the ingest jobs expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.model import SCHEMAS
from trialmill.sources.csv_records import read_records


def read_deliveries(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read UTF-8 files into the schema of ``table_name``: ``csv_files``, ``xml_files`` or ``api_responses``.

    A file's ID is a hash of its path, and its timestamp is its modification time in UTC. Each file is loaded
    as a single value, so this suits many small files; use ``csv_io.read_export`` for bulk exports.
    """
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        F.xxhash64("path"), _modification_time_utc(), F.col("content").cast("string")
    ).toDF(*SCHEMAS[table_name].names)


def read_split_deliveries(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files of any size into a files DataFrame, with only the header in ``body``, and a records DataFrame.

    A file's ID is its path, and ``record_no`` is a struct that sorts in record order. ``is_cut_off`` flags files
    that end inside a quoted field.
    """
    csv_records = read_records(spark, path, allow_cut_off=True)
    file_id = F.col("position.file").alias("file_id")
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", _modification_time_utc())
    )
    headers_df = csv_records.headers.select(
        file_id, F.col("record").alias("body"), "is_cut_off"
    )
    records_df = csv_records.data.select(
        file_id, F.col("position").dropFields("file").alias("record_no"), "record"
    )
    return (
        files_df.toDF("file_id", "received_at").join(headers_df, "file_id", "left"),
        records_df,
    )


def _modification_time_utc() -> Column:
    return F.convert_timezone(None, F.lit("UTC"), "modificationTime")
