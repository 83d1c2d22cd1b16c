"""File stream sources and exactly-once micro-batch commits."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialmill.model import SCHEMAS
from trialmill.session import small_table
from trialmill.sources.csv_io import (
    CsvBatch,
    read_grouped_by_header,
    split_valid_invalid,
)
from trialmill.sources.files import Folder
from trialmill.sources.store import Transaction, Snapshot, open_store

log = logging.getLogger(__name__)

REFUSED_FILES = "refused_files"
REFUSED_RECORDS = "refused_records"

ApplyBatch = Callable[[Transaction, DataFrame], None]

_PROGRESS_KEY = "progress"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_CSV_FILES_PER_BATCH = 10_000


class StreamSource(NamedTuple):
    """A streaming DataFrame and the function that reads the rows of each micro-batch."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], CsvBatch]


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    files_per_batch: int | None = None,
    as_csv: bool = False,
) -> StreamSource:
    """Stream the Parquet or CSV files arriving in ``source_dir`` as rows of ``table``.

    For CSV, only file paths are streamed. ``read_export`` reads the files, so keys match those of a batch load.
    Each file is parsed using its own header, and unusable files are listed in ``refused_files``. Records that
    do not match the schema of a typed table go to ``refused_records``.
    """
    if as_csv:
        reader = spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch or _CSV_FILES_PER_BATCH
        )
        return StreamSource(
            reader.load(source_dir, "binaryFile", _FILE_LISTING_SCHEMA).select("path"),
            partial(_read_csv_files, table),
        )
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return StreamSource(reader.parquet(source_dir), lambda batch: CsvBatch([batch], []))


def start(
    source: StreamSource,
    target: str,
    apply_batch: ApplyBatch,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to the store at ``target``.

    The query runs every ``trigger_interval`` if set, and otherwise stops once all available data is processed.
    A batch's tables are committed atomically with its batch id, so retries are idempotent: a batch that Spark
    replays after a failure either committed nothing or is skipped.
    """
    spark = source.stream.sparkSession
    root = Folder(source.stream.sparkSession, target)
    if "batch_id" in open_store(spark, target).notes and not root.names(_PROGRESS_KEY):
        raise ValueError(
            f"{root.child(_PROGRESS_KEY)} is gone, so new batches cannot be told from applied ones"
        )

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        snapshot = open_store(batch.sparkSession, target)
        if batch_id > snapshot.notes.get("batch_id", -1):
            draft, (valid_dfs, rejected_files, invalid_dfs) = (
                snapshot.edit(),
                source.rows_of(batch),
            )
            for valid_df in valid_dfs:
                apply_batch(draft, valid_df)
            if rejected_files:
                log.warning(
                    "%d files of batch %d are refused; see %s",
                    len(rejected_files),
                    batch_id,
                    REFUSED_FILES,
                )
                draft.append(
                    REFUSED_FILES,
                    small_table(
                        draft.spark, rejected_files, "file string, reason string"
                    ),
                )
            for invalid_df in invalid_dfs:
                if invalid_count := invalid_df.count():
                    log.warning(
                        "%d records of batch %d are refused; see %s",
                        invalid_count,
                        batch_id,
                        REFUSED_RECORDS,
                    )
                    draft.append(REFUSED_RECORDS, invalid_df)
            draft.commit(batch_id=batch_id)

    writer = source.stream.writeStream.foreachBatch(apply_once).option(
        "checkpointLocation", root.child(_PROGRESS_KEY)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def process_available_batches(
    source: StreamSource, target: str, apply_batch: ApplyBatch
) -> Snapshot:
    """Process all data that has arrived since the last run and return the resulting snapshot."""
    query = start(source, target, apply_batch)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return open_store(source.stream.sparkSession, target)


def _read_csv_files(table: str, listing: DataFrame) -> CsvBatch:
    """Read the listed CSV files. Exports keep their own columns, as in a full load; other feeds must match their schema."""
    # Deduplicate paths: the file source can list a file twice in one batch, e.g. when a sibling's name contains brackets.
    paths = sorted({row.path for row in listing.collect()})
    if table == "trials_raw":
        return read_grouped_by_header(listing.sparkSession, paths)
    csv_batch = read_grouped_by_header(
        listing.sparkSession, paths, SCHEMAS[table].names
    )
    splits = [
        split_valid_invalid(export, SCHEMAS[table]) for export in csv_batch.exports
    ]
    return CsvBatch(
        [valid_df for valid_df, _ in splits],
        csv_batch.refused,
        [invalid_df for _, invalid_df in splits],
    )
