"""Load the warehouse from an inbox of delivered CSV files, with a receipt of load counts for each file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.functions.text import count_items
from trialmill.ingest.csv_files import STAGING_TABLE, audit_headers, parse_deliveries
from trialmill.ingest.staging import QUARANTINE, stage
from trialmill.loading.warehouse import WarehouseRefresh, StagedExport
from trialmill.session import iter_row_chunks
from trialmill.sources.deliveries import read_split_deliveries
from trialmill.sources.scratch import new_scratch_path
from trialmill.sources.store import Snapshot

log = logging.getLogger(__name__)

RECEIPTS_TABLE = "receipts"

_RECEIPT_COUNTS = ("duplicates", "rejected", "loaded", "links", "new_conditions")


def load_inbox(spark: SparkSession, folder: str, target: str) -> Snapshot:
    """Run ``load_files`` on a folder of CSV files of any size, using each file's path as its id."""
    files, records = read_split_deliveries(spark, folder)
    return load_files(files, target, records)


def load_files(
    files: DataFrame, target: str, records: DataFrame | None = None
) -> Snapshot:
    """Fully refresh the warehouse at ``target`` from CSV files with their own headers (see ``parse_deliveries``).

    Records are deduplicated in ``received_at`` and ``file_id`` order, so a resent file adds nothing. Besides the
    full-load tables, the result has ``receipts`` and ``quarantine`` (rejected files and records with too many fields).
    """
    sort_key = F.struct("received_at", "file_id", "record_no")
    parsed = parse_deliveries(files, records, keep=["received_at"]).withColumn(
        "src_row", sort_key
    )
    staged = stage(
        parsed,
        new_scratch_path(files.sparkSession, "inbox"),
        STAGING_TABLE,
        ["file_id", "record_no"],
    )
    export = StagedExport.of(staged.table(STAGING_TABLE))
    receipts = _build_receipts(files, staged.table(STAGING_TABLE), export)
    snapshot = WarehouseRefresh(export, target).publish(
        {QUARANTINE: staged.table(QUARANTINE), RECEIPTS_TABLE: receipts}
    )
    incomplete_files = (
        snapshot.table(RECEIPTS_TABLE)
        .dropna(subset="absent_columns")
        .select("absent_columns", "file_id")
    )
    for rows in iter_row_chunks(incomplete_files.orderBy(*incomplete_files.columns)):
        log.warning(
            "absent columns: %s",
            "; ".join(f"file {file} lacks {columns}" for columns, file in rows),
        )
    return snapshot


def _build_receipts(
    files: DataFrame, records: DataFrame, export: StagedExport
) -> DataFrame:
    """Count each file's duplicate, rejected and loaded records, study-condition links and new condition names."""
    is_accepted = F.col("fate") == "accepted"
    condition_names = export.rules.condition_names()
    load_stats = export.kept.groupBy("src_row.file_id").agg(
        F.count_if(~is_accepted).alias("rejected"),
        F.count_if(is_accepted).alias("loaded"),
        F.sum(count_items(F.when(is_accepted, condition_names))).alias("links"),
        F.min(F.when(is_accepted, F.col("study_key"))).alias("lowest_key"),
    )
    conditions = export.accepted.select(
        "src_row", F.explode(condition_names).alias("name")
    )
    first_occurrences = conditions.groupBy("name").agg(
        F.min("src_row")["file_id"].alias("file_id")
    )
    return (
        audit_headers(files)
        .join(
            records.groupBy("file_id").agg(F.count("*").alias("records")),
            "file_id",
            "left",
        )
        .join(load_stats, "file_id", "left")
        .join(
            first_occurrences.groupBy("file_id").agg(
                F.count("*").alias("new_conditions")
            ),
            "file_id",
            "left",
        )
        .fillna(0)
        .withColumn(
            "duplicates", F.col("records") - F.col("rejected") - F.col("loaded")
        )
        .select("file_id", "absent_columns", *_RECEIPT_COUNTS, "lowest_key")
    )
