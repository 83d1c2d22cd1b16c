"""Compact the small files produced by change batches without rewriting full-size files.

Every batch adds files to the buckets it affects, so scans open more files over time. Compaction cost scales with the
data in those files. It preserves the layout but does not assign zones to new studies; ``reorganize`` does that.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.operators.pushdown import isin_strings
from trialmill.session import run_concurrently, small_table
from trialmill.sources.scratch import materialize
from trialmill.sources.store import FILE_COLUMN, Transaction, open_store

_REPORT_SCHEMA = (
    "table_name string, rows_moved bigint, files_removed int, files_added int"
)

# Matches the bucket ID that Spark embeds in bucketed file names.
_BUCKET_ID_PATTERN = r"_(\d+)\.[^/]*\z"


def compact(spark: SparkSession, target: str, file_rows: int = 1_000_000) -> DataFrame:
    """Merge the small files of every table at ``target`` that has a layout, and report what was rewritten.

    A file is small if it has fewer than half of the layout's ``maxRecordsPerFile`` rows (``file_rows`` if unset).
    Buckets with only one small file are skipped. All tables are committed in one transaction, and nothing is
    committed if there are no files to merge.
    """
    draft = open_store(spark, target).edit()
    tables_with_layout = [name for name in draft.names if draft.layout(name).order]
    report = run_concurrently(
        spark,
        *[
            partial(_compact_table, draft, name, file_rows)
            for name in tables_with_layout
        ],
    )
    if any(files_removed for _, _, files_removed, _ in report):
        draft.commit()
    return small_table(spark, report, _REPORT_SCHEMA)


def _compact_table(
    draft: Transaction, name: str, file_rows: int
) -> tuple[str, int, int, int]:
    layout = draft.layout(name)
    stored_df = draft.stored(name)
    is_small = 2 * F.col("count") < int(
        layout.options.get("maxRecordsPerFile", file_rows)
    )
    bucket = (
        F.regexp_extract(FILE_COLUMN, _BUCKET_ID_PATTERN, 1)
        if layout.buckets
        else F.lit("")
    )
    small_files = materialize(
        stored_df.groupBy(FILE_COLUMN)
        .count()
        .filter(is_small)
        .withColumn("bucket", bucket),
        "small-files",
    )
    eligible_buckets = small_files.groupBy("bucket").count().filter(F.col("count") > 1)
    file_row_counts = dict(
        small_files.join(eligible_buckets, "bucket", "left_semi")
        .select(FILE_COLUMN, "count")
        .collect()
    )
    if not file_row_counts:
        return name, 0, 0, 0
    rewrite_df = stored_df.filter(isin_strings(FILE_COLUMN, file_row_counts)).drop(
        FILE_COLUMN
    )
    written_df = draft.append(
        name, rewrite_df if layout.buckets else layout.clustered(rewrite_df)
    )
    if (rows_written := written_df.count()) != sum(file_row_counts.values()):
        raise ValueError(
            f"compacting {name} would turn {sum(file_row_counts.values())} rows into {rows_written}"
        )
    draft.retire(name, file_row_counts)
    return name, rows_written, len(file_row_counts), len(written_df.inputFiles())
