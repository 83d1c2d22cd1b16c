"""Named ingest jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.ingest import api, archive, consolidation, csv_files, inbox, xml_files
from trialmill.sources.csv_io import ABSENT_FIELDS_COLUMN
from trialmill.sources.scratch import new_scratch_path
from trialmill.sources.tables import read_table


def load_csv_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage records from CSV files with schema drift, quarantining malformed files and records."""
    staged = csv_files.load_deliveries(
        read_table(spark, data_dir, "csv_files"),
        target or new_scratch_path(spark, "csv"),
    )
    return staged.table(csv_files.STAGING_TABLE).drop("src_row", ABSENT_FIELDS_COLUMN)


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered file's header with the expected one to detect missing or unknown columns."""
    return csv_files.audit_headers(read_table(spark, data_dir, "csv_files"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all of its values across the delivered files."""
    return csv_files.infer_types(read_table(spark, data_dir, "csv_files"))


def load_typed_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the delivered files into one table with inferred types and return its non-null cells."""
    snapshot = csv_files.load_typed(
        read_table(spark, data_dir, "csv_files"),
        target or new_scratch_path(spark, "typed"),
    )
    return csv_files.unpivot_typed_records(snapshot.table(csv_files.TYPED_TABLE))


def load_inbox_with_receipts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the delivered files into a warehouse and return each file's load receipt."""
    snapshot = inbox.load_files(
        read_table(spark, data_dir, "csv_files"),
        target or new_scratch_path(spark, "warehouse"),
    )
    return snapshot.table(inbox.RECEIPTS_TABLE)


def ingest_xml_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage trials from the XML downloads using the export schema."""
    staged = xml_files.load_downloads(
        read_table(spark, data_dir, "xml_files"),
        target or new_scratch_path(spark, "xml"),
    )
    return staged.table(xml_files.STAGING_TABLE).drop("src_row")


def ingest_api_responses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the nested studies from the saved API responses as flat, typed rows."""
    staged = api.load_responses(
        read_table(spark, data_dir, "api_responses"),
        target or new_scratch_path(spark, "api"),
    )
    return staged.table(api.STAGING_TABLE).drop(
        "fetched_at", "written_start_date", "interventions", "countries"
    )


def archive_api_entries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the raw API studies and profile every JSON path and type, including undeclared ones."""
    responses = read_table(spark, data_dir, "api_responses")
    return archive.archive_responses(
        responses, target or new_scratch_path(spark, "archive")
    ).table(archive.PATHS)


def consolidate_sources(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the API, XML and database sources into one record per registry id and flag status conflicts."""
    sources = [
        read_table(spark, data_dir, name)
        for name in ("api_responses", "xml_files", "registry_trials")
    ]
    merged = consolidation.consolidate(
        *sources, target or new_scratch_path(spark, "consolidated")
    )
    return merged.table(consolidation.CONSOLIDATED_TABLE)
