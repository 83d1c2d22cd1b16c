"""Named export queries over a data directory. Each returns what a downstream consumer would read back."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.delivery import anonymity, by_year, masking
from trialmill.functions.studies import count_status, count_studies
from trialmill.sources.scratch import materialize, new_scratch_path
from trialmill.sources.store import publish
from trialmill.sources.tables import read_table, read_warehouse, store_result


def write_studies_by_year(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    years: Collection[int | None] | None = None,
) -> DataFrame:
    """Write the studies as Parquet partitioned by start year, and summarize them by year and status.

    If ``years`` is given, only those partitions are overwritten and read back.
    """
    studies = read_table(spark, data_dir, "studies")
    target = target or new_scratch_path(spark, "by-year")
    if years is None:
        by_year.write_by_year(studies, target)
    else:
        by_year.rewrite_years(studies, target, years)
    return (
        by_year.read_years(spark, target, years)
        .groupBy("start_year", "overall_status")
        .agg(
            count_studies(),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
            F.min("study_key").alias("lowest_key"),
        )
    )


def export_studies_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the studies as CSV that round-trips losslessly, including nulls and empty strings."""
    studies = read_table(spark, data_dir, "studies").drop("created_at")
    return publish(
        target or new_scratch_path(spark, "studies-csv"),
        {"studies": studies},
        as_csv=True,
    ).table("studies")


def mask_registry_contacts(
    spark: SparkSession,
    data_dir: str,
    secret: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write a shareable copy of the registry table, with pseudonyms in place of contact data."""
    records = read_table(spark, data_dir, "registry_trials")
    masked = masking.pseudonymize(
        records, masking.CONTACT_PSEUDONYMS, secret or masking.get_masking_secret(spark)
    )
    published = store_result(masked, "masked_registry", target).select(
        "record_id",
        "registry_id",
        "org_name",
        "overall_status",
        *masking.CONTACT_PSEUDONYMS.values(),
    )
    return masking.with_contact_counts(published)


def anonymize_registry(
    spark: SparkSession,
    data_dir: str,
    min_class_size: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Write a k-anonymous copy of the registry, and return each record's equivalence class and information loss."""
    records = read_table(spark, data_dir, "registry_trials")
    return anonymity.anonymize(
        records, min_class_size, target or new_scratch_path(spark, "anonymous")
    ).records


def anonymize_registry_diverse(
    spark: SparkSession,
    data_dir: str,
    min_class_size: int = 5,
    min_statuses: int = 2,
    target: str | None = None,
) -> DataFrame:
    """Write a k-anonymous, l-diverse copy of the registry, so class membership does not disclose a status."""
    records = read_table(spark, data_dir, "registry_trials")
    target = target or new_scratch_path(spark, "anonymous")
    return anonymity.anonymize(
        records,
        min_class_size,
        target,
        diversity=anonymity.DiversityConstraint(min_statuses),
    ).records
