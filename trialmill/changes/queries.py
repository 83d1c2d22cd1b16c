"""Named maintenance jobs over a data directory. Jobs that modify tables work on a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.changes import history, removal
from trialmill.changes.merge import merge_changes
from trialmill.changes.reorganize import KEY_COLUMNS, STATISTICS, reorganize
from trialmill.model import Warehouse, resolve_condition_names
from trialmill.sources.tables import (
    copy_tables,
    read_table,
    read_warehouse,
    store_result,
)


def merge_study_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the inserts, updates and deletes into the studies table, and return it."""
    target = copy_tables(spark, data_dir, ["studies"], target)
    merged = merge_changes(
        read_table(spark, data_dir, "study_changes"), target, links=False
    )
    return merged.table("studies").drop("created_at")


def merge_condition_links(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the changed condition lists into conditions and links, and return the links with an ``is_new`` flag."""
    target = copy_tables(spark, data_dir, ["conditions", "study_conditions"], target)
    merged = merge_changes(
        read_table(spark, data_dir, "study_changes"), target, studies=False
    )
    before = (
        read_warehouse(spark, data_dir)
        .named_links()
        .withColumn("current", F.lit(False))
    )
    after = resolve_condition_names(
        merged.table("study_conditions"), merged.table("conditions")
    ).withColumn("current", F.lit(True))
    grouped_links = before.union(after).groupBy("study_key", "condition_name")
    return (
        grouped_links.agg(
            F.every("current").alias("is_new"), F.some("current").alias("kept")
        )
        .filter("kept")
        .drop("kept")
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete the requested studies and conditions with their links, and return the keys of all deleted rows."""
    before = read_warehouse(spark, data_dir)
    target = copy_tables(spark, data_dir, before.tables(), target)
    after = removal.cascade_delete(
        read_table(spark, data_dir, "removal_requests"), target
    )
    return removal.removed_rows(before, Warehouse.read(after.table))


def reorganize_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bucket and sort the warehouse for shuffle-free joins and selective searches, and return its statistics."""
    return reorganize(spark, copy_tables(spark, data_dir, KEY_COLUMNS, target)).table(
        STATISTICS
    )


def study_status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each study's status history, with a validity period for each status."""
    return store_result(
        history.status_history(read_table(spark, data_dir, "study_changes")),
        "status_history",
        target,
    )


def study_audit_trail(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store who created and last modified each study, and when, for regulatory compliance."""
    audit_trail = history.audit_trail(
        read_table(spark, data_dir, "studies"),
        read_table(spark, data_dir, "study_changes"),
    )
    return store_result(audit_trail, "audit_trail", target)
