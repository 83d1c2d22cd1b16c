"""Named load and audit jobs over a data directory. Jobs that modify tables operate on a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.analytics.views import with_condition_counts, with_condition_lists
from trialmill.functions.dates import utc_now
from trialmill.functions.studies import count_studies
from trialmill.functions.text import missing_to_null
from trialmill.loading import audits, incremental
from trialmill.loading.dimension import write_conditions
from trialmill.loading.export import (
    LEGACY_RULES,
    get_accepted_studies,
    explode_conditions,
)
from trialmill.loading.splitting import split_by_dictionary
from trialmill.loading.warehouse import load_export
from trialmill.model import Warehouse
from trialmill.sources.scratch import materialize, new_scratch_path
from trialmill.sources.store import Snapshot, open_store
from trialmill.sources.tables import copy_tables, read_table


def load_warehouse_as_coded(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export with the legacy rules, so keys and values can be reconciled with the legacy tables."""
    snapshot = load_export(
        read_table(spark, data_dir, "trials_raw"),
        target or new_scratch_path(spark, "warehouse"),
        LEGACY_RULES,
    )
    studies = snapshot.table("studies").select(
        "study_key", "brief_title", "org_name", "overall_status", "phase", "start_date"
    )
    studies_with_counts = with_condition_counts(
        studies, snapshot.table("study_conditions")
    )
    return studies_with_counts.withColumnRenamed(
        "num_conditions", "number_of_conditions"
    )


def build_condition_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the condition dimension and link table from the export, and count studies per condition."""
    exploded_conditions = explode_conditions(
        get_accepted_studies(read_table(spark, data_dir, "trials_raw"), ["conditions"])
    )
    txn = open_store(spark, target or new_scratch_path(spark, "dimension")).edit()
    write_conditions(txn, materialize(exploded_conditions, "listed"), utc_now())
    snapshot = txn.commit()
    study_counts = (
        snapshot.table("study_conditions")
        .groupBy(F.col("condition_id").alias("id"))
        .agg(count_studies())
    )
    return (
        snapshot.table("conditions")
        .join(study_counts, "id")
        .select("condition_name", "id", "number_of_studies")
    )


def split_conditions_by_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export's condition lists, keeping dictionary terms intact even if they contain commas."""
    condition_lists = read_table(spark, data_dir, "trials_raw").withColumn(
        "conditions", missing_to_null("conditions")
    )
    return split_by_dictionary(
        condition_lists, "src_row", read_table(spark, data_dir, "condition_terms")
    )


def append_new_studies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the export's new studies to the studies table, and return all studies tagged as existing or appended."""
    target = copy_tables(spark, data_dir, ["studies"], target)
    snapshot = incremental.append_studies(
        read_table(spark, data_dir, "trials_raw"), target
    )
    return _with_origin(snapshot, "studies").select(
        "study_key",
        "brief_title",
        "org_name",
        "overall_status",
        "phase",
        "start_date",
        "enrollment",
        "origin",
    )


def extend_condition_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the export's new condition names, and return each name's ID before and after the load."""
    target = copy_tables(spark, data_dir, ["conditions"], target)
    snapshot = incremental.append_condition_names(
        read_table(spark, data_dir, "trials_raw"), target
    )
    existing_id = F.when(F.col("origin") == "existing", F.col("id"))
    grouped_by_name = _with_origin(snapshot, "conditions").groupBy("condition_name")
    return grouped_by_name.agg(
        F.min(existing_id).alias("existing_id"), F.min("id").alias("id")
    )


def append_studies_with_conditions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Atomically append the export's new studies with their conditions and links, and return the appended studies."""
    target = copy_tables(
        spark, data_dir, ["studies", "conditions", "study_conditions"], target
    )
    snapshot = incremental.append_export(
        read_table(spark, data_dir, "trials_raw"), target
    )
    appended = _with_origin(snapshot, "studies").filter(F.col("origin") == "appended")
    studies_with_conditions = with_condition_lists(
        Warehouse(
            appended, snapshot.table("conditions"), snapshot.table("study_conditions")
        )
    )
    return studies_with_conditions.select(
        "study_key", "brief_title", "org_name", "conditions_list"
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the studies that a full load of the export would add, remove or change."""
    return incremental.compute_refresh_diff(
        read_table(spark, data_dir, "trials_raw"),
        read_table(spark, data_dir, "studies"),
    )


def study_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export values that violate a not-null, status or length constraint."""
    return audits.find_constraint_violations(read_table(spark, data_dir, "trials_raw"))


def unexpected_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unexpected statuses in the export and log them as warnings."""
    statuses = materialize(
        audits.find_unexpected_statuses(read_table(spark, data_dir, "trials_raw")),
        "statuses",
    )
    audits.log_unexpected_statuses(statuses)
    return statuses.orderBy(F.desc("number_of_rows"), "overall_status")


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the read, deduplication and acceptance stages of a load."""
    return audits.reconcile_row_counts(read_table(spark, data_dir, "trials_raw"))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish source nulls from nulls coerced from missing-value tokens and unparseable dates."""
    return audits.audit_null_coercions(read_table(spark, data_dir, "trials_raw"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column's completeness, cardinality, length, type and most frequent value."""
    return audits.profile_columns(read_table(spark, data_dir, "trials_raw"))


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost when deduplication keeps only the first row per study key."""
    return audits.dropped_duplicates(read_table(spark, data_dir, "trials_raw"))


def study_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions between distinct studies, for both the standard and legacy keys."""
    return audits.find_key_collisions(read_table(spark, data_dir, "trials_raw"))


def condition_split_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dictionary terms that list splitting breaks apart and the short tokens it drops."""
    terms = read_table(spark, data_dir, "condition_terms")
    return audits.audit_condition_splits(
        read_table(spark, data_dir, "trials_raw"), terms
    )


def _with_origin(snapshot: Snapshot, table_name: str) -> DataFrame:
    """Read a table after an append, adding ``origin``: 'appended' for rows in its latest directory, else 'existing'."""
    *existing_dirs, appended_dir = snapshot.folders(table_name)
    existing = snapshot.read(table_name, existing_dirs).withColumn(
        "origin", F.lit("existing")
    )
    return existing.union(
        snapshot.read(table_name, [appended_dir]).withColumn(
            "origin", F.lit("appended")
        )
    )
