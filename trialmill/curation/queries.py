"""Named curation jobs that run against a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trialmill.curation import (
    areas,
    backfill,
    duplicates,
    linking,
    organizations,
    repair,
    start_dates,
    terms,
)
from trialmill.curation.master_records import MASTER_RECORDS, merge_linked
from trialmill.loading.export import extract_condition_mentions
from trialmill.model import REPORT_DATE
from trialmill.sources.scratch import materialize, new_scratch_path
from trialmill.sources.store import open_store
from trialmill.sources.tables import read_table, read_warehouse, store_result


def pick_survivors(
    spark: SparkSession,
    data_dir: str,
    rule: str = "most_complete",
    target: str | None = None,
) -> DataFrame:
    """Write the studies deduplicated by ``rule``, and return the study that each survivorship rule would keep."""
    studies = read_table(spark, data_dir, "studies")
    store_result(duplicates.deduplicate(studies, rule), "studies", target)
    return duplicates.summarize_survivors(studies)


def number_study_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write duplicate registrations as numbered versions of one study."""
    return store_result(
        duplicates.number_versions(read_table(spark, data_dir, "studies")),
        "study_versions",
        target,
    )


def duplicate_study_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate registrations, including those linked only transitively by brief and full titles."""
    return duplicates.duplicate_clusters(read_table(spark, data_dir, "studies"))


def similar_study_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of studies with near-duplicate titles within each organisation."""
    return duplicates.similar_titles(read_table(spark, data_dir, "studies"))


def backfill_from_registry(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the studies with the id, completion date and missing values backfilled from a unique registry match."""
    studies = read_table(spark, data_dir, "studies")
    records = read_table(spark, data_dir, "registry_trials")
    snapshot = backfill.backfill(
        studies, records, target or new_scratch_path(spark, "backfill")
    )
    with_counts = (
        snapshot.table("studies")
        .join(snapshot.table(backfill.MATCHES), "study_key", "left")
        .fillna(0, "candidates")
    )
    return with_counts.select(
        "study_key",
        "candidates",
        "registry_id",
        "start_date",
        "completion_date",
        "enrollment",
    )


def link_source_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Link API, XML and database records by content, and write the record-to-study mapping."""
    sources = [
        read_table(spark, data_dir, name)
        for name in ("api_responses", "xml_files", "registry_trials")
    ]
    snapshot = linking.link_records(
        linking.source_records(*sources), target or new_scratch_path(spark, "linked")
    )
    return snapshot.table(linking.MEMBERSHIP)


def merge_linked_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one master record per linked study, selected by a vote of the sources, and list conflicting fields."""
    target = target or new_scratch_path(spark, "linked")
    link_source_records(spark, data_dir, target)
    return merge_linked(open_store(spark, target)).table(MASTER_RECORDS)


def recover_start_dates(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Write the studies with start dates recovered from the export, and report where each missing date was lost."""
    studies = read_table(spark, data_dir, "studies")
    export = read_table(spark, data_dir, "trials_raw")
    snapshot = start_dates.recover_start_dates(
        studies, export, target or new_scratch_path(spark, "dates"), date_forms
    )
    return snapshot.table(start_dates.MISSING_START_DATES)


def resolve_term_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the dictionary's replacement chains, and report cycles and dangling references."""
    return terms.resolve_chains(read_table(spark, data_dir, "condition_terms"))


def standardize_conditions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write conditions and links merged under the dictionary's terms, and return the outcome for each name."""
    warehouse = read_warehouse(spark, data_dir)
    dictionary = read_table(spark, data_dir, "condition_terms")
    target = target or new_scratch_path(spark, "standardized")
    standardized = terms.standardize_conditions(
        warehouse.conditions, warehouse.links, dictionary, target
    )
    return terms.summarize_corrections(standardized, warehouse.links)


def suggest_term_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names missing from the dictionary, each with the closest valid term as a suggested correction."""
    conditions = read_table(spark, data_dir, "conditions")
    return terms.suggest_corrections(
        conditions, read_table(spark, data_dir, "condition_terms")
    )


def draft_term_dictionary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write an initial dictionary derived from the export, merging whitespace and punctuation variants."""
    draft = materialize(
        terms.draft_dictionary(
            extract_condition_mentions(read_table(spark, data_dir, "trials_raw"))
        ),
        "draft",
    )
    store_result(draft.select("term", "replaced_by"), "condition_terms", target)
    return draft


def resolve_organizations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the standard name for every sponsor spelling in the warehouse or the registry."""
    studies = read_table(spark, data_dir, "studies")
    records = read_table(spark, data_dir, "registry_trials")
    return store_result(
        organizations.resolve_organizations(studies, records),
        "organization_names",
        target,
    )


def attribute_sponsor_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the standard sponsor name for each manually entered progress report."""
    studies = read_table(spark, data_dir, "studies")
    reports = read_table(spark, data_dir, "sponsor_reports")
    return store_result(
        organizations.match_reports_to_sponsors(studies, reports),
        "report_sponsors",
        target,
    )


def repair_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Publish the warehouse with invalid rows removed and duplicates merged, and summarize the changes per study."""
    before = read_warehouse(spark, data_dir)
    return repair.summarize_repair(
        before,
        repair.repair(before, target or new_scratch_path(spark, "repaired"), as_of),
    )


def group_conditions_into_areas(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a research area for every condition name, based on text similarity and co-occurrence in studies."""
    return store_result(
        areas.research_areas(read_warehouse(spark, data_dir)), "condition_areas", target
    )
