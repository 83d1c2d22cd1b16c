"""Fix issues from the data quality report: remove invalid rows, merge duplicates and publish the result."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.analytics.views import condition_counts, with_condition_lists
from trialmill.loading.dimension import add_canonical_ids, remap_links
from trialmill.model import DUPLICATE_KEY, KEY_LENGTH, Warehouse
from trialmill.operators.constraints import broken_rules, enforce_constraints
from trialmill.operators.dedup import find_duplicate_keys
from trialmill.operators.skew import salted_join
from trialmill.quality.checks import run_checks, build_standard_checks
from trialmill.quality.findings import unstorable_links
from trialmill.quality.rules import build_stored_study_rules, find_warehouse_violations
from trialmill.session import run_concurrently
from trialmill.sources.layout import apply_warehouse_layout
from trialmill.sources.scratch import materialize_all
from trialmill.sources.store import Snapshot, open_store

STUDY_MERGES = "merged_studies"
CONDITION_MERGES = "merged_conditions"

# Stores under the target path that hold the data quality reports from before and after the repair.
CHECKS_BEFORE = "checks-before"
CHECKS_AFTER = "checks-after"


def repair(
    warehouse: Warehouse, target: str, as_of: date, key_length: int = KEY_LENGTH
) -> Snapshot:
    """Publish a warehouse that satisfies all constraints. The repair is idempotent.

    Studies that violate a constraint go to ``removed_studies``, and orphaned links go to ``removed_links``.
    Conditions with the same name are merged into the lowest id, and studies with the same non-empty title and
    organisation into the one with the earliest start date. Survivors keep their own values and inherit the links;
    ``merged_studies`` and ``merged_conditions`` map each duplicate to its survivor.
    """
    checked_studies = warehouse.studies.withColumn(
        "reason", broken_rules(build_stored_study_rules(key_length))
    )
    valid_studies = checked_studies.filter(F.isnull("reason")).drop("reason")
    survivor_mapping, conditions = materialize_all(
        moves=_map_duplicates_to_survivors(valid_studies),
        conditions=add_canonical_ids(warehouse.conditions),
    )
    valid_study_links = warehouse.links.join(valid_studies, "study_key", "left_semi")
    links = remap_links(valid_study_links, conditions).join(
        survivor_mapping, "study_key", "left"
    )
    is_canonical = F.col("id") == F.col("kept_id")
    repaired = Warehouse(
        valid_studies.join(survivor_mapping, "study_key", "left_anti"),
        conditions.filter(is_canonical).drop("kept_id"),
        links.select(
            F.coalesce("kept_key", "study_key").alias("study_key"), "condition_id"
        ).distinct(),
    )
    audit_tables = {
        "removed_studies": checked_studies.dropna(subset="reason"),
        "removed_links": unstorable_links(
            Warehouse(valid_studies, warehouse.conditions, warehouse.links)
        ),
        STUDY_MERGES: survivor_mapping,
        CONDITION_MERGES: conditions.filter(~is_canonical).select("id", "kept_id"),
    }
    draft = open_store(valid_studies.sparkSession, target).edit()
    draft.write_all(apply_warehouse_layout(repaired).tables() | audit_tables)
    staged = Warehouse.read(draft.table)
    enforce_constraints({"warehouse": find_warehouse_violations(staged, key_length)})
    run_concurrently(
        draft.spark,
        partial(
            run_checks,
            warehouse,
            build_standard_checks(as_of),
            f"{target}/{CHECKS_BEFORE}",
        ),
        partial(
            run_checks, staged, build_standard_checks(as_of), f"{target}/{CHECKS_AFTER}"
        ),
    )
    return draft.commit()


def summarize_repair(before: Warehouse, repaired: Snapshot) -> DataFrame:
    """Return each remaining study with the number of studies merged into it and condition names it gained."""
    after = Warehouse.read(repaired.table)
    merge_counts = (
        repaired.table(STUDY_MERGES)
        .groupBy(F.col("kept_key").alias("study_key"))
        .count()
    )
    original_counts = (
        before.named_links()
        .groupBy("study_key")
        .agg(F.count_distinct("condition_name").alias("own"))
    )
    studies = with_condition_lists(after)
    for counts in merge_counts, original_counts, condition_counts(after.links):
        studies = studies.join(counts, "study_key", "left").fillna(0, counts.columns[1])
    return studies.select(
        *["study_key", "brief_title", "org_name", "overall_status", "start_date"],
        F.col("count").alias("merged_studies"),
        "conditions_list",
        (F.col("num_conditions") - F.col("own")).alias("gained_conditions"),
    )


def _map_duplicates_to_survivors(studies: DataFrame) -> DataFrame:
    """Map each duplicate's ``study_key`` to the ``kept_key`` of the study it is merged into."""
    eligible_studies = studies.filter(
        (F.col("brief_title") != "") & (F.col("org_name") != "")
    )
    oldest_key = F.min_by(
        "study_key", F.struct(F.isnull("start_date"), "start_date", "study_key")
    )
    duplicate_groups = find_duplicate_keys(
        eligible_studies, DUPLICATE_KEY, kept_key=oldest_key
    )
    members = salted_join(
        eligible_studies.select("study_key", *DUPLICATE_KEY),
        duplicate_groups,
        DUPLICATE_KEY,
        ["study_key"],
    )
    return members.filter(F.col("study_key") != F.col("kept_key")).select(
        "study_key", "kept_key"
    )
