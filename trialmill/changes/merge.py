"""Merge a batch of changes into the warehouse, rewriting only the files that contain changed studies or links.

Merging a batch is idempotent. A later merge overrides an earlier one; for a feed whose changes arrive
out of order across batches, use ``changes.live``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.changes.feed import (
    INVALID_CHANGES,
    invalid_changes,
    get_latest_valid_changes,
)
from trialmill.changes.files import TableChangeStats, AffectedFiles
from trialmill.functions.dates import timestamp_ntz_literal, utc_now
from trialmill.functions.text import missing_to_null
from trialmill.loading.dimension import link_to_condition_ids, assign_condition_ids
from trialmill.loading.export import explode_conditions
from trialmill.model import DESCRIPTIVE_COLUMNS, LONG, RECORD_COLUMNS, ZONE, ZONES_AGREE
from trialmill.operators.constraints import find_foreign_key_violations
from trialmill.operators.pushdown import LookupKeys
from trialmill.session import run_concurrently
from trialmill.sources.layout import STUDY_SORT_COLUMNS
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Transaction, Snapshot, open_store

_MAX_CONDITION_ID = "highest_condition_id"


def merge_changes(
    changes: DataFrame, target: str, *, studies: bool = True, links: bool = True
) -> Snapshot:
    """Apply ``changes`` to the studies and links at ``target``, and publish ``invalid_changes``.

    Merging the links also drops orphaned links that reference a missing condition.
    """
    draft = open_store(changes.sparkSession, target).edit()
    latest_changes = materialize(
        get_latest_valid_changes(changes, RECORD_COLUMNS), "winning-changes"
    )
    keys = LookupKeys(latest_changes.select("study_key"))
    tasks = [partial(draft.write, INVALID_CHANGES, invalid_changes(changes))]
    if studies:
        tasks.append(partial(merge_studies, draft, latest_changes, keys))
    if links:
        stored_links = draft.table("study_conditions")
        conditions = draft.table("conditions")
        orphaned_links = find_foreign_key_violations(
            stored_links, "condition_id", conditions, "id"
        )
        zones = get_study_zones(draft, keys)
        tasks.append(
            partial(
                merge_links,
                draft,
                latest_changes,
                keys,
                zones,
                LookupKeys(orphaned_links.select("condition_id")),
            )
        )
    else:
        # Zones can diverge: a deleted study's links keep their zone, but a reinserted study has none.
        draft.notes.pop(ZONES_AGREE, None)
    run_concurrently(draft.spark, *tasks)
    return draft.commit()


def merge_studies(
    draft: Transaction,
    winners: DataFrame,
    keys: LookupKeys,
    deleted: DataFrame | None = None,
) -> TableChangeStats:
    """Merge ``winners``, the materialized latest change for each of ``keys``, into the studies table.

    For a reinserted study, columns that the change feed lacks are restored from its row in ``deleted``.
    """
    draft.add_column("studies", "last_change_id", LONG)
    affected_files = AffectedFiles(draft, "studies", keys.within)
    studies = affected_files.rows
    if deleted is not None:
        restored_studies = keys.within(deleted).join(
            keys.within(studies), "study_key", "left_anti"
        )
        studies = studies.unionByName(restored_studies, allowMissingColumns=True)
    return affected_files.replace(merged_studies(studies, winners))


def merged_studies(studies: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the studies with each one's latest change applied and recorded in ``last_change_id``.

    Both inserts and updates set all descriptive columns. Other columns keep their stored values.

    Materialize ``winners`` first so that Spark knows its size. If it is small enough to broadcast, the studies are
    updated without a shuffle.
    """
    existing_keys = materialize(
        studies.select("study_key").join(winners, "study_key", "left_semi"),
        "known-keys",
    )
    winners = winners.select("study_key", F.struct("*").alias("change"))
    change = F.col("change")
    previous_change_id = (
        F.col("last_change_id") if "last_change_id" in studies.columns else F.lit(None)
    )
    updates = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
        for name in DESCRIPTIVE_COLUMNS
    }
    updates["created_at"] = F.when(F.col("stored"), F.col("created_at")).otherwise(
        timestamp_ntz_literal(utc_now())
    )
    updates["last_change_id"] = F.coalesce(change["change_id"], previous_change_id)
    return (
        studies.withColumn("stored", F.lit(True))
        .join(winners, "study_key", "left")
        .unionByName(
            winners.join(existing_keys, "study_key", "left_anti"),
            allowMissingColumns=True,
        )
        .filter(change.isNull() | ~change["deleted"])
        .withColumns(updates)
        .drop("stored", "change")
        .sortWithinPartitions(*STUDY_SORT_COLUMNS)
    )


def get_study_zones(draft: Transaction, keys: LookupKeys) -> DataFrame | None:
    """Return the zones for ``keys``, or None if the warehouse has no zones. Call before modifying the studies."""
    if all(
        name in draft.names and ZONE in draft.layout(name).hidden
        for name in ("studies", "study_conditions")
    ):
        return keys.within(draft.stored("studies")).select("study_key", ZONE)
    return None


def merge_links(
    draft: Transaction,
    winners: DataFrame,
    keys: LookupKeys,
    zones: DataFrame | None,
    dropped_ids: LookupKeys | None = None,
) -> list[TableChangeStats]:
    """Rebuild each changed study's links from its condition list, inserting any new conditions.

    New links inherit their studies' ``zones``. Links from other studies to ``dropped_ids`` are deleted.
    """

    def filter_affected_links(links: DataFrame) -> DataFrame:
        return (
            keys.within(links).union(keys.outside(dropped_ids.within(links)))
            if dropped_ids
            else keys.within(links)
        )

    exploded_conditions = explode_conditions(
        winners.withColumn("conditions", missing_to_null("conditions"))
    )
    affected_files, (conditions, condition_stats) = run_concurrently(
        draft.spark,
        partial(AffectedFiles, draft, "study_conditions", filter_affected_links),
        partial(_append_new_conditions, draft, exploded_conditions),
    )
    retained_links = keys.outside(affected_files.rows)
    new_links = link_to_condition_ids(exploded_conditions, conditions)
    if zones is not None:
        new_links = new_links.join(zones, "study_key", "left")
    retained_links = (
        dropped_ids.outside(retained_links) if dropped_ids else retained_links
    )
    return [
        condition_stats,
        affected_files.replace(
            retained_links.unionByName(new_links, allowMissingColumns=True)
        ),
    ]


def _append_new_conditions(
    draft: Transaction, listed: DataFrame
) -> tuple[DataFrame, TableChangeStats]:
    """Append the new condition names in ``listed``. Return the condition rows for all its names, and change stats."""
    names = LookupKeys(listed.select("condition_name"))
    existing = materialize(names.within(draft.table("conditions")), "known-names")
    new_names = names.values.join(existing, "condition_name", "left_anti")
    if not (n_new := new_names.count()):
        return existing, TableChangeStats("conditions")
    max_id = _get_max_condition_id(draft)
    added = draft.append(
        "conditions", assign_condition_ids(new_names, utc_now(), max_id + 1)
    )
    draft.notes[_MAX_CONDITION_ID] = max_id + n_new
    return existing.unionByName(added), TableChangeStats(
        "conditions", rows_added=n_new, files_added=len(added.inputFiles())
    )


def _get_max_condition_id(draft: Transaction) -> int:
    """Return the maximum condition id, including links so that a new condition never reuses an orphaned link's id.

    Only ids above the stored high-water mark are read, which lets the scans skip most of the data.
    """
    high_water_mark = draft.notes.get(_MAX_CONDITION_ID, 0)
    ids = (
        draft.table("conditions")
        .select("id")
        .union(draft.table("study_conditions").select("condition_id"))
    )
    return (
        ids.filter(F.col("id") > high_water_mark).agg(F.max("id")).first()[0]
        or high_water_mark
    )
