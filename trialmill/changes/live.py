"""Incrementally update the live warehouse with batches of removal requests or changes.

A batch rewrites only the files containing its rows, and is committed atomically across all tables with its
``batch_log`` entry. Batches are therefore safe to replay after a failure: a logged batch is skipped, and an unlogged
batch has committed nothing. ``reorganize`` speeds up the lookups and compacts the small files that batches produce.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.changes.feed import (
    CHANGE_ORDER,
    invalid_changes,
    last_per_study,
    get_latest_valid_changes,
)
from trialmill.changes.files import TableChangeStats, AffectedFiles
from trialmill.changes.merge import merge_links, merge_studies, get_study_zones
from trialmill.changes.removal import delete_requested
from trialmill.model import RECORD_COLUMNS
from trialmill.operators.dedup import keep_first
from trialmill.operators.pushdown import LookupKeys
from trialmill.session import run_concurrently, small_table
from trialmill.sources.file_layout import FileLayout
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Transaction, Snapshot, open_store
from trialmill.streaming.upsert import UpsertTable

log = logging.getLogger(__name__)

# Latest applied change per study. Retained as a tombstone after a delete, so an older change cannot restore the study.
LATEST_CHANGES = "latest_changes"

BATCH_LOG, QUARANTINE, _REQUESTS = (
    UpsertTable(name, lambda rows: rows.distinct())
    for name in ("batch_log", "quarantined_changes", "applied_requests")
)

# Deleted studies' columns that the change feed lacks. Restored on reinsert, to match a reinsert within the same batch.
_DELETED_STUDIES = UpsertTable(
    "deleted_studies", lambda rows: keep_first(rows, ["study_key"], ["created_at"])
)

_LOG_SCHEMA = (
    "batch string, version int, table_name string, "
    "rows_removed bigint, rows_added bigint, files_removed int, files_added int"
)


def apply_removals(requests: DataFrame, target: str, batch: str) -> Snapshot:
    """Delete the requested studies and conditions and their links, unless ``batch`` has already been applied.

    Each request is applied once. Replaying it in a later batch does not delete a study that has since been reinserted.
    """
    return _apply_batch_once(requests, target, batch, _apply_removal_batch)


def apply_changes(changes: DataFrame, target: str, batch: str) -> Snapshot:
    """Apply ``changes`` to studies, conditions and links, unless ``batch`` has already been applied.

    A change older than one already applied is ignored, so the result does not depend on how the feed is
    batched, ordered or replayed. Invalid changes are added to ``quarantined_changes`` with a rejection reason.
    """
    return _apply_batch_once(changes, target, batch, _apply_change_batch)


def apply_streamed_changes(draft: Transaction, changes: DataFrame) -> None:
    """Apply a micro-batch like ``apply_changes``, relying on ``streaming.batches`` to skip replayed batches."""
    _record(draft, f"stream-{draft.version}", _apply_change_batch(draft, changes))


def upsert_latest_changes(
    draft: Transaction, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Upsert each study's latest valid change into ``latest_changes``, and return those newer than the stored ones."""
    batch_changes = materialize(
        get_latest_valid_changes(changes, columns), "winning-changes"
    )
    change_versions = batch_changes.select("study_key", *CHANGE_ORDER)
    if LATEST_CHANGES not in draft.names:
        layout = FileLayout(["study_key"])
        draft.write(LATEST_CHANGES, layout.clustered(change_versions), layout=layout)
        return batch_changes
    affected_files = AffectedFiles(
        draft, LATEST_CHANGES, LookupKeys(batch_changes.select("study_key")).within
    )
    stored_versions = affected_files.rows.select(
        "study_key", F.struct(*CHANGE_ORDER).alias("latest")
    )
    is_newer = F.isnull("latest") | (F.struct(*CHANGE_ORDER) > F.col("latest"))
    newer_changes = (
        batch_changes.join(stored_versions, "study_key", "left")
        .filter(is_newer)
        .drop("latest")
    )
    write_versions = partial(
        affected_files.replace,
        last_per_study(affected_files.rows.unionByName(change_versions)),
    )
    return run_concurrently(
        draft.spark,
        partial(materialize, newer_changes, "newer-changes"),
        write_versions,
    )[0]


def _apply_batch_once(
    rows: DataFrame,
    target: str,
    batch: str,
    apply_batch: Callable[..., list[TableChangeStats]],
) -> Snapshot:
    snapshot = open_store(rows.sparkSession, target)
    if (
        BATCH_LOG.name in snapshot.names
        and not snapshot.table(BATCH_LOG.name).filter(F.col("batch") == batch).isEmpty()
    ):
        log.info("batch %s was applied before", batch)
        return snapshot
    draft = snapshot.edit()
    _record(draft, batch, apply_batch(draft, rows))
    return draft.commit()


def _record(
    draft: Transaction, batch: str, table_stats: list[TableChangeStats]
) -> None:
    BATCH_LOG.upsert(
        draft,
        small_table(
            draft.spark,
            [(batch, draft.version, *stats) for stats in table_stats],
            _LOG_SCHEMA,
        ),
    )


def _apply_removal_batch(
    draft: Transaction, requests: DataFrame
) -> list[TableChangeStats]:
    if _REQUESTS.name in draft.names:
        requests = materialize(
            requests.join(draft.table(_REQUESTS.name), "request_id", "left_anti"),
            "new-requests",
        )
    _REQUESTS.upsert(draft, requests.select("request_id"))
    return delete_requested(draft, requests)


def _apply_change_batch(
    draft: Transaction, changes: DataFrame
) -> list[TableChangeStats]:
    latest_changes = upsert_latest_changes(draft, changes, RECORD_COLUMNS)
    keys = LookupKeys(latest_changes.select("study_key"))
    previously_deleted = (
        _DELETED_STUDIES.read(draft) if _DELETED_STUDIES.name in draft.names else None
    )
    newly_deleted = keys.within(draft.table("studies")).join(
        latest_changes.filter("deleted"), "study_key", "left_semi"
    )
    study_stats, link_stats, *_ = run_concurrently(
        draft.spark,
        partial(merge_studies, draft, latest_changes, keys, previously_deleted),
        partial(merge_links, draft, latest_changes, keys, get_study_zones(draft, keys)),
        partial(QUARANTINE.upsert, draft, invalid_changes(changes)),
        partial(
            _DELETED_STUDIES.upsert,
            draft,
            newly_deleted.select("study_key", "enrollment", "created_at"),
        ),
    )
    return [study_stats, *link_stats]
