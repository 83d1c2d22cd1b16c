"""Maintain the current state of every study in the change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from trialmill.changes.feed import (
    INVALID_CHANGES,
    invalid_changes,
    last_per_study,
    get_latest_valid_changes,
)
from trialmill.model import RECORD_COLUMNS
from trialmill.session import run_concurrently
from trialmill.sources.store import Transaction
from trialmill.streaming.upsert import UpsertTable

# Deleted studies are kept as tombstones so that an older, late-arriving change cannot restore them.
STATES = UpsertTable("study_states", last_per_study)
QUARANTINE = UpsertTable(INVALID_CHANGES, lambda rows: rows.distinct())


def apply_batch(draft: Transaction, batch: DataFrame) -> None:
    """Upsert a batch of changes, and quarantine the invalid ones."""
    run_concurrently(
        draft.spark,
        partial(STATES.upsert, draft, get_latest_valid_changes(batch, RECORD_COLUMNS)),
        partial(QUARANTINE.upsert, draft, invalid_changes(batch)),
    )
