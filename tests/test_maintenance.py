"""Tests for merging changes and deleting rows in a published warehouse."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tests.support import assert_rows, rows_of, fetch_sql_rows
from trialmill.changes import removal
from trialmill.changes.merge import merge_changes
from trialmill.loading.queries import append_new_studies, extend_condition_dimension
from trialmill.operators.constraints import ConstraintError
from trialmill.sources.store import open_store
from trialmill.sources.tables import copy_tables, read_table, read_warehouse

TABLES = ("studies", "conditions", "study_conditions")


@pytest.fixture
def data(spark, folder, target):
    """Publish the edge-case dataset's warehouse to ``target`` and return the dataset path."""
    copy_tables(spark, folder("awkward"), TABLES, target)
    return folder("awkward")


def test_merge_preserves_existing_timestamps_and_ids_and_is_idempotent(
    spark, data, target
):
    original = read_warehouse(spark, data)
    changes_df = read_table(spark, data, "study_changes")
    first = merge_changes(changes_df, target)
    second = merge_changes(changes_df, target)
    for name in first.names:
        assert_rows(second.table(name), rows_of(first.table(name)))
    assert original.conditions.exceptAll(first.table("conditions")).isEmpty()

    old_timestamps, new_timestamps = (
        dict(rows_of(df.select("study_key", "created_at")))
        for df in (original.studies, first.table("studies"))
    )
    assert new_timestamps.keys() - old_timestamps.keys()
    assert all(
        ts == old_timestamps[key] if key in old_timestamps else ts
        for key, ts in new_timestamps.items()
    )
    invalid_ids = fetch_sql_rows(
        data,
        "SELECT DISTINCT change_id FROM study_changes WHERE NOT {{is_valid_change}}",
    )
    assert_rows(
        first.table("invalid_changes").dropna(subset="reason").select("change_id"),
        invalid_ids,
    )


def test_deletion_that_would_orphan_links_is_not_published(
    spark, data, target, monkeypatch
):
    original_delete = removal.without_requested
    monkeypatch.setattr(
        removal,
        "without_requested",
        lambda warehouse, requests: replace(
            original_delete(warehouse, requests), links=warehouse.links
        ),
    )
    with pytest.raises(ConstraintError) as exc_info:
        removal.cascade_delete(read_table(spark, data, "removal_requests"), target)
    assert (
        len(exc_info.value.violations) == 2 and open_store(spark, target).version == 1
    )


@pytest.mark.parametrize(
    "query, is_new",
    [
        (append_new_studies, "origin = 'appended'"),
        (extend_condition_dimension, "existing_id IS NULL"),
    ],
)
def test_rerun_on_same_target_is_idempotent(spark, folder, target, query, is_new):
    first_df, second_df = (query(spark, folder("awkward"), target) for _ in range(2))
    assert first_df.filter(is_new).count() > 0 and second_df.filter(is_new).count() == 0
    assert first_df.count() == second_df.count()
