"""Delete studies and conditions, cascading to their links. Only the affected files are rewritten."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.changes.files import TableChangeStats, AffectedFiles
from trialmill.model import Warehouse
from trialmill.operators.constraints import enforce_constraints
from trialmill.operators.pushdown import LookupKeys
from trialmill.session import run_concurrently
from trialmill.sources.layout import STUDY_SORT_COLUMNS
from trialmill.sources.store import Transaction, Snapshot, open_store


class DeleteKeys(NamedTuple):
    """The ``study_key`` and ``condition_id`` values to delete."""

    studies: LookupKeys
    conditions: LookupKeys

    @classmethod
    def of(cls, studies: DataFrame, conditions: DataFrame) -> DeleteKeys:
        """Build the keys from the ``study_key`` column of ``studies`` and ``condition_id`` column of ``conditions``."""
        key_dfs = studies.select("study_key"), conditions.select("condition_id")
        return cls(
            *run_concurrently(
                studies.sparkSession,
                *[partial(LookupKeys, key_df) for key_df in key_dfs],
            )
        )

    def links(self, links: DataFrame) -> DataFrame:
        """Return the links that reference these studies or conditions. A link matching both is returned once."""
        return self.studies.within(links).union(
            self.studies.outside(self.conditions.within(links))
        )


def cascade_delete(requests: DataFrame, target: str) -> Snapshot:
    """Apply the removal ``requests`` to the warehouse at ``target``, failing if that would orphan a link."""
    draft = open_store(requests.sparkSession, target).edit()
    delete_requested(draft, requests)
    return draft.commit()


def delete_requested(draft: Transaction, requests: DataFrame) -> list[TableChangeStats]:
    """Delete every ``study_key`` and ``condition_id`` in ``requests``, cascading to their links.

    A request for a nonexistent key is a no-op, even if orphaned links reference that key.
    """
    requested_keys = DeleteKeys.of(requests, requests)
    study_files, condition_files = run_concurrently(
        draft.spark,
        partial(AffectedFiles, draft, "studies", requested_keys.studies.within),
        partial(
            AffectedFiles,
            draft,
            "conditions",
            partial(requested_keys.conditions.within, column="id"),
        ),
    )
    condition_ids = condition_files.rows.select(F.col("id").alias("condition_id"))
    matched_keys = DeleteKeys.of(
        requested_keys.studies.within(study_files.rows),
        requested_keys.conditions.within(condition_ids),
    )
    affected_files = (
        study_files,
        condition_files,
        AffectedFiles(draft, "study_conditions", matched_keys.links),
    )
    remaining = (
        without_requested(
            Warehouse(*[files.rows for files in affected_files]), matched_keys
        )
        .tables()
        .values()
    )
    table_stats = run_concurrently(
        draft.spark,
        *[
            partial(files.replace, rows)
            for files, rows in zip(affected_files, remaining)
        ],
    )
    links = draft.table("study_conditions")
    enforce_constraints(
        {
            f"study_conditions.{keys.column}:foreign_key": keys.within(links)
            for keys in matched_keys
        }
    )
    return table_stats


def without_requested(warehouse: Warehouse, deleted: DeleteKeys) -> Warehouse:
    """Return the warehouse without the studies and conditions in ``deleted`` or their links."""
    return Warehouse(
        deleted.studies.outside(warehouse.studies).sortWithinPartitions(
            *STUDY_SORT_COLUMNS
        ),
        deleted.conditions.outside(warehouse.conditions, "id").sortWithinPartitions(
            "condition_name"
        ),
        deleted.studies.outside(deleted.conditions.outside(warehouse.links)),
    )


def removed_rows(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return ``table_name``, ``study_key`` and ``condition_id`` for each row in ``before`` but not in ``after``."""

    def select_row_keys(warehouse: Warehouse) -> DataFrame:
        return (
            warehouse.links.select(
                F.lit("study_conditions").alias("table_name"),
                "study_key",
                "condition_id",
            )
            .union(warehouse.studies.select(F.lit("studies"), "study_key", F.lit(None)))
            .union(warehouse.conditions.select(F.lit("conditions"), F.lit(None), "id"))
        )

    return select_row_keys(before).exceptAll(select_row_keys(after))
