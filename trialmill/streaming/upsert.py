"""Upserts whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trialmill.sources.layout import clustered
from trialmill.sources.store import Transaction, Snapshot


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that stores upserts as appends.

    ``merge`` reduces rows to one per key. It must be associative and commutative, like min or sum.
    Files are sorted by ``order``, if set.
    """

    name: str
    merge: Callable[[DataFrame], DataFrame]
    order: tuple[str, ...] = ()

    def upsert(self, draft: Transaction, rows: DataFrame) -> DataFrame:
        """Upsert a batch and return the rows written, which may include rows compacted from earlier batches.

        Every second batch is compacted with the previous folder, every fourth with the previous two, and so on.
        After n batches, both the folder count and the number of rewrites per row are at most log2(n) + 1.
        """
        batch_count = draft.notes[self._counter] = draft.notes.get(self._counter, 0) + 1
        compaction_level = (batch_count & -batch_count).bit_length() - 1
        folders_to_compact = (
            draft.folders(self.name)[-compaction_level:] if compaction_level else []
        )
        if folders_to_compact:
            rows = rows.unionByName(draft.read(self.name, folders_to_compact))
        return draft.append(
            self.name, self._arranged(self.merge(rows)), replacing=folders_to_compact
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table, merged to one row per key."""
        rows = snapshot.table(self.name)
        return self.merge(rows) if len(snapshot.folders(self.name)) > 1 else rows

    def compact(self, draft: Transaction) -> None:
        """Rewrite the table as a single folder with one row per key, so any Parquet reader can use it directly."""
        draft.write(self.name, self._arranged(self.read(draft)))
        draft.notes[self._counter] = 0

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return clustered(rows, *self.order) if self.order else rows

    @property
    def _counter(self) -> str:
        return f"{self.name}_upserts"
