"""Copy-on-write table updates that rewrite only the files containing affected rows."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from trialmill.operators.pushdown import isin_strings
from trialmill.sources.store import FILE_COLUMN, Transaction


class TableChangeStats(NamedTuple):
    """Row and file counts for a change to one table. A replaced row counts as both removed and added."""

    table_name: str
    rows_removed: int = 0
    rows_added: int = 0
    files_removed: int = 0
    files_added: int = 0


class AffectedFiles:
    """The files of a table that contain at least one row selected by ``row_filter``.

    ``rows`` holds every row in those files, including hidden columns. Other files are not fully read, rewritten or
    copied. The driver collects one name per affected file, fewer than Spark itself lists to plan any scan.
    """

    def __init__(
        self,
        draft: Transaction,
        table: str,
        row_filter: Callable[[DataFrame], DataFrame],
    ) -> None:
        stored_df = draft.stored(table)
        self._draft, self._table = draft, table
        self._affected_rows = dict(
            row_filter(stored_df).groupBy(FILE_COLUMN).count().collect()
        )
        self.rows = stored_df.filter(
            isin_strings(FILE_COLUMN, self._affected_rows)
        ).drop(FILE_COLUMN)

    def replace(self, df: DataFrame) -> TableChangeStats:
        """Replace the affected files with ``df``, which must include the unaffected rows from those files."""
        if not self._affected_rows and df.isEmpty():
            return TableChangeStats(self._table)
        written_df = self._draft.append(self._table, df)
        self._draft.retire(self._table, self._affected_rows)
        rows_removed = sum(self._affected_rows.values())
        row_delta = (rows_written := written_df.count()) - self.rows.count()
        files_added = len(written_df.inputFiles()) if rows_written else 0
        return TableChangeStats(
            self._table,
            rows_removed,
            rows_removed + row_delta,
            len(self._affected_rows),
            files_added,
        )
