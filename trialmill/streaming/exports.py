"""Incrementally load an export as its files arrive, with the same result as a full load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.loading.export import STANDARD_RULES, clean_rows
from trialmill.loading.warehouse import REJECTED_TABLE
from trialmill.operators.dedup import keep_first
from trialmill.sources.store import Transaction, Snapshot
from trialmill.streaming.upsert import UpsertTable


def _keep_first_per_key(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["study_key"], ["src_row"])


# Includes rejected rows: a rejected first row must still suppress its later duplicates.
FIRST_ROWS = UpsertTable("first_rows", _keep_first_per_key)
QUARANTINE = UpsertTable(REJECTED_TABLE, _keep_first_per_key)


def apply_batch(draft: Transaction, batch: DataFrame) -> None:
    """Upsert a batch of export rows, keeping the lowest ``src_row`` per key regardless of arrival order."""
    upserted = FIRST_ROWS.upsert(draft, clean_rows(batch))
    QUARANTINE.upsert(draft, upserted.dropna(subset="broken_rules"))


def studies(snapshot: Snapshot) -> DataFrame:
    """Return the studies accepted so far, each with its ``src_row`` and ``condition_names`` array."""
    accepted = FIRST_ROWS.read(snapshot).filter(F.isnull("broken_rules"))
    with_condition_names = accepted.withColumn(
        "condition_names", STANDARD_RULES.condition_names()
    )
    return with_condition_names.drop("conditions", "written_start_date", "broken_rules")


def rejected_rows(snapshot: Snapshot) -> DataFrame:
    """Return the quarantined rows that have not been superseded by a row with a lower ``src_row``."""
    first_rows = (
        snapshot.table(FIRST_ROWS.name)
        .groupBy("study_key")
        .agg(F.min("src_row").alias("src_row"))
    )
    return QUARANTINE.read(snapshot).join(
        first_rows, ["study_key", "src_row"], "left_semi"
    )
