"""Maintain the latest record per registry id from a stream of API responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.ingest.api import parse_responses
from trialmill.operators.dedup import keep_last
from trialmill.session import run_concurrently
from trialmill.sources.store import Transaction
from trialmill.streaming.upsert import UpsertTable


def _merge_study_records(rows: DataFrame) -> DataFrame:
    order_by = ["last_seen", "response_id"]
    return keep_last(
        rows,
        ["registry_id"],
        order_by,
        first_seen=F.min("first_seen"),
        responses=F.sum("responses"),
    )


CURRENT_STUDIES = UpsertTable("current_studies", _merge_study_records)
QUARANTINE = UpsertTable("quarantine", lambda rows: rows)


def apply_batch(draft: Transaction, batch: DataFrame) -> None:
    """Upsert the entries from a batch of responses and quarantine responses that cannot be parsed."""
    parsed = parse_responses(batch).persist()
    entries = parsed.dropna(subset="registry_id").drop("reason", "body")
    updates = (
        keep_last(entries, ["registry_id", "response_id"], ["entry_no"])
        .withColumns({"first_seen": F.col("fetched_at"), "responses": F.lit(1)})
        .withColumnRenamed("fetched_at", "last_seen")
    )
    rejected = parsed.dropna(subset="reason").select(
        "response_id", "fetched_at", "reason", "body"
    )
    try:
        run_concurrently(
            draft.spark,
            partial(CURRENT_STUDIES.upsert, draft, updates),
            partial(QUARANTINE.upsert, draft, rejected),
        )
    finally:
        parsed.unpersist()
