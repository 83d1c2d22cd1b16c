"""Incrementally maintain study counts by status from the change feed.

Study states are clustered by the hash bucket of their key. Each batch pushes a filter on its buckets down
to the scan, so only the matching row groups are read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.changes.feed import (
    CHANGE_ORDER,
    last_per_study,
    get_latest_valid_changes,
)
from trialmill.session import run_concurrently
from trialmill.sources.layout import clustered
from trialmill.sources.store import Transaction, open_store, publish
from trialmill.streaming.upsert import UpsertTable

SUMMARY_TABLE = "status_summary"
STATES = UpsertTable("status_states", last_per_study, order=("bucket", "study_key"))

_TRACKED_COLUMNS = ("overall_status", "start_date")
_COUNT_COLUMNS = ("studies_before", "number_of_studies", "with_start_date")

_NUM_BUCKETS = 1 << 16

# Limits the broadcast to 40 MB of key hashes.
_MAX_BROADCAST_KEYS = 5_000_000


def begin(studies: DataFrame, target: str) -> None:
    """Publish the initial state and summary tables, unless ``target`` is already initialized."""
    if SUMMARY_TABLE in open_store(studies.sparkSession, target).names:
        return
    states = studies.select(
        "study_key",
        F.lit(None).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(False).alias("deleted"),
        *_TRACKED_COLUMNS,
        _bucket(),
    )
    summary = studies.groupBy("overall_status").agg(
        F.count("*"), F.count("*"), F.count("start_date")
    )
    tables = {
        STATES.name: clustered(states, *STATES.order),
        SUMMARY_TABLE: summary.toDF("overall_status", *_COUNT_COLUMNS),
    }
    publish(target, tables)


def apply_batch(draft: Transaction, batch: DataFrame) -> None:
    """Upsert the changed studies and update the counts by subtracting each old state and adding the new one."""
    incoming = get_latest_valid_changes(batch, _TRACKED_COLUMNS).select("*", _bucket())
    stored = filter_affected_states(batch, draft.table(STATES.name))
    summary = (
        _compute_count_deltas(stored, incoming)
        .union(draft.table(SUMMARY_TABLE))
        .groupBy("overall_status")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .filter((F.col("studies_before") > 0) | (F.col("number_of_studies") > 0))
    )
    run_concurrently(
        draft.spark,
        partial(draft.write, SUMMARY_TABLE, summary),
        partial(STATES.upsert, draft, incoming),
    )


def filter_affected_states(batch: DataFrame, states: DataFrame) -> DataFrame:
    """Filter ``states`` to the studies in the batch, broadcasting the keys to avoid a shuffle unless the batch is too large.

    The join is on key hashes. Collisions are harmless: a falsely matched study has no change, so its deltas cancel out.
    """
    key_hashes = batch.select(F.xxhash64("study_key").alias("key_hash")).distinct()
    bucket_counts = dict(batch.groupBy(_bucket()).count().collect())
    if sum(bucket_counts.values()) <= _MAX_BROADCAST_KEYS:
        key_hashes = F.broadcast(key_hashes)
    pruned_states = states.filter(
        f"bucket IN ({', '.join(map(str, bucket_counts)) or 'NULL'})"
    )
    return pruned_states.join(
        key_hashes, F.xxhash64("study_key") == F.col("key_hash"), "left_semi"
    )


def _bucket() -> Column:
    return F.pmod(F.hash("study_key"), F.lit(_NUM_BUCKETS)).alias("bucket")


def _compute_count_deltas(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Emit -1 for each study's state before the batch and +1 for its state after. Stale changes net to zero."""
    sort_key = F.struct(*CHANGE_ORDER)
    before, after = (
        F.struct(F.lit(sign).alias("sign"), "deleted", *_TRACKED_COLUMNS)
        for sign in (-1, 1)
    )
    return (
        stored.withColumn("is_stored", F.lit(True))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("study_key")
        .agg(
            F.array(
                F.max_by(before, F.when(F.col("is_stored"), sort_key)),
                F.max_by(after, sort_key),
            ).alias("states")
        )
        .select(F.inline("states"))
        .filter(~F.col("deleted"))
        .select(
            "overall_status",
            F.lit(0),
            "sign",
            F.when(F.isnull("start_date"), 0).otherwise(F.col("sign")),
        )
        .toDF("overall_status", *_COUNT_COLUMNS)
    )
