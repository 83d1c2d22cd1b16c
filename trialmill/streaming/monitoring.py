"""Change feed monitoring: hourly health metrics and outage detection.

Both jobs keep a ledger of seen changes for deduplication, since any later batch may contain a redelivery.
A batch reads the ledger only for the dates it affects. The other tables have at most one row per hour.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialmill.changes.feed import is_delete, invalid_reason
from trialmill.functions import as_column
from trialmill.functions.dates import date_literal, hour_start, seconds_between
from trialmill.session import run_concurrently
from trialmill.sources.store import Transaction
from trialmill.streaming.upsert import UpsertTable

METRICS = "hourly_metrics"
ALERTS = "alerts"
OUTAGES = "outages"

# Freshness SLA: the maximum delivery latency, and the maximum gap between deliveries.
FRESHNESS_SECONDS = 3600

# Alert thresholds, as percentages of an hour's changes. Exceeding either one raises an alert.
MAX_INVALID_PERCENT = 10
MAX_LATE_PERCENT = 20

_LEDGER_COLUMNS = ("change_id", "changed_at", "received_at", "received_on")
_LEDGER = UpsertTable(
    "seen_changes", lambda rows: rows.distinct().sortWithinPartitions("received_on")
)
_ACTIVE_HOURS_TABLE = "active_hours"
_SUM_COLUMNS = (
    "deliveries",
    "changes",
    "invalid_changes",
    "missing_dates",
    "late_changes",
    "total_latency",
)


def monitor_batch(draft: Transaction, batch: DataFrame) -> None:
    """Add a batch to ``hourly_metrics`` and overwrite ``alerts`` with the hours that exceed a threshold."""
    deliveries = batch.withColumn("received_on", _to_date("received_at"))
    min_date, max_date = deliveries.agg(
        F.min("received_on"), F.max("received_on")
    ).first()
    increments = _compute_hourly_increments(
        deliveries, _read_seen_changes(draft, deliveries, min_date, max_date)
    )
    hourly_metrics = (
        _union_with_stored(draft, METRICS, increments)
        .groupBy("hour_start")
        .agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            F.max("max_latency").alias("max_latency"),
        )
    )
    too_many_invalid = (
        F.col("invalid_changes") * 100 > F.col("changes") * MAX_INVALID_PERCENT
    )
    too_many_late = F.col("late_changes") * 100 > F.col("changes") * MAX_LATE_PERCENT
    derived_columns = {
        "average_latency": F.try_divide("total_latency", "changes"),
        "alert": too_many_invalid | too_many_late,
    }

    def write_metrics() -> None:
        draft.write(
            ALERTS,
            draft.write(METRICS, hourly_metrics.withColumns(derived_columns)).filter(
                "alert"
            ),
        )

    run_concurrently(
        draft.spark,
        write_metrics,
        partial(_LEDGER.upsert, draft, deliveries.select(*_LEDGER_COLUMNS)),
    )


def outages_batch(draft: Transaction, batch: DataFrame) -> None:
    """Update ``outages`` from a batch. Outages that ended before its earliest timestamp are unaffected."""
    deliveries = batch.withColumn("received_on", _to_date("received_at")).select(
        *_LEDGER_COLUMNS
    )
    (min_date,) = deliveries.agg(
        F.min(_to_date(F.least("changed_at", "received_at")))
    ).first()
    recent_changes = deliveries.union(
        _read_seen_changes(draft, deliveries, min_date)
    ).distinct()
    arrivals = deliveries.select(
        hour_start("received_at"), "received_at", "received_at"
    ).toDF("hour", "first", "last")
    by_hour = _union_with_stored(draft, _ACTIVE_HOURS_TABLE, arrivals).groupBy("hour")
    is_recent = (
        _to_date("silent_until") >= date_literal(min_date) if min_date else F.lit(False)
    )

    def write_outages() -> None:
        active_hours = draft.write(
            _ACTIVE_HOURS_TABLE,
            by_hour.agg(F.min("first").alias("first"), F.max("last").alias("last")),
        )
        outages = _detect_outages(active_hours, recent_changes).filter(is_recent)
        if OUTAGES in draft.names:
            outages = outages.union(draft.table(OUTAGES).filter(~is_recent))
        draft.write(OUTAGES, outages.coalesce(1))

    run_concurrently(
        draft.spark, write_outages, partial(_LEDGER.upsert, draft, deliveries)
    )


def _compute_hourly_increments(
    deliveries: DataFrame, seen_changes: DataFrame
) -> DataFrame:
    """Compute each change's increments to its hourly metrics. Previously seen changes only increment ``deliveries``."""
    is_invalid = invalid_reason().isNotNull()
    changes = deliveries.groupBy(
        "change_id",
        hour_start("received_at").alias("hour_start"),
        F.floor(seconds_between("changed_at", "received_at"))
        .cast("bigint")
        .alias("latency"),
        is_invalid.alias("invalid"),
        (~is_invalid & ~is_delete() & F.isnull("start_date")).alias("undated"),
    ).count()

    def zero_if_seen(increment: Column) -> Column:
        return F.when(F.isnull("seen"), increment.cast("bigint")).otherwise(0)

    latency = F.col("latency")
    increments = (
        F.lit(1),
        F.col("invalid"),
        F.col("undated"),
        latency > FRESHNESS_SECONDS,
        latency,
    )
    return (
        changes.join(
            seen_changes.select("change_id", F.lit(True).alias("seen")).distinct(),
            "change_id",
            "left",
        )
        .select("hour_start", "count", *map(zero_if_seen, increments), latency)
        .toDF("hour_start", *_SUM_COLUMNS, "max_latency")
    )


def _detect_outages(active_hours: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each outage with its backlog, the number of ``changes`` in flight when it ended.

    A gap longer than an hour always ends at the first arrival of a clock hour. The backlog at that point is
    the changes carried over from earlier hours (a running sum) plus those made earlier in the same hour.
    """
    delayed = changes.filter(F.col("changed_at") < F.col("received_at"))
    events = delayed.select(
        F.posexplode(F.array("changed_at", "received_at")).alias("is_arrival", "at")
    )
    backlog_deltas = (
        events.withColumn("hour", hour_start("at"))
        .join(active_hours, "hour", "left")
        .select(
            "hour",
            (1 - 2 * F.col("is_arrival")).alias("net"),
            (F.col("at") < F.col("first")).alias("early"),
        )
    )
    hourly_stats = (
        backlog_deltas.unionByName(active_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            F.sum("net").alias("net"),
            F.count_if("early").alias("early"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    preceding_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    gaps = hourly_stats.select(
        F.max("last").over(preceding_hours).alias("silent_from"),
        F.col("first").alias("silent_until"),
        (
            F.coalesce(F.sum("net").over(preceding_hours), F.lit(0)) + F.col("early")
        ).alias("backlog"),
    )
    gap_seconds = seconds_between("silent_from", "silent_until")
    return gaps.filter(gap_seconds > FRESHNESS_SECONDS).select(
        "silent_from",
        "silent_until",
        F.floor(gap_seconds).cast("bigint").alias("silent_seconds"),
        "backlog",
    )


def _read_seen_changes(
    draft: Transaction,
    deliveries: DataFrame,
    min_date: date | None,
    max_date: date = date.max,
) -> DataFrame:
    """Read the ledger rows received in the inclusive date range. The result may contain duplicates."""
    if min_date is None or _LEDGER.name not in draft.names:
        return deliveries.select(*_LEDGER_COLUMNS).limit(0)
    return draft.table(_LEDGER.name).filter(
        F.col("received_on").between(date_literal(min_date), date_literal(max_date))
    )


def _union_with_stored(
    draft: Transaction, table_name: str, rows: DataFrame
) -> DataFrame:
    return (
        rows.union(draft.table(table_name).select(*rows.columns))
        if table_name in draft.names
        else rows
    )


def _to_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")
