"""Validate the change feed and select the latest change for each study."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.operators.constraints import broken_rules
from trialmill.operators.dedup import keep_last
from trialmill.quality.rules import build_study_rules

INVALID_CHANGES = "invalid_changes"

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate that matches DELETE changes."""
    return F.col("change_type") == "DELETE"


def invalid_reason() -> Column:
    """Return the rejection reason, or null for a DELETE or for an INSERT or UPDATE that meets the study constraints."""
    is_upsert = F.col("change_type").isin("INSERT", "UPDATE")
    return (
        F.when(is_delete(), None)
        .when(is_upsert, broken_rules(build_study_rules()))
        .otherwise("change_type:domain")
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that pass validation, without deduplicating them."""
    return changes.filter(invalid_reason().isNull())


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that fail validation, with a ``reason`` column."""
    return (
        changes.withColumn("reason", invalid_reason())
        .dropna(subset="reason")
        .distinct()
    )


def get_latest_valid_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each study's latest valid change: its sort keys, a ``deleted`` flag and ``columns`` (null for deletes)."""
    value_cols = [F.when(~is_delete(), F.col(name)).alias(name) for name in columns]
    valid_df = valid_changes(changes).select(
        "study_key",
        "change_id",
        "changed_at",
        is_delete().alias("deleted"),
        *value_cols,
    )
    return last_per_study(valid_df)


def last_per_study(states: DataFrame) -> DataFrame:
    """Return the latest row for each study according to ``CHANGE_ORDER``."""
    return keep_last(states, ["study_key"], CHANGE_ORDER)
