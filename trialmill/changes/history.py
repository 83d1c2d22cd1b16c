"""Build each study's status history and audit trail from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.changes.feed import CHANGE_ORDER, is_delete, valid_changes
from trialmill.operators.ordering import sequence_within_groups


def status_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of a study's consecutive valid changes in the same state.

    A period starts at each state transition. Its end time and change count are derived from the next
    transition, so no step needs all of a study's changes in one partition.
    """
    state = (
        F.when(is_delete(), "DELETED").otherwise(F.col("overall_status")).alias("state")
    )
    states = valid_changes(changes).select("study_key", *CHANGE_ORDER, state).distinct()
    transitions = (
        sequence_within_groups(states, ["study_key"], CHANGE_ORDER, carry=["state"])
        .filter(~F.col("state").eqNullSafe(F.col("previous.state")))
        .select("study_key", "state", "changed_at", "position", "group_size")
        .withColumnsRenamed({"position": "change_no", "group_size": "all_changes"})
    )
    return sequence_within_groups(
        transitions, ["study_key"], ["change_no"], carry=["changed_at", "change_no"]
    ).select(
        "study_key",
        F.col("position").cast("int").alias("period_no"),
        "state",
        F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"),
        (
            F.coalesce("next.change_no", F.col("all_changes") + 1) - F.col("change_no")
        ).alias("changes"),
    )


def audit_trail(studies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return who created and last modified each study, and when. Invalid changes are included."""
    change = F.struct("changed_at", "changed_by", is_delete().alias("deleted"))
    sort_key = F.struct(*CHANGE_ORDER)
    change_summary = (
        changes.select("study_key", *CHANGE_ORDER, "change_type", "changed_by")
        .distinct()
        .groupBy("study_key")
        .agg(
            F.min_by(change, F.when(F.col("change_type") == "INSERT", sort_key)).alias(
                "insert"
            ),
            F.max_by(change, sort_key).alias("last"),
            F.count("*").alias("changes"),
            F.count_distinct("changed_by").alias("editors"),
        )
    )
    is_loaded = F.col("load").isNotNull()
    return (
        studies.select("study_key", F.struct("created_at").alias("load"))
        .join(change_summary, "study_key", "full")
        .select(
            "study_key",
            F.when(is_loaded, F.col("load.created_at"))
            .otherwise(F.col("insert.changed_at"))
            .alias("created_at"),
            F.when(~is_loaded, F.col("insert.changed_by")).alias("created_by"),
            F.col("last.changed_at").alias("modified_at"),
            F.col("last.changed_by").alias("modified_by"),
            "changes",
            "editors",
            "last.deleted",
        )
        .fillna({"changes": 0, "editors": 0, "deleted": False})
    )
