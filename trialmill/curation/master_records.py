"""Build one master record per linked study, selecting each field's value by a vote of the study's records.

Records are pre-aggregated by value, so a study with millions of records does not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.curation.linking import LINKED_RECORDS, RECORD_KEY, SOURCE_RECORD_SCHEMA
from trialmill.functions.text import empty_to_null, strip
from trialmill.ingest.consolidation import SOURCES
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Snapshot

MASTER_RECORDS = "master_records"
CONFLICTS = "field_conflicts"

FIELDS = [name for name in SOURCE_RECORD_SCHEMA.names if name not in RECORD_KEY]


def merge_linked(snapshot: Snapshot) -> Snapshot:
    """Add ``master_records`` to the snapshot from ``link_records``, plus ``field_conflicts`` for manual review."""
    draft = snapshot.edit()
    records = snapshot.table(LINKED_RECORDS)
    selected_values = materialize(select_values_by_vote(records), "elected")
    conflicts = selected_values.filter(F.col("candidates") > 1)
    draft.write_all(
        {MASTER_RECORDS: master_records(records, selected_values), CONFLICTS: conflicts}
    )
    return draft.commit()


def select_values_by_vote(records: DataFrame) -> DataFrame:
    """Return the winning ``value``, as a string, and the number of ``candidates`` per ``study_ref`` and ``field``.

    The value reported by the most distinct sources wins, so a redelivered file cannot outvote other sources. Ties
    are broken by source priority, then record count, then the lowest value. Strings are trimmed, and blanks and
    nulls are ignored. ``voting`` counts the records with a value, and ``agreeing`` those with the winning value.
    """
    string_columns = [
        empty_to_null(strip(F.col(name).cast("string"))).alias(name) for name in FIELDS
    ]
    unpivoted = records.select("study_ref", "source", *string_columns).unpivot(
        ["study_ref", "source"], FIELDS, "field", "value"
    )
    value_groups = unpivoted.dropna(subset="value").groupBy(
        "study_ref", "field", "value"
    )
    votes = value_groups.agg(
        F.bit_or(_source_priority_bit()).alias("backers"), F.count("*").alias("records")
    )
    sort_key = F.struct(
        -F.bit_count("backers"),
        -F.col("backers"),
        -F.col("records"),
        "value",
        "records",
    )
    vote_results = votes.groupBy("study_ref", "field").agg(
        F.min(sort_key).alias("winner"),
        F.count("*").alias("candidates"),
        F.sum("records").alias("voting"),
    )
    agreeing_count = F.col("winner.records").alias("agreeing")
    return vote_results.select(
        "study_ref", "field", "winner.value", "candidates", agreeing_count, "voting"
    )


def master_records(records: DataFrame, selected_values: DataFrame) -> DataFrame:
    """Return each study's selected values, ``records`` and ``sources`` counts, and ``conflicting_fields``."""
    pivot_columns = [
        F.max(F.when(F.col("field") == name, F.col("value")))
        .cast(SOURCE_RECORD_SCHEMA[name].dataType)
        .alias(name)
        for name in FIELDS
    ]
    conflicting_fields = F.sort_array(
        F.collect_list(F.when(F.col("candidates") > 1, F.col("field")))
    )
    conflicting_fields = empty_to_null(F.array_join(conflicting_fields, ",")).alias(
        "conflicting_fields"
    )
    source_count = F.bit_count(F.bit_or(_source_priority_bit())).alias("sources")
    counts = records.groupBy("study_ref").agg(
        F.count("*").alias("records"), source_count
    )
    return counts.join(
        selected_values.groupBy("study_ref").agg(*pivot_columns, conflicting_fields),
        "study_ref",
        "left",
    )


def _source_priority_bit() -> Column:
    """Return the bit flag for the row's source, with higher bits for more trusted sources."""
    rank = F.array_position(F.lit(list(reversed(SOURCES))), F.col("source"))
    return F.call_function("shiftleft", F.lit(1), rank.cast("int"))
