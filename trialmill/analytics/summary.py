"""The per-condition summary as a materialized view, maintained incrementally from the change feed.

A row cannot be retracted from a distinct count or a minimum date using the aggregate alone. An auxiliary table
therefore stores each condition's study counts by status, by sponsor and by start date (the counting algorithm of
Gupta, Mumick and Subrahmanian, 1993). A change subtracts the study's old contribution and adds its new one.
Values whose count reaches zero are dropped, and metrics for the affected conditions are recomputed from the counts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.changes.files import AffectedFiles
from trialmill.changes.live import LATEST_CHANGES, upsert_latest_changes
from trialmill.functions.text import condition_names, missing_to_null
from trialmill.model import Warehouse
from trialmill.operators.pushdown import LookupKeys
from trialmill.session import run_concurrently
from trialmill.sources.file_layout import FileLayout
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Transaction, Snapshot, open_store

SUMMARY = "condition_summary"
TOUCHED = "touched_names"

# Auxiliary tables: facet values per study and condition, and the study counts aggregated from them.
_MEMBERS = "summary_members"
_TALLIES = "summary_tallies"
_FACETS = ("overall_status", "org_name", "start_date")

_WRITE_OPTIONS = {"maxRecordsPerFile": "1000000"}


def store_summary(warehouse: Warehouse, target: str) -> Snapshot:
    """Publish the summary defined by ``conditions.condition_summary``, with the state for incremental refresh."""
    draft = open_store(warehouse.studies.sparkSession, target).edit()
    if "studies" in draft.names:
        raise ValueError(
            f"{target} is a warehouse; the summary follows the feed in a store of its own"
        )
    draft.drop(LATEST_CHANGES)

    def write_clustered(name: str, df: DataFrame, *sort_cols: str) -> DataFrame:
        layout = FileLayout(sort_cols, _WRITE_OPTIONS)
        return draft.write(name, layout.clustered(df), layout=layout)

    members = (
        warehouse.named_links()
        .distinct()
        .join(warehouse.studies.select("study_key", *_FACETS), "study_key")
    )
    members = write_clustered(_MEMBERS, members, "study_key", "condition_name")
    facet_counts = write_clustered(
        _TALLIES,
        _sum_contributions(_build_facet_contributions(members, 1)),
        "condition_name",
        *_FACETS,
    )
    write_clustered(
        SUMMARY,
        _compute_summary_metrics(facet_counts, warehouse.conditions),
        "condition_name",
    )
    draft.create(TOUCHED, facet_counts.select("condition_name").schema)
    return draft.commit()


def refresh_summary(changes: DataFrame, target: str) -> Snapshot:
    """Atomically apply a batch of changes to the summary at ``target``.

    Only ``touched_names``, the old and new conditions of changed studies, are recomputed. A condition with no
    remaining studies is kept with zero counts. A change that is no newer than one already applied is ignored.
    """
    draft = open_store(changes.sparkSession, target).edit()
    latest_changes = upsert_latest_changes(draft, changes, [*_FACETS, "conditions"])
    keys = LookupKeys(latest_changes.select("study_key"))
    member_files = AffectedFiles(draft, _MEMBERS, keys.within)
    condition_col = F.explode(condition_names(missing_to_null("conditions"))).alias(
        "condition_name"
    )
    new_members = latest_changes.select("study_key", condition_col, *_FACETS)
    delta = materialize(
        _build_facet_contributions(keys.within(member_files.rows), -1).union(
            _build_facet_contributions(new_members, 1)
        ),
        "delta",
    )
    names = LookupKeys(delta.select("condition_name"))
    run_concurrently(
        draft.spark,
        partial(
            member_files.replace,
            keys.outside(member_files.rows).unionByName(new_members),
        ),
        partial(draft.write, TOUCHED, names.values),
        partial(_apply_delta, draft, delta, names),
    )
    return draft.commit()


def _apply_delta(draft: Transaction, delta: DataFrame, names: LookupKeys) -> None:
    lookup_tasks = [
        partial(AffectedFiles, draft, table, names.within)
        for table in (_TALLIES, SUMMARY)
    ]
    affected_files = run_concurrently(draft.spark, *lookup_tasks)
    facet_counts = materialize(
        _sum_contributions(names.within(affected_files[0].rows).unionByName(delta)),
        "tallies",
    )
    updates = zip(
        affected_files,
        [facet_counts, _compute_summary_metrics(facet_counts, names.values)],
    )
    run_concurrently(
        draft.spark,
        *[
            partial(files.replace, names.outside(files.rows).unionByName(df))
            for files, df in updates
        ],
    )


def _build_facet_contributions(members: DataFrame, sign: int) -> DataFrame:
    """Return one row per member and ``facet``, with a signed count and the other facet columns set to null."""
    exploded = members.withColumn("facet", F.explode(F.lit(list(_FACETS))))
    facet_cols = [
        F.when(F.col("facet") == name, F.col(name)).alias(name) for name in _FACETS
    ]
    return exploded.select(
        "condition_name",
        "facet",
        *facet_cols,
        F.lit(sign).cast("bigint").alias("studies"),
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    facet_counts = contributions.groupBy("condition_name", "facet", *_FACETS).agg(
        F.sum("studies").alias("studies")
    )
    return facet_counts.filter(F.col("studies") != 0)


def _compute_summary_metrics(facet_counts: DataFrame, names: DataFrame) -> DataFrame:
    predicates = {
        "number_of_studies": F.col("facet") == "overall_status",
        "completed": F.col("overall_status") == "COMPLETED",
        "recruiting": F.col("overall_status") == "RECRUITING",
    }
    return (
        facet_counts.unionByName(
            names.select("condition_name"), allowMissingColumns=True
        )
        .groupBy("condition_name")
        .agg(
            *[
                F.sum(F.when(predicate, F.col("studies")).otherwise(0)).alias(name)
                for name, predicate in predicates.items()
            ],
            F.count("org_name").alias("organizations"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )
