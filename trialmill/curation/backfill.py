"""Backfill warehouse studies from the registry, with which they share no join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.text import digest, empty_to_null, fold
from trialmill.ingest.registry import get_latest_records
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Snapshot, open_store

MATCHES = "registry_matches"


def registry_matches(studies: DataFrame, records: DataFrame) -> DataFrame:
    """Return each matched study's count of registry ``candidates``, with the ``record`` if there is exactly one.

    A candidate has the same title and organisation, and the same start date unless either date is null.
    Records are pre-aggregated by title and date, and each study joins to at most two of those groups, so a title
    that is frequent on both sides cannot cause join fan-out.
    """
    date_key = F.col("start_date").cast("string")
    undated = F.lit("undated")
    any_date = F.lit("any")
    value_columns = ["start_date", "completion_date", "enrollment"]
    candidates = (
        get_latest_records(records, ["brief_title", "org_name", *value_columns])
        .select(_title_join_key(), "registry_id", *value_columns)
        .withColumn(
            "start", F.explode(F.array(F.coalesce(date_key, undated), any_date))
        )
        .dropna(subset="title")
        .groupBy("title", "start")
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct("registry_id", *value_columns)).alias("record"),
        )
    )
    lookup_dates = F.when(date_key.isNull(), F.array(any_date)).otherwise(
        F.array(date_key, undated)
    )
    study_titles = materialize(
        studies.select("study_key", _title_join_key(), "start_date"), "titles"
    )
    lookup_keys = study_titles.select(
        "study_key", "title", F.explode(lookup_dates).alias("start")
    )
    unique_record = F.when(F.sum("records") == 1, F.min("record"))
    matches = salted_join(
        lookup_keys.dropna(subset="title"),
        candidates,
        ["title", "start"],
        ["study_key"],
    )
    return matches.groupBy("study_key").agg(
        F.sum("records").alias("candidates"), unique_record.alias("record")
    )


def backfill(studies: DataFrame, records: DataFrame, target: str) -> Snapshot:
    """Publish ``registry_matches`` and the backfilled studies, adding ``registry_id`` and ``completion_date``."""
    draft = open_store(studies.sparkSession, target).edit()
    matches = draft.write(MATCHES, registry_matches(studies, records))
    filled_columns = {
        name: F.coalesce(name, f"record.{name}")
        for name in ("start_date", "enrollment")
    }
    added_columns = {
        name: F.col(f"record.{name}") for name in ("registry_id", "completion_date")
    }
    backfilled = studies.join(matches, "study_key", "left").withColumns(
        filled_columns | added_columns
    )
    draft.write("studies", backfilled.drop("candidates", "record"))
    return draft.commit()


def _title_join_key() -> Column:
    return digest(
        empty_to_null(fold("brief_title")), empty_to_null(fold("org_name"))
    ).alias("title")
