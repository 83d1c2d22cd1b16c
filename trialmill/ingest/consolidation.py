"""Consolidate the API, the XML downloads and the external database into one record per registry id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.dates import readable_date
from trialmill.functions.text import empty_to_null, strip
from trialmill.ingest.api import ENTRY_ORDER, parse_responses
from trialmill.ingest.registry import RECORD_ORDER
from trialmill.ingest.staging import stage
from trialmill.ingest.xml_files import parse_downloads
from trialmill.sources.store import Snapshot

CONSOLIDATED_TABLE = "consolidated_studies"

# Ordered by priority, most trusted source first.
SOURCES = ("api", "xml", "database")

_TEXT_COLUMNS = ("brief_title", "org_name", "overall_status")
_VALUE_COLUMNS = (*_TEXT_COLUMNS, "start_date")
_ORDER_COLUMNS = ("seen_at", "source_id", "place")


def consolidate(
    responses: DataFrame, downloads: DataFrame, records: DataFrame, target: str
) -> Snapshot:
    """Publish the ``versions`` from all sources, the merged ``consolidated_studies`` and ``quarantine``."""
    versions = _union_source_versions(responses, downloads, records)
    draft = stage(
        versions, target, "versions", ["source", *_ORDER_COLUMNS, *_VALUE_COLUMNS]
    )
    draft.write(CONSOLIDATED_TABLE, merge_versions(draft.table("versions")))
    return draft.commit()


def merge_versions(versions: DataFrame) -> DataFrame:
    """Take each source's latest version per ``registry_id``, then coalesce each column in source priority order."""

    def latest_version(source: str) -> Column:
        return F.max_by(
            F.struct(*_VALUE_COLUMNS),
            F.when(F.col("source") == source, F.struct(*_ORDER_COLUMNS)),
        ).alias(source)

    statuses = F.array_compact(
        F.array(*[f"{source}.overall_status" for source in SOURCES])
    )
    return (
        versions.groupBy("registry_id")
        .agg(*map(latest_version, SOURCES))
        .select(
            "registry_id",
            *[
                F.coalesce(*[f"{source}.{name}" for source in SOURCES]).alias(name)
                for name in _VALUE_COLUMNS
            ],
            F.concat_ws(
                ",", *[F.when(F.isnotnull(source), source) for source in SOURCES]
            ).alias("sources"),
            (F.array_size(F.array_distinct(statuses)) > 1).alias("status_conflict"),
        )
    )


def _union_source_versions(
    responses: DataFrame, downloads: DataFrame, records: DataFrame
) -> DataFrame:
    api = (
        parse_responses(responses)
        .withColumn("start_date", readable_date(strip("written_start_date")))
        .select(
            F.lit("api"), *ENTRY_ORDER, "registry_id", *_VALUE_COLUMNS, "reason", "body"
        )
    )
    xml = (
        parse_downloads(downloads)
        .withColumns(
            {
                "org_name": F.col("organization_full_name"),
                "start_date": readable_date("start_date"),
            }
        )
        .select(
            F.lit("xml"),
            "received_at",
            "file_id",
            "trial_no",
            "registry_id",
            *_VALUE_COLUMNS,
            "reason",
            "body",
        )
    )
    database = records.select(
        F.lit("database"),
        *RECORD_ORDER,
        F.lit(1),
        "registry_id",
        *_VALUE_COLUMNS,
        F.lit(None),
        F.lit(None),
    )
    return (
        api.union(xml)
        .union(database)
        .toDF(
            "source", *_ORDER_COLUMNS, "registry_id", *_VALUE_COLUMNS, "reason", "body"
        )
        .withColumns(
            {
                name: empty_to_null(strip(name))
                for name in ("registry_id", *_TEXT_COLUMNS)
            }
        )
        .withColumn(
            "reason",
            F.coalesce("reason", F.when(F.isnull("registry_id"), "no_registry_id")),
        )
    )
