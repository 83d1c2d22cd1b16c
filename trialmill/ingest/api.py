"""Parse saved registry API responses, stored one per row as ``response_id``, ``fetched_at`` and ``body``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.dates import readable_date
from trialmill.functions.text import join_items
from trialmill.ingest.staging import stage
from trialmill.operators.dedup import keep_last
from trialmill.sources.store import Snapshot

STAGING_TABLE = "api_entries"

# Sort key that orders entries from oldest to newest.
ENTRY_ORDER = ("fetched_at", "response_id", "entry_no")

ENTRY_SCHEMA = """STRUCT<
    identification: STRUCT<
        registryId: STRING, briefTitle: STRING, fullTitle: STRING,
        organization: STRUCT<fullName: STRING, class: STRING>
    >,
    status: STRUCT<overallStatus: STRING, startDate: STRING, completionDate: STRING>,
    design: STRUCT<studyType: STRING, phases: ARRAY<STRING>, enrollment: INT>,
    conditions: ARRAY<STRING>,
    interventions: ARRAY<STRUCT<type: STRING, name: STRING>>,
    locations: ARRAY<STRUCT<facility: STRING, country: STRING>>
>"""

# Spark's JSON functions ignore trailing content after the first value. To detect it, the body is wrapped both in
# an object that ends with a sentinel field and in an array. Only a single complete JSON value parses in both.
_ENVELOPE_SCHEMA = f"page STRUCT<studies: ARRAY<{ENTRY_SCHEMA}>, error: STRING>, read_to_end BOOLEAN, misfit STRING"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Flatten responses to one row per study entry, or one rejected row if there is no valid studies array."""
    parsed = F.col("parsed")
    # A type mismatch also populates the corrupt record column, but only the mismatched field is lost.
    is_valid = (
        is_single_json_value()
        & parsed["read_to_end"]
        & (parsed["misfit"].isNull() | F.try_parse_json("body").isNotNull())
    )
    reason = rejection_reason(
        is_valid, parsed["page"]["studies"], parsed["page"]["error"]
    )
    is_rejected = F.col("reason").isNotNull()
    entries = (
        responses.withColumn(
            "parsed",
            F.from_json(wrap_response_body(), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("reason", reason)
        .withColumn("body", F.when(is_rejected, F.col("body")))
        .select(
            "*",
            F.posexplode_outer(F.when(~is_rejected, parsed["page"]["studies"])).alias(
                "place", "entry"
            ),
        )
    )
    return entries.filter(is_rejected | F.isnotnull("place")).select(
        "response_id",
        "fetched_at",
        (F.col("place") + 1).alias("entry_no"),
        F.col("entry.identification.registryId").alias("registry_id"),
        F.col("entry.identification.briefTitle").alias("brief_title"),
        F.col("entry.identification.fullTitle").alias("full_title"),
        F.col("entry.identification.organization.fullName").alias("org_name"),
        F.col("entry.identification.organization.class").alias("org_class"),
        F.col("entry.status.overallStatus").alias("overall_status"),
        F.col("entry.design.studyType").alias("study_type"),
        join_items("entry.design.phases", ", ").alias("phase"),
        readable_date("entry.status.startDate").alias("start_date"),
        readable_date("entry.status.completionDate").alias("completion_date"),
        F.col("entry.design.enrollment").alias("enrollment"),
        join_items("entry.conditions", "|").alias("conditions"),
        F.col("entry.status.startDate").alias("written_start_date"),
        F.col("entry.interventions.name").alias("interventions"),
        F.col("entry.locations.country").alias("countries"),
        "reason",
        "body",
    )


def wrap_response_body() -> Column:
    """Wrap ``body`` as the ``page`` field of a JSON object that ends with the ``read_to_end`` sentinel."""
    return F.concat(F.lit('{"page":'), "body", F.lit(',"read_to_end":true}'))


def is_single_json_value() -> Column:
    """Check whether ``body`` parses as a one-element JSON array when wrapped in brackets."""
    return F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1


def rejection_reason(is_valid: Column, studies: Column, error: Column) -> Column:
    """Derive a response's rejection reason from its JSON validity and fields, or null if it is accepted."""
    return (
        F.when(F.col("body").isNull(), "no_body")
        .when(~F.coalesce(is_valid, F.lit(False)), "not_a_json_object")
        .when(studies.isNotNull(), None)
        .when(error.isNotNull(), "error_response")
        .otherwise("no_studies_array")
    )


def load_responses(responses: DataFrame, target: str) -> Snapshot:
    """Publish ``api_entries`` and ``quarantine``."""
    return stage(
        parse_responses(responses), target, STAGING_TABLE, ["response_id", "fetched_at"]
    ).commit()


def get_latest_entries(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest entry for each ``registry_id``."""
    entries = (
        parse_responses(responses)
        .dropna(subset="registry_id")
        .select("registry_id", *ENTRY_ORDER, *columns)
    )
    return keep_last(entries, ["registry_id"], ENTRY_ORDER).select(
        "registry_id", *columns
    )
