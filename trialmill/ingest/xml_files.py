"""Parse registry XML downloads, stored one per row as ``file_id``, ``received_at`` and ``body``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trialmill.functions.text import empty_to_null, join_items, strip
from trialmill.ingest.staging import stage
from trialmill.model import EXPORT_COLUMNS, TEXT, build_schema
from trialmill.sources.store import Snapshot

STAGING_TABLE = "xml_trials"

MALFORMED = "not_a_well_formed_download"
OWN_ENTITIES = "declares_own_entities"

_TEXT_ELEMENTS = [name for name in EXPORT_COLUMNS if name != "conditions"]
TRIAL_SCHEMA = build_schema(
    _id=TEXT,
    **dict.fromkeys(_TEXT_ELEMENTS, TEXT),
    conditions=build_schema(condition=ArrayType(TEXT)),
)
DOWNLOAD_SCHEMA = build_schema(trial=ArrayType(TRIAL_SCHEMA))

# from_xml accepts any root element and ignores trailing content. Wrapping the document in an envelope exposes
# a second root or extra text in Spark's catch-all fields for elements (xs_any) and text (_VALUE).
_ENVELOPE_SCHEMA = build_schema(
    trials=ArrayType(DOWNLOAD_SCHEMA), xs_any=ArrayType(TEXT), _VALUE=ArrayType(TEXT)
)
PROLOG_PATTERN = r"(?s)\A(?>[\s\ufeff]+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)*+(?=<trials[\s/>])"

# from_xml is also case-insensitive. Schema names are lowercase, so doubling an uppercase letter prevents a match.
_UPPERCASE_NAME_PATTERN = (
    r"(?s)(<!\[CDATA\[.*?\]\]>|<!--.*?-->)"
    r"""|((?:</?|<trial(?>\s+[^\s=>]+\s*=\s*(?:"[^"]*"|'[^']*'))*?\s+(?=(?i:id)\s*=))[a-z_]*+)([A-Z])"""
)


def parse_downloads(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per trial in the export schema, or one rejected row per malformed file.

    Custom entities are never expanded, since they can exhaust memory or read local files (XXE).
    Files that depend on them are rejected with a dedicated reason. With ``keep_empty``, a file without trials
    produces one row with null trial columns and a null reason.
    """
    document = F.col("document")
    has_extra_content = document["xs_any"].isNotNull() | F.concat_ws(
        "", document["_VALUE"]
    ).rlike(r"\S")
    is_valid = F.coalesce(
        (F.array_size(document["trials"]) == 1) & ~has_extra_content, F.lit(False)
    )
    declares_entities = F.regexp_extract("body", PROLOG_PATTERN, 0).contains("<!ENTITY")
    reason = F.when(declares_entities, OWN_ENTITIES).otherwise(MALFORMED)
    validated = files.withColumn("document", _parse_xml("body")).withColumns(
        {"reason": F.when(~is_valid, reason), "body": F.when(~is_valid, F.col("body"))}
    )
    trial_array = F.when(is_valid, document["trials"][0]["trial"])
    trials = validated.select(
        "*", F.posexplode_outer(trial_array).alias("place", "trial")
    )
    trial = F.col("trial")
    return trials.filter(
        F.isnotnull("reason") | F.isnotnull("place") | F.lit(keep_empty)
    ).select(
        "file_id",
        "received_at",
        (F.col("place") + 1).alias("trial_no"),
        _clean_text(trial["_id"]).alias("registry_id"),
        *[_clean_text(trial[name]).alias(name) for name in _TEXT_ELEMENTS],
        join_items(
            F.transform(trial["conditions"]["condition"], _clean_text), "|"
        ).alias("conditions"),
        "reason",
        "body",
    )


def load_downloads(files: DataFrame, target: str) -> Snapshot:
    """Publish ``xml_trials`` (a valid source for ``load_export``) and ``quarantine``."""
    trials = parse_downloads(files).withColumn(
        "src_row", F.struct("received_at", "file_id", "trial_no")
    )
    return stage(
        trials.drop("received_at"), target, STAGING_TABLE, ["file_id"]
    ).commit()


def _parse_xml(body_column: str) -> Column:
    case_escaped = F.regexp_replace(body_column, _UPPERCASE_NAME_PATTERN, "$1$2$3$3")
    wrapped = F.concat(
        F.regexp_replace(case_escaped, PROLOG_PATTERN, "$0<download-envelope>"),
        F.lit("</download-envelope>"),
    )
    return F.when(
        F.col(body_column).rlike(PROLOG_PATTERN),
        F.from_xml(wrapped, _ENVELOPE_SCHEMA, {"ignoreSurroundingSpaces": "false"}),
    )


def _clean_text(element: Column) -> Column:
    return empty_to_null(strip(element))
