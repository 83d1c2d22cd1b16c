"""Archive raw API study entries and profile their JSON paths to detect schema drift.

Entries are stored as VARIANT, so ``variant_get(entry, '$.design.enrollment', 'int')`` can read any field as a typed
value, whether or not the staging schema declares it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from trialmill.ingest.api import (
    ENTRY_SCHEMA,
    wrap_response_body,
    is_single_json_value,
    rejection_reason,
)
from trialmill.ingest.staging import stage
from trialmill.sources.store import Snapshot

log = logging.getLogger(__name__)

ARCHIVE, PATHS = "archived_entries", "entry_paths"

_NODES_SCHEMA = "array<struct<path: string, value: variant>>"
_PATH_TYPES_SCHEMA = "array<struct<path: string, json_type: string>>"

# Maps Spark scalar types to JSON type names. All other scalar types are numbers.
_SCALAR_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def archive_responses(responses: DataFrame, target: str) -> Snapshot:
    """Publish ``archived_entries``, ``entry_paths`` (profiled from the written archive) and ``quarantine``."""
    draft = stage(
        parse_raw_entries(responses), target, ARCHIVE, ["response_id", "fetched_at"]
    )
    paths = draft.write(PATHS, profile_paths(draft.table(ARCHIVE)))
    if (
        undeclared_count := paths.filter(~F.col("declared"))
        .select("path")
        .distinct()
        .count()
    ):
        log.warning(
            "%d paths of the API's entries are not declared; see %s",
            undeclared_count,
            PATHS,
        )
    return draft.commit()


def parse_raw_entries(responses: DataFrame) -> DataFrame:
    """Return one row per study with its raw ``entry``, or one rejected row if there is no valid studies array."""

    def get_field(path: str, data_type: str) -> Column:
        return F.try_variant_get("parsed", path, data_type)

    is_valid = is_single_json_value() & get_field("$.read_to_end", "boolean")
    parsed = responses.withColumn("parsed", F.try_parse_json(wrap_response_body()))
    validated = parsed.withColumn(
        "studies", get_field("$.page.studies", "array<variant>")
    ).withColumn(
        "reason",
        rejection_reason(
            is_valid, F.col("studies"), get_field("$.page.error", "string")
        ),
    )
    is_rejected = F.isnotnull("reason")
    entries = validated.withColumn("body", F.when(is_rejected, F.col("body"))).select(
        "*",
        F.posexplode_outer(F.when(~is_rejected, F.col("studies"))).alias(
            "place", "entry"
        ),
    )
    numbered = entries.filter(is_rejected | F.isnotnull("place")).withColumn(
        "entry_no", F.col("place") + 1
    )
    return numbered.select(
        "response_id", "fetched_at", "entry_no", "entry", "reason", "body"
    )


def profile_paths(entries: DataFrame) -> DataFrame:
    """Return the occurrence count, entry count and first fetch time for each ``path`` and ``json_type`` at any depth.

    The root path is ``$``; object fields append ``.name`` and array elements append ``[]``. Entries are traversed
    within their partition, so only the per-path counts are shuffled.
    """
    path_types = F.col("kinds")
    extracted = entries.select(
        "fetched_at",
        F.explode(F.array(_extract_path_types(F.col("entry")))).alias("kinds"),
    )
    # Emit each (path, type) pair once per occurrence, then once per entry, to get both counts in one aggregation.
    exploded = F.posexplode(F.concat(path_types, F.array_distinct(path_types)))
    path_rows = extracted.select(
        "fetched_at", F.size(path_types).alias("values"), exploded
    )
    path_stats = path_rows.groupBy("col.path", "col.json_type").agg(
        F.count_if(F.col("pos") < F.col("values")).alias("occurrences"),
        F.count_if(F.col("pos") >= F.col("values")).alias("entries"),
        F.min("fetched_at").alias("first_seen"),
    )
    return path_stats.withColumn(
        "declared", F.col("path").isin(*_declared_paths(DataType.fromDDL(ENTRY_SCHEMA)))
    )


def _extract_path_types(entry: Column) -> Column:
    """Collect the path and type of every value, breadth-first. The number of opening brackets bounds the depth."""

    def get_children(node: Column) -> Column:
        def make_child(path_suffix: Column, value: Column) -> Column:
            return F.struct(
                F.concat(node["path"], path_suffix).alias("path"), value.alias("value")
            )

        members = _object_members(node["value"])
        elements = _array_elements(node["value"])
        return F.coalesce(
            F.transform(
                members,
                lambda member: make_child(
                    F.concat(F.lit("."), member["key"]), member["value"]
                ),
            ),
            F.transform(elements, lambda element: make_child(F.lit("[]"), element)),
            F.array(),
        )

    def visit_level(acc: Column, _: Column) -> Column:
        path_types = F.transform(
            acc["level"], lambda node: F.struct(node["path"], _json_type(node["value"]))
        ).cast(_PATH_TYPES_SCHEMA)
        next_state = F.struct(
            F.flatten(F.transform(acc["level"], get_children)),
            F.concat(acc["kinds"], path_types),
        ).cast(state_schema)
        return F.when(F.size(acc["level"]) > 0, next_state).otherwise(acc)

    state_schema = f"struct<level: {_NODES_SCHEMA}, kinds: {_PATH_TYPES_SCHEMA}>"
    initial_state = F.struct(F.array(F.struct(F.lit("$"), entry)), F.array()).cast(
        state_schema
    )
    max_depth = F.coalesce(
        F.regexp_count(entry.cast("string"), F.lit(r"[\[{]")), F.lit(0)
    )
    return F.aggregate(F.sequence(F.lit(0), max_depth), initial_state, visit_level)[
        "kinds"
    ]


def _json_type(value: Column) -> Column:
    """Return the JSON type name. Objects and arrays are checked first because inferring their schema is slow."""
    scalar_types = F.create_map(
        *[F.lit(type_name) for pair in _SCALAR_TYPES.items() for type_name in pair]
    )
    container_type = F.when(_object_members(value).isNotNull(), "object").when(
        _array_elements(value).isNotNull(), "array"
    )
    return F.coalesce(
        container_type,
        F.try_element_at(scalar_types, F.schema_of_variant(value)),
        F.lit("number"),
    )


def _object_members(value: Column) -> Column:
    return F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))


def _array_elements(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _declared_paths(data_type: DataType, path: str = "$") -> Iterator[str]:
    yield path
    if isinstance(data_type, ArrayType):
        yield from _declared_paths(data_type.elementType, f"{path}[]")
    for field in data_type if isinstance(data_type, StructType) else ():
        yield from _declared_paths(field.dataType, f"{path}.{field.name}")
