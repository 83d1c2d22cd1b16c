"""Two-table prototype load that assigns study IDs in export order, without deduplicating or rejecting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.functions.dates import readable_date
from trialmill.functions.text import count_items, split_and_strip, missing_to_null
from trialmill.model import DATE, LONG, TEXT, build_schema
from trialmill.operators.columns import (
    conform_to_schema,
    normalize_headers,
    require_columns,
)
from trialmill.operators.constraints import (
    enforce_constraints,
    find_foreign_key_violations,
    find_primary_key_violations,
)
from trialmill.operators.ordering import number_rows
from trialmill.sources.csv_io import OVERLONG_COLUMN, is_overlong, read_export
from trialmill.sources.store import Snapshot, open_store

# Required export columns, mapped to their target names.
SOURCE_COLUMN_MAPPING = {
    "organization_full_name": "org_name",
    "overall_status": "status",
    "start_date": "start_date",
    "phases": "phase",
    "study_type": "study_type",
    "conditions": "conditions",
}

STUDIES_SCHEMA = build_schema(
    study_id=LONG,
    org_name=TEXT,
    status=TEXT,
    start_date=DATE,
    phase=TEXT,
    study_type=TEXT,
)
STUDY_CONDITIONS_SCHEMA = build_schema(study_id=LONG, condition_name=TEXT)


def load_prototype(export: DataFrame, target: str) -> Snapshot:
    """Overwrite ``studies`` and ``study_conditions`` at ``target``. Condition lists are split on commas only."""
    normalized = normalize_headers(export)
    require_columns(normalized, ["src_row", *SOURCE_COLUMN_MAPPING])
    mapped_columns = [
        missing_to_null(old).alias(new) for old, new in SOURCE_COLUMN_MAPPING.items()
    ]
    projected = normalized.select("src_row", is_overlong(normalized), *mapped_columns)
    numbered = number_rows(
        projected.withColumn("start_date", readable_date("start_date")),
        ["src_row"],
        "study_id",
        start=0,
    )
    exploded_conditions = numbered.withColumn(
        "condition_name",
        F.explode(F.array_distinct(split_and_strip("conditions", ","))),
    )

    txn = open_store(export.sparkSession, target).edit()
    txn.write_all(
        {
            "studies": conform_to_schema(numbered, STUDIES_SCHEMA),
            "study_conditions": conform_to_schema(
                exploded_conditions, STUDY_CONDITIONS_SCHEMA
            ),
        }
    )
    studies = txn.table("studies")
    links = txn.table("study_conditions")
    enforce_constraints(
        {
            "record:too_many_fields": numbered.filter(OVERLONG_COLUMN),
            "studies.study_id:primary_key": find_primary_key_violations(
                studies, ["study_id"]
            ),
            "study_conditions:primary_key": find_primary_key_violations(
                links, links.columns
            ),
            "study_conditions.study_id:foreign_key": find_foreign_key_violations(
                links, "study_id", studies, "study_id"
            ),
        }
    )
    return txn.commit()


def load_prototype_csv(spark: SparkSession, source: str, target: str) -> Snapshot:
    """Run ``load_prototype`` on the CSV file or directory of CSV files at ``source``."""
    return load_prototype(read_export(spark, source), target)


def build_prototype_view(snapshot: Snapshot) -> DataFrame:
    """Return each loaded study with its sorted condition list and condition count."""
    sorted_names = F.sort_array(F.collect_list("condition_name")).alias("names")
    condition_lists = (
        snapshot.table("study_conditions").groupBy("study_id").agg(sorted_names)
    )
    summary_columns = {
        "conditions_list": F.array_join("names", ", "),
        "number_of_conditions": count_items("names"),
    }
    return (
        snapshot.table("studies")
        .join(condition_lists, "study_id", "left")
        .withColumns(summary_columns)
        .drop("names")
    )
