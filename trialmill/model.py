"""Table schemas and shared constants for the study warehouse and its source feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default as-of date for the named queries.
REPORT_DATE = date(2026, 2, 19)

# Allowed statuses for a stored study.
STATUSES = (
    "RECRUITING",
    "NOT_YET_RECRUITING",
    "ACTIVE_NOT_RECRUITING",
    "ENROLLING_BY_INVITATION",
    "COMPLETED",
    "SUSPENDED",
    "TERMINATED",
    "WITHDRAWN",
    "UNKNOWN",
    "APPROVED_FOR_MARKETING",
    "WITHHELD",
    "AVAILABLE",
    "NO_LONGER_AVAILABLE",
    "TEMPORARILY_NOT_AVAILABLE",
)

# Not-null constraints and maximum character lengths for the studies table.
REQUIRED_COLUMNS = ("brief_title", "org_name", "overall_status", "study_type")
MAX_LENGTHS = {
    "org_class": 50,
    "responsible_party": 100,
    "overall_status": 50,
    "study_type": 50,
    "phase": 50,
    "primary_purpose": 50,
}

# Number of hex digits in a study key, which is also its maximum allowed length.
KEY_LENGTH = 16

# Studies that match on these columns are treated as duplicate registrations.
DUPLICATE_KEY = ("brief_title", "org_name")

# A study with more conditions than this probably had its condition list split incorrectly.
MAX_PLAUSIBLE_CONDITIONS = 10

# The hidden sort column for studies and links in a reorganized warehouse, and the metadata flag indicating that every
# link's zone still matches its study's zone.
ZONE, ZONES_AGREE = "zone", "zones_agree"

# Export columns that are renamed in the warehouse.
WAREHOUSE_COLUMN_MAPPING = {
    "organization_full_name": "org_name",
    "organization_class": "org_class",
    "phases": "phase",
}

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_DESCRIPTIVE_COLUMN_TYPES = {
    "brief_title": TEXT,
    "full_title": TEXT,
    "org_name": TEXT,
    "org_class": TEXT,
    "responsible_party": TEXT,
    "overall_status": TEXT,
    "study_type": TEXT,
    "phase": TEXT,
    "start_date": DATE,
    "standard_age": TEXT,
    "primary_purpose": TEXT,
}
DESCRIPTIVE_COLUMNS = tuple(_DESCRIPTIVE_COLUMN_TYPES)

# Warehouse names of an export record's string columns, and their mapping to the export's column names.
RECORD_COLUMNS = (*DESCRIPTIVE_COLUMNS, "conditions")
EXPORT_COLUMN_MAPPING = {name: name for name in RECORD_COLUMNS} | {
    new: old for old, new in WAREHOUSE_COLUMN_MAPPING.items()
}
EXPORT_COLUMNS = tuple(EXPORT_COLUMN_MAPPING.values())

STUDIES_SCHEMA = build_schema(
    study_key=TEXT, **_DESCRIPTIVE_COLUMN_TYPES, enrollment=INT, created_at=TIMESTAMP
)
CONDITIONS_SCHEMA = build_schema(id=LONG, condition_name=TEXT, created_at=TIMESTAMP)
STUDY_CONDITIONS_SCHEMA = build_schema(study_key=TEXT, condition_id=LONG)

SCHEMAS = {
    "studies": STUDIES_SCHEMA,
    "conditions": CONDITIONS_SCHEMA,
    "study_conditions": STUDY_CONDITIONS_SCHEMA,
    "trials_raw": build_schema(src_row=LONG, **dict.fromkeys(EXPORT_COLUMNS, TEXT)),
    "csv_files": build_schema(file_id=LONG, received_at=TIMESTAMP, body=TEXT),
    "xml_files": build_schema(file_id=LONG, received_at=TIMESTAMP, body=TEXT),
    "api_responses": build_schema(response_id=LONG, fetched_at=TIMESTAMP, body=TEXT),
    "registry_trials": build_schema(
        record_id=LONG,
        registry_id=TEXT,
        brief_title=TEXT,
        org_name=TEXT,
        overall_status=TEXT,
        study_type=TEXT,
        phase=TEXT,
        start_date=DATE,
        completion_date=DATE,
        enrollment=INT,
        contact_name=TEXT,
        contact_email=TEXT,
        contact_phone=TEXT,
        updated_at=TIMESTAMP,
    ),
    "condition_terms": build_schema(term=TEXT, replaced_by=TEXT),
    "study_changes": build_schema(
        change_id=LONG,
        study_key=TEXT,
        change_type=TEXT,
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        changed_by=TEXT,
        **_DESCRIPTIVE_COLUMN_TYPES,
        conditions=TEXT,
    ),
    "removal_requests": build_schema(
        request_id=LONG, study_key=TEXT, condition_id=LONG, requested_at=TIMESTAMP
    ),
    "sponsor_reports": build_schema(
        report_id=LONG, org_name=TEXT, brief_title=TEXT, received_at=TIMESTAMP
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """A snapshot of the warehouse tables: studies, conditions and study-condition links.

    For a reorganized warehouse, ``zoned`` is the same snapshot with the ``ZONE`` column on studies and links.
    """

    studies: DataFrame
    conditions: DataFrame
    links: DataFrame
    zoned: Warehouse | None = None

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> Warehouse:
        """Build a warehouse from a function that reads a table by name."""
        return cls(
            read_table("studies"),
            read_table("conditions"),
            read_table("study_conditions"),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the three tables keyed by table name."""
        return {
            "studies": self.studies,
            "conditions": self.conditions,
            "study_conditions": self.links,
        }

    def named_links(self) -> DataFrame:
        """Return ``study_key`` and ``condition_name`` for every link whose condition exists."""
        return resolve_condition_names(self.links, self.conditions)


def resolve_condition_names(links: DataFrame, conditions: DataFrame) -> DataFrame:
    """Replace each link's ``condition_id`` with its ``condition_name``, dropping links to unknown IDs."""
    name_lookup = conditions.select(
        conditions["id"].alias("condition_id"), "condition_name"
    )
    return links.join(name_lookup, "condition_id").drop("condition_id")
