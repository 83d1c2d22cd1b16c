"""Trial records from an external database, where studies are keyed by registry id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialmill.functions.text import recode
from trialmill.loading.export import STATUS_RECODES
from trialmill.model import SCHEMAS
from trialmill.operators.columns import conform_to_schema, require_columns
from trialmill.operators.constraints import broken_rules, not_null
from trialmill.operators.dedup import keep_last
from trialmill.quality.rules import build_study_rules
from trialmill.sources.store import Snapshot, open_store

# Sort key that orders records from oldest to newest. A null updated_at sorts as oldest.
RECORD_ORDER = ("updated_at", "record_id")

CONTACT_COLUMNS = ("contact_name", "contact_email", "contact_phone")

RECORD_SCHEMA = StructType(
    [
        column
        for column in SCHEMAS["registry_trials"]
        if column.name not in CONTACT_COLUMNS
    ]
)

# Excludes the contact columns so that PII never leaves the source database.
DEFAULT_QUERY = f"SELECT {', '.join(RECORD_SCHEMA.names)} FROM registry_trials"


def get_latest_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest record for each ``registry_id``."""
    keyed_records = records.dropna(subset="registry_id").select(
        "registry_id", *RECORD_ORDER, *columns
    )
    return keep_last(keyed_records, ["registry_id"], RECORD_ORDER).select(
        "registry_id", *columns
    )
