"""Sort orders for warehouse tables, which enable data skipping in place of indexes.

Sorting gives every file, row group and page a narrow min/max range on the sort columns, so Parquet readers
can skip those that cannot match a filter on these columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trialmill.model import Warehouse

# The trailing key prevents skew: studies with a common status or no start date still spread across many files.
STUDY_SORT_COLUMNS = (
    "overall_status",
    "study_type",
    "phase",
    "start_date",
    "study_key",
)


def clustered(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Range-partition ``df`` evenly by ``sort_columns`` and sort within each partition."""
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def apply_warehouse_layout(warehouse: Warehouse) -> Warehouse:
    """Cluster studies for filters on status, type, phase and start date, and conditions for lookups by name."""
    conditions_df = clustered(warehouse.conditions, "condition_name", "id")
    return Warehouse(
        clustered(warehouse.studies, *STUDY_SORT_COLUMNS),
        conditions_df,
        warehouse.links,
    )
