"""Views that join studies to their conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.model import Warehouse

STUDY_VIEW = "v_studies_with_conditions"


def condition_counts(links: DataFrame) -> DataFrame:
    """Return ``num_conditions`` for each ``study_key`` in ``links``."""
    return links.groupBy("study_key").agg(F.count("*").alias("num_conditions"))


def with_condition_counts(studies: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``num_conditions``, defaulting to 0 for studies without links."""
    return studies.join(condition_counts(links), "study_key", "left").fillna(
        0, "num_conditions"
    )


def with_condition_lists(warehouse: Warehouse, distinct: bool = False) -> DataFrame:
    """Add ``conditions_list`` to each study: its sorted condition names joined by ' | ', or null if it has none.

    A name linked to a study through several ids appears once per id, unless ``distinct`` is set.
    """
    joined_names = F.array_join(
        F.sort_array((F.collect_set if distinct else F.collect_list)("condition_name")),
        " | ",
    )
    condition_lists = (
        warehouse.named_links()
        .groupBy("study_key")
        .agg(joined_names.alias("conditions_list"))
    )
    return warehouse.studies.join(condition_lists, "study_key", "left")


def study_view(warehouse: Warehouse) -> DataFrame:
    """Select the study columns shown on dashboards."""
    return with_condition_lists(warehouse).select(
        "study_key",
        "brief_title",
        "overall_status",
        "phase",
        "study_type",
        "start_date",
        "conditions_list",
    )


def register_views(warehouse: Warehouse) -> None:
    """Register the three warehouse tables and ``v_studies_with_conditions`` as temp views for ``spark.sql``."""
    for name, df in (warehouse.tables() | {STUDY_VIEW: study_view(warehouse)}).items():
        df.createOrReplaceTempView(name)
