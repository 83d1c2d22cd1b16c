"""Search for studies in the live warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.analytics.views import study_view
from trialmill.functions.dates import date_literal
from trialmill.model import ZONE, Warehouse
from trialmill.operators.pushdown import prefilter_by_keys


@dataclass(frozen=True)
class SearchFilters:
    """Filters combined with AND; None disables a filter. Values must match exactly, and date bounds are inclusive."""

    status: str | None = None
    phase: str | None = None
    study_type: str | None = None
    started_from: date | None = None
    started_until: date | None = None
    condition: str | None = None


def find_studies(warehouse: Warehouse, filters: SearchFilters) -> DataFrame:
    """Return one row per matching study, with all of its conditions.

    Every filter is a simple comparison, which allows predicate pushdown. In a reorganised warehouse, keys matched
    in one table also prune the scan of the next, at the cost of a few small jobs that run eagerly on each call.
    """
    tables = warehouse.zoned or warehouse

    def prune_scan(df: DataFrame, matched_df: DataFrame, *key_cols: str) -> DataFrame:
        for key_col in key_cols if warehouse.zoned else ():
            df = prefilter_by_keys(df, matched_df.select(key_col))
        return df

    studies = tables.studies
    equality_filters = {
        "overall_status": filters.status,
        "phase": filters.phase,
        "study_type": filters.study_type,
    }
    for name, value in equality_filters.items():
        if value is not None:
            studies = studies.filter(F.col(name) == value)
    if filters.started_from:
        studies = studies.filter(
            F.col("start_date") >= date_literal(filters.started_from)
        )
    if filters.started_until:
        studies = studies.filter(
            F.col("start_date") <= date_literal(filters.started_until)
        )
    if filters.condition is not None:
        ids = (
            tables.conditions.filter(F.col("condition_name") == filters.condition)
            .select("id")
            .toDF("condition_id")
        )
        matched_links = prune_scan(tables.links, ids, "condition_id").join(
            ids, "condition_id", "left_semi"
        )
        studies = prune_scan(studies, matched_links, ZONE, "study_key").join(
            matched_links, "study_key", "left_semi"
        )
    links = prune_scan(tables.links, studies, ZONE).join(
        studies, "study_key", "left_semi"
    )
    conditions = prune_scan(
        tables.conditions, links.withColumnRenamed("condition_id", "id"), "id"
    )
    return study_view(Warehouse(studies, conditions, links))
