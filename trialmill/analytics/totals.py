"""Precomputed totals for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.functions.studies import completion_rate, count_status, count_studies

DIMENSIONS = ("study_type", "phase", "org_class", "start_year")


def dashboard_totals(studies: DataFrame) -> DataFrame:
    """Compute study counts, sponsor counts and completion rates for every subset of ``DIMENSIONS``.

    ``rolled_up`` is the grouping ID: one bit set per rolled-up dimension, with the first dimension most significant.
    Studies are pre-aggregated by sponsor, so the cube expands aggregated rows rather than individual studies.
    """
    per_sponsor = (
        studies.withColumn("start_year", F.year("start_date"))
        .groupBy(*DIMENSIONS, "org_name")
        .agg(count_studies(), count_status("COMPLETED"))
    )
    cube = per_sponsor.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("number_of_studies").alias("number_of_studies"),
        F.count_distinct("org_name").alias("organizations"),
        F.sum("completed").alias("completed"),
    )
    return cube.select(
        "rolled_up",
        *DIMENSIONS,
        "number_of_studies",
        "organizations",
        "completed",
        completion_rate(),
    )
