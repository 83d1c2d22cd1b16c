"""Store studies partitioned by start year and sorted within each file, for partition pruning and data skipping."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.sources.store import Snapshot, open_store

TABLE = "studies_by_year"

# Sorting narrows the min/max range of these columns in each row group and page, so filters can skip most of them.
SORT_COLUMNS = ("overall_status", "phase", "study_type", "start_date")


def write_by_year(studies: DataFrame, target: str) -> Snapshot:
    """Overwrite all year partitions at ``target``. Studies without a start date get their own partition."""
    draft = open_store(studies.sparkSession, target).edit()
    draft.drop(TABLE)
    draft.append_partitions(TABLE, _rebalance_by_year(studies), "start_year")
    return draft.commit()


def rewrite_years(
    studies: DataFrame, target: str, years: Collection[int | None]
) -> Snapshot:
    """Overwrite only the partitions for ``years`` with their rows in ``studies``. None selects undated studies."""
    draft = open_store(studies.sparkSession, target).edit()
    in_years = F.coalesce(
        F.year("start_date").isin([year for year in years if year is not None]),
        F.lit(False),
    )
    selected_studies = studies.filter(
        in_years | F.isnull("start_date") if None in years else in_years
    )
    draft.append_partitions(
        TABLE, _rebalance_by_year(selected_studies), "start_year", replacing=years
    )
    return draft.commit()


def read_years(
    spark: SparkSession, target: str, years: Collection[int | None] | None = None
) -> DataFrame:
    """Read studies with their ``start_year``. If ``years`` is given, scan only those partitions."""
    return (
        open_store(spark, target)
        .table(TABLE, years)
        .withColumn("start_year", F.year("start_date"))
    )


def _rebalance_by_year(studies: DataFrame) -> DataFrame:
    """Rebalance by year and sort. Unlike repartitioning, this splits skewed partitions such as the null year."""
    with_year = studies.withColumn("start_year", F.year("start_date"))
    return with_year.hint("rebalance", "start_year").sortWithinPartitions(
        "start_year", *SORT_COLUMNS
    )
