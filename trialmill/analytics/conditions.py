"""Condition co-occurrence, yearly trends and summaries. IDs with the same name are treated as one condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialmill.functions.numbers import percentage
from trialmill.functions.studies import count_status, count_studies
from trialmill.model import Warehouse
from trialmill.operators.columns import row_count
from trialmill.operators.cooccurrence import find_frequent_pairs


def condition_pairs(warehouse: Warehouse) -> DataFrame:
    """Return condition pairs that co-occur in at least two studies, with ``lift`` (observed / expected by chance)."""
    links_df = warehouse.named_links().join(
        warehouse.studies.select("study_key"), "study_key"
    )
    pairs_df = find_frequent_pairs(
        links_df.select(
            F.col("study_key").alias("basket"), F.col("condition_name").alias("item")
        )
    )
    pairs_df = pairs_df.toDF(
        "condition_a", "condition_b", "together", "studies_a", "studies_b"
    )
    support_product = F.col("studies_a").cast("double") * F.col("studies_b")
    return pairs_df.withColumn(
        "lift",
        F.col("together").cast("double")
        * row_count(warehouse.studies)
        / support_product,
    )


def top_conditions_by_year(warehouse: Warehouse, top: int = 5) -> DataFrame:
    """Return the top conditions by study count for each start year, with their previous-year counts."""
    study_years_df = warehouse.studies.filter(F.isnotnull("start_date")).select(
        "study_key", F.year("start_date").alias("year")
    )
    counts_df = (
        _join_condition_names(warehouse, study_years_df)
        .groupBy("year", "condition_name")
        .agg(count_studies())
    )
    previous_year_window = (
        Window.partitionBy("condition_name").orderBy("year").rangeBetween(-1, -1)
    )
    rank_window = Window.partitionBy("year").orderBy(
        F.desc("number_of_studies"), "condition_name"
    )
    top_conditions_df = (
        counts_df.withColumn(
            "previous", F.sum("number_of_studies").over(previous_year_window)
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
    )
    return top_conditions_df.join(
        F.broadcast(study_years_df.groupBy("year").count()), "year"
    ).select(
        "year",
        "place",
        "condition_name",
        "number_of_studies",
        F.coalesce("previous", F.lit(0)).alias("previous_year_studies"),
        percentage("number_of_studies", "count").alias("coverage_percentage"),
    )


def condition_summary(warehouse: Warehouse) -> DataFrame:
    """Return study, status and sponsor counts and the start date range per condition, including unused ones."""
    studies_df = warehouse.studies.select(
        "study_key", "org_name", "overall_status", "start_date"
    )
    all_conditions_df = warehouse.conditions.select("condition_name")
    return (
        _join_condition_names(warehouse, studies_df)
        .unionByName(all_conditions_df, allowMissingColumns=True)
        .groupBy("condition_name")
        .agg(
            F.count("study_key").alias("number_of_studies"),
            count_status("COMPLETED"),
            count_status("RECRUITING"),
            F.count_distinct("org_name").alias("organizations"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )


def _join_condition_names(warehouse: Warehouse, studies_df: DataFrame) -> DataFrame:
    """Join ``studies_df`` to its conditions, returning one row per study and distinct ``condition_name``."""
    return warehouse.named_links().distinct().join(studies_df, "study_key")
