"""The nine standard reports. Each has a deterministic order, with ties broken by name or key."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.analytics.views import (
    condition_counts,
    register_views,
    with_condition_counts,
)
from trialmill.functions.dates import date_literal, days_until
from trialmill.functions.numbers import percentage, rounded_ratio
from trialmill.functions.studies import (
    completion_rate,
    count_status,
    count_studies,
    empty_field_counts,
)
from trialmill.model import Warehouse
from trialmill.operators.columns import row_count
from trialmill.sources.store import Snapshot, publish


def by_type_and_phase(studies: DataFrame) -> DataFrame:
    """Count studies by type and phase. Null phases are labelled after grouping, so they remain a separate group."""
    return (
        studies.groupBy("study_type", "phase")
        .agg(count_studies(), count_status("COMPLETED"))
        .select(
            "study_type",
            "phase",
            "number_of_studies",
            _percentage_of_total(studies),
            "completed",
            completion_rate(),
        )
        .orderBy(F.desc("number_of_studies"), "study_type", F.asc_nulls_last("phase"))
        .fillna("NOT_SPECIFIED", "phase")
    )


def top_conditions(warehouse: Warehouse, top_n: int = 20) -> DataFrame:
    """Rank condition names by distinct study count. ``completed_studies`` counts links, not distinct studies."""
    completed = warehouse.studies.filter(
        F.col("overall_status") == "COMPLETED"
    ).withColumn("completed", F.lit(1))
    # Resolve condition names first, so one shuffle on study_key serves both the join and the deduplication.
    per_study = (
        warehouse.named_links()
        .join(completed, "study_key", "left")
        .groupBy("condition_name", "study_key")
    )
    ranked = (
        per_study.agg(F.count("completed").alias("completed"))
        .groupBy("condition_name")
        .agg(count_studies(), F.sum("completed").alias("completed_studies"))
        .orderBy(F.desc("number_of_studies"), "condition_name")
        .limit(top_n)
    )
    coverage = _percentage_of_total(warehouse.studies).alias("coverage_percentage")
    return ranked.select(
        "condition_name", "number_of_studies", coverage, "completed_studies"
    )


def by_status(studies: DataFrame, as_of: date) -> DataFrame:
    """Count studies by status, with mean days since start. Null dates are ignored; future dates count as negative."""
    mean_age = rounded_ratio(
        F.sum(days_until(as_of, "start_date")), F.count("start_date"), 1
    )
    return (
        studies.groupBy("overall_status")
        .agg(
            count_studies(),
            F.count("start_date").alias("with_start_date"),
            mean_age.alias("mean_age"),
        )
        .select(
            "overall_status",
            "number_of_studies",
            _percentage_of_total(studies),
            "with_start_date",
            "mean_age",
        )
        .withColumnRenamed("mean_age", "average_days_since_start")
        .orderBy(F.desc("number_of_studies"), "overall_status")
    )


def by_start_year(studies: DataFrame) -> DataFrame:
    """Count studies and their outcomes by start year, latest first. Studies with no start date are excluded."""
    return (
        studies.filter(F.col("start_date").isNotNull())
        .groupBy(F.year("start_date").alias("year"))
        .agg(
            count_studies(),
            *map(count_status, ("COMPLETED", "RECRUITING", "SUSPENDED")),
        )
        .select("*", completion_rate())
        .orderBy(F.desc("year"))
    )


def top_organizations(
    warehouse: Warehouse, top_n: int = 10, min_studies: int = 2, legacy: bool = False
) -> DataFrame:
    """Return the organisations with the most studies.

    ``legacy`` reproduces previously published rankings, which count a study once per condition.
    The top organisations are selected first, so distinct conditions are counted only for their studies.
    """
    studies, weight = warehouse.studies, F.lit(1)
    if legacy:
        studies = with_condition_counts(studies, warehouse.links)
        weight = F.greatest("num_conditions", F.lit(1))
    completed_weight = F.when(F.col("overall_status") == "COMPLETED", weight).otherwise(
        0
    )
    sort_cols = F.desc("number_of_studies"), "org_name"
    top_orgs = (
        studies.groupBy("org_name")
        .agg(
            F.sum(weight).alias("number_of_studies"),
            F.sum(completed_weight).alias("completed"),
        )
        .filter(F.col("number_of_studies") >= min_studies)
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    top_org_studies = warehouse.studies.select("study_key", "org_name").join(
        F.broadcast(top_orgs), "org_name"
    )
    top_org_links = top_org_studies.join(warehouse.links, "study_key").drop("study_key")
    return (
        top_org_links.unionByName(top_orgs, allowMissingColumns=True)
        .groupBy(*top_orgs.columns)
        .agg(F.count_distinct("condition_id").alias("num_unique_conditions"))
        .select(
            "org_name",
            "number_of_studies",
            "num_unique_conditions",
            "completed",
            completion_rate(),
        )
        .orderBy(*sort_cols)
        .limit(top_n)
    )


def conditions_per_study(warehouse: Warehouse) -> DataFrame:
    """Count studies by their number of conditions, including studies with none."""
    return (
        with_condition_counts(warehouse.studies, warehouse.links)
        .groupBy("num_conditions")
        .agg(count_studies())
        .select("*", _percentage_of_total(warehouse.studies))
        .orderBy("num_conditions")
    )


def oldest_studies(warehouse: Warehouse, as_of: date, top_n: int = 10) -> DataFrame:
    """Return the oldest studies by start date. The limit precedes the join, so only their links are counted."""
    sort_cols = "start_date", "study_key"
    oldest = (
        warehouse.studies.filter(F.col("start_date").isNotNull())
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    counts = condition_counts(
        warehouse.links.join(F.broadcast(oldest), "study_key", "left_semi")
    )
    return (
        oldest.join(F.broadcast(counts), "study_key", "left")
        .select(
            "study_key",
            "brief_title",
            "org_name",
            "start_date",
            days_until(as_of, "start_date").alias("duration_days"),
            "overall_status",
            F.coalesce("num_conditions", F.lit(0)).alias("number_of_conditions"),
        )
        .orderBy(*sort_cols)
    )


def missing_field_profile(studies: DataFrame) -> DataFrame:
    """Return one row with missing-value counts for critical fields and the share of studies with no nulls in them."""
    is_complete = (
        F.isnotnull("brief_title")
        & F.isnotnull("org_name")
        & F.isnotnull("overall_status")
        & F.isnotnull("start_date")
    )
    return studies.agg(
        F.count("*").alias("total_studies"),
        *empty_field_counts(),
        F.count_if(F.isnull("phase")).alias("empty_phases"),
        percentage(F.count_if(is_complete), F.count("*")).alias("average_completeness"),
    )


def executive_summary(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return seven key counts as ``metric`` and ``value`` rows. Five of them share a single scan of the studies."""
    by_organization = warehouse.studies.groupBy("org_name").agg(
        count_studies(),
        count_status("COMPLETED"),
        count_status("RECRUITING"),
        F.count_if(F.col("start_date") > date_literal(as_of)).alias("future"),
    )
    unlinked_studies = warehouse.studies.join(
        warehouse.links.select("study_key").distinct(), "study_key", "left_anti"
    )
    metrics = {
        "Total Studies": F.sum("number_of_studies"),
        "Completed Studies": F.sum("completed"),
        "Studies Recruiting": F.sum("recruiting"),
        "Unique Conditions": row_count(warehouse.conditions.select("id").distinct()),
        "Studies with No Assigned Conditions": row_count(unlinked_studies),
        "Participating Organizations": F.count("org_name"),
        "Studies with Future Dates (Anomaly)": F.sum("future"),
    }
    totals = by_organization.agg(
        *[F.coalesce(value, F.lit(0)).alias(name) for name, value in metrics.items()]
    )
    return totals.unpivot([], list(metrics), "metric", "value")


def standard_reports(
    warehouse: Warehouse, as_of: date, legacy: bool = False
) -> dict[str, DataFrame]:
    """Return all nine reports, keyed by name."""
    return {
        "studies_by_type_and_phase": by_type_and_phase(warehouse.studies),
        "top_conditions": top_conditions(warehouse),
        "studies_by_status": by_status(warehouse.studies, as_of),
        "studies_by_start_year": by_start_year(warehouse.studies),
        "top_organizations": top_organizations(warehouse, legacy=legacy),
        "conditions_per_study": conditions_per_study(warehouse),
        "oldest_studies": oldest_studies(warehouse, as_of),
        "missing_field_profile": missing_field_profile(warehouse.studies),
        "executive_summary": executive_summary(warehouse, as_of),
    }


def export_reports(
    warehouse: Warehouse, as_of: date, target: str, legacy: bool = False
) -> Snapshot:
    """Publish the nine reports as CSV, replacing the previous export, and register the warehouse temp views."""
    register_views(warehouse)
    reports = standard_reports(warehouse, as_of, legacy)
    return publish(
        target, reports, as_csv=True, as_of=as_of.isoformat(), reports=list(reports)
    )


def _percentage_of_total(studies: DataFrame) -> Column:
    return percentage("number_of_studies", row_count(studies)).alias("percentage")
