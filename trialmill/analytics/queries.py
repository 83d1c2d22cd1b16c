"""Named report queries over a data directory."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.analytics import (
    conditions,
    estimates,
    registry,
    reports,
    summary,
    totals,
)
from trialmill.analytics.views import STUDY_VIEW, study_view
from trialmill.ingest.api import get_latest_entries
from trialmill.ingest.registry import get_latest_records
from trialmill.loading.export import extract_condition_mentions
from trialmill.model import REPORT_DATE
from trialmill.sources.catalog import publish_named_table
from trialmill.sources.scratch import new_scratch_path
from trialmill.sources.store import open_store, publish
from trialmill.sources.tables import read_table, read_warehouse

# Column summed for each report's control total, which recipients use to verify it. Defaults to number_of_studies.
_CONTROL_COLUMNS = {
    "oldest_studies": "number_of_conditions",
    "missing_field_profile": "total_studies",
    "executive_summary": "value",
}


def studies_by_type_and_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies by type and phase, with each group's share and completion rate."""
    return reports.by_type_and_phase(read_table(spark, data_dir, "studies"))


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty most studied conditions."""
    return reports.top_conditions(read_warehouse(spark, data_dir))


def studies_by_status(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count studies by status, with the average number of days since they started."""
    return reports.by_status(read_table(spark, data_dir, "studies"), as_of)


def studies_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies and their outcomes by start year."""
    return reports.by_start_year(read_table(spark, data_dir, "studies"))


def top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten organisations with the most studies."""
    return reports.top_organizations(read_warehouse(spark, data_dir))


def top_organizations_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisations using the legacy logic, which counts a study once per condition."""
    return reports.top_organizations(read_warehouse(spark, data_dir), legacy=True)


def conditions_per_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies by their number of conditions."""
    return reports.conditions_per_study(read_warehouse(spark, data_dir))


def oldest_studies(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List the ten studies with the earliest start dates."""
    return reports.oldest_studies(read_warehouse(spark, data_dir), as_of)


def missing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of critical study fields."""
    return reports.missing_field_profile(read_table(spark, data_dir, "studies"))


def executive_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the seven key warehouse metrics."""
    return reports.executive_summary(read_warehouse(spark, data_dir), as_of)


def studies_with_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every study with its concatenated condition names, and register the result as a temp view."""
    view = study_view(read_warehouse(spark, data_dir))
    view.createOrReplaceTempView(STUDY_VIEW)
    return view


def analytics_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Export the nine reports as CSV, then read them back and return each file's row count and control total."""
    export = reports.export_reports(
        read_warehouse(spark, data_dir),
        as_of,
        target or new_scratch_path(spark, "reports"),
    )
    control_dfs = [
        export.table(name).select(
            F.col(_CONTROL_COLUMNS.get(name, "number_of_studies")).alias(name)
        )
        for name in export.notes["reports"]
    ]
    control_aggs = [
        F.struct(
            F.lit(name).alias("report"),
            F.count(name).alias("row_count"),
            F.sum(name).alias("total"),
        )
        for name in export.notes["reports"]
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), control_dfs
    )
    return (
        combined_df.agg(F.array(*control_aggs).alias("controls"))
        .select(F.inline("controls"))
        .fillna(0)
    )


def intervention_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank interventions by study completion rate."""
    entries = get_latest_entries(
        read_table(spark, data_dir, "api_responses"),
        ["overall_status", "interventions"],
    )
    return registry.intervention_completion_rates(entries)


def studies_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies and their sites by country."""
    entries = get_latest_entries(
        read_table(spark, data_dir, "api_responses"), ["overall_status", "countries"]
    )
    return registry.studies_by_country(entries)


def study_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for completed studies by type and phase."""
    columns = ["overall_status", "study_type", "phase", "start_date", "completion_date"]
    return registry.study_durations(
        get_latest_records(read_table(spark, data_dir, "registry_trials"), columns)
    )


def active_studies_by_month(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the studies that started, ended and were active in each month."""
    records = get_latest_records(
        read_table(spark, data_dir, "registry_trials"),
        ["start_date", "completion_date"],
    )
    return registry.active_studies_by_month(records, as_of)


def condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring conditions, which reveal related illnesses and incorrectly split names."""
    return conditions.condition_pairs(read_warehouse(spark, data_dir))


def top_conditions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most studied conditions of each start year."""
    return conditions.top_conditions_by_year(read_warehouse(spark, data_dir))


def materialize_condition_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ``condition_summary`` table, sorted by name so that a lookup reads one row group."""
    summary_df = conditions.condition_summary(read_warehouse(spark, data_dir)).orderBy(
        "condition_name"
    )
    return publish_named_table(
        summary_df,
        "condition_summary",
        target or new_scratch_path(spark, "condition-summary"),
    )


def refresh_condition_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored condition summary, recomputing only the conditions affected by changes."""
    target = target or new_scratch_path(spark, "condition-summary")
    if summary.TOUCHED not in open_store(spark, target).names:
        summary.store_summary(read_warehouse(spark, data_dir), target)
    snapshot = summary.refresh_summary(
        read_table(spark, data_dir, "study_changes"), target
    )
    touched_names = snapshot.table(summary.TOUCHED).withColumn("touched", F.lit(True))
    return (
        snapshot.table(summary.SUMMARY)
        .join(touched_names, "condition_name", "left")
        .fillna(False, "touched")
    )


def dashboard_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the ``dashboard_totals`` table: counts for each combination of type, phase, sponsor class and year."""
    cube = totals.dashboard_totals(
        read_table(spark, data_dir, "studies")
    ).sortWithinPartitions("rolled_up")
    return publish_named_table(
        cube, "dashboard_totals", target or new_scratch_path(spark, "dashboard-totals")
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store one sketch per start year, and estimate distinct organisations and conditions from them."""
    sketches = estimates.yearly_sketches(read_warehouse(spark, data_dir))
    snapshot = publish(
        target or new_scratch_path(spark, "sketches"), {"yearly_sketches": sketches}
    )
    return estimates.distinct_counts_by_period(snapshot.table("yearly_sketches"))


def approx_study_age_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate study age quantiles per status, which are less sensitive to outlier dates than the mean."""
    return estimates.age_quantiles(read_table(spark, data_dir, "studies"), as_of)


def approx_frequent_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent conditions in a raw export before it is loaded."""
    return estimates.frequent_conditions(
        extract_condition_mentions(read_table(spark, data_dir, "trials_raw"))
    )
