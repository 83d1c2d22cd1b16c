"""Reports that require registry data: interventions, locations, durations and activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialmill.functions.dates import date_literal
from trialmill.functions.numbers import percentage, rounded_ratio
from trialmill.functions.studies import completion_rate, count_status, count_studies
from trialmill.functions.text import fold
from trialmill.sources.scratch import materialize_with_counts


def intervention_completion_rates(
    entries: DataFrame, min_studies: int = 2
) -> DataFrame:
    """Return the completion rate per intervention, highest first. Expects one API entry per study."""
    interventions = F.array_distinct(_normalize_names("interventions"))
    return (
        entries.select(F.explode(interventions).alias("intervention"), "overall_status")
        .groupBy("intervention")
        .agg(count_studies(), count_status("COMPLETED"))
        .filter(F.col("number_of_studies") >= min_studies)
        .select("*", completion_rate())
        .orderBy(F.desc("completion_rate"), F.desc("number_of_studies"), "intervention")
    )


def studies_by_country(entries: DataFrame) -> DataFrame:
    """Count studies and sites per country (null for studies with no site). Expects one API entry per study."""
    sites = entries.select(
        "registry_id",
        "overall_status",
        F.posexplode_outer(_normalize_names("countries")).alias("site_no", "country"),
    )
    per_study_country = sites.groupBy("registry_id", "overall_status", "country").agg(
        F.count("country").alias("sites"),
        (F.coalesce(F.min("site_no"), F.lit(0)) == 0).alias("listed_first"),
    )
    per_country = per_study_country.groupBy("country").agg(
        count_studies(),
        F.sum("sites").alias("sites"),
        count_status("RECRUITING"),
        F.count_if("listed_first").alias("listed_first"),
    )
    # Each study has exactly one listed_first row, so the sum gives the study count without reparsing the responses.
    per_country, totals = materialize_with_counts(
        per_country, "countries", studies=F.sum("listed_first")
    )
    pct_of_total = percentage("number_of_studies", F.lit(totals["studies"]))
    return per_country.drop("listed_first").withColumn("percentage", pct_of_total)


def study_durations(records: DataFrame) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and maximum duration of completed studies by type and phase.

    Percentiles come from a histogram of durations in days, whose size is bounded by the date range, not the row count.
    """
    group_cols = "study_type", "phase"
    histogram = (
        records.withColumn("days", F.datediff("completion_date", "start_date"))
        .filter((F.col("overall_status") == "COMPLETED") & (F.col("days") >= 0))
        .groupBy(*group_cols, "days")
        .count()
    )
    duration_window = Window.partitionBy(*group_cols).orderBy("days")
    group_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(duration_window),
            "of": F.sum("count").over(group_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("of") * percent, F.col("days"))
        )

    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("number_of_studies"),
        rounded_ratio(F.sum(F.col("days") * F.col("count")), F.sum("count"), 1).alias(
            "average_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def active_studies_by_month(records: DataFrame, as_of: date) -> DataFrame:
    """Count started, ended and active studies for every month up to ``as_of``.

    Each study explodes into a start and an end event rather than one row per month. Events are aggregated first,
    so the window functions process at most one row per calendar month.
    """
    start = F.col("start_date")
    end = F.col("completion_date")
    month = F.col("month")
    last_month = F.trunc(date_literal(as_of), "month")
    events = (
        records.filter((start <= date_literal(as_of)) & (end.isNull() | (end >= start)))
        .select(
            F.posexplode(F.array(F.trunc(start, "month"), F.trunc(end, "month"))).alias(
                "is_end", "month"
            )
        )
        .filter(month <= last_month)
        .groupBy(month)
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended")
        )
    )
    month_window = Window.orderBy(month)
    gap_end = F.coalesce(F.add_months(F.lead(month).over(month_window), -1), last_month)
    active_at_month_end = F.sum(F.col("started") - F.col("ended")).over(month_window)
    months = events.withColumns(
        {"until": gap_end, "left_running": active_at_month_end}
    ).select(
        "*",
        F.explode(
            F.sequence(F.lit(0), F.months_between("until", month).cast("int"))
        ).alias("later"),
    )
    started, ended = (
        F.when(F.col("later") == 0, F.col(name)).otherwise(0)
        for name in ("started", "ended")
    )
    return months.select(
        F.add_months(month, F.col("later")).alias("month_start"),
        started.alias("started"),
        ended.alias("ended"),
        (F.col("left_running") + ended).alias("active"),
    )


def _normalize_names(array_col: str) -> Column:
    return F.filter(F.transform(array_col, fold), lambda name: name != "")
