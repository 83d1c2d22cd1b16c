"""Named data quality queries over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trialmill.model import REPORT_DATE
from trialmill.quality.checks import REPORT_TABLE, run_checks, build_standard_checks
from trialmill.quality.rules import find_warehouse_violations
from trialmill.sources.scratch import new_scratch_path
from trialmill.sources.tables import read_table, read_warehouse, store_result


def quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Run the six standard checks, store the report, and return its metrics and overall status."""
    report = run_checks(
        read_warehouse(spark, data_dir),
        build_standard_checks(as_of),
        target or new_scratch_path(spark, "quality"),
    )
    return report.table(REPORT_TABLE).select("check_id", "metric", "value", "status")


def quality_report_as_coded(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    target: str | None = None,
) -> DataFrame:
    """Run the quality report with legacy condition counts, for reconciliation with previously issued reports."""
    checks = build_standard_checks(as_of, legacy=True)
    report = run_checks(
        read_warehouse(spark, data_dir),
        checks,
        target or new_scratch_path(spark, "quality"),
    )
    return report.table(REPORT_TABLE).select("check_id", "metric", "value", "status")


def warehouse_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all key, not-null, status and length constraint violations in the stored warehouse."""
    return find_warehouse_violations(read_warehouse(spark, data_dir))
