"""The six standard data quality checks for a warehouse, and the report that stores their results."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.analytics.views import condition_counts, with_condition_counts
from trialmill.functions.dates import date_literal, timestamp_ntz_literal, utc_now
from trialmill.functions.studies import empty_field_counts
from trialmill.model import MAX_PLAUSIBLE_CONDITIONS, Warehouse
from trialmill.operators.constraints import find_foreign_key_violations
from trialmill.operators.dedup import find_duplicate_keys
from trialmill.quality import findings
from trialmill.session import run_concurrently, small_table
from trialmill.sources.store import Transaction, Snapshot, open_store

log = logging.getLogger(__name__)

REPORT_TABLE = "quality_report"
OK, FAIL, ERROR = "OK", "FAIL", "ERROR"

_REPORT_SCHEMA = "check_id int, check_name string, metric string, value bigint, issues bigint, status string, message string"


@dataclass(frozen=True)
class QualityCheck:
    """A check whose ``measure`` returns one row of counts. It fails if any count not listed in ``context`` is nonzero.

    ``details`` defines tables of failing rows, which are stored with the report.
    """

    check_id: int
    name: str
    measure: Callable[[Warehouse], DataFrame]
    advice: str = ""
    context: Collection[str] = ()
    details: Mapping[str, Callable[[Warehouse], DataFrame]] = field(
        default_factory=dict
    )


@dataclass(frozen=True)
class _CheckResult:
    check_id: int
    name: str
    counts: Mapping[str, int | None]
    issues: int | None
    message: str | None = None

    @property
    def status(self) -> str:
        if self.issues is None:
            return ERROR
        return FAIL if self.issues else OK

    def rows(self) -> list[tuple]:
        return [
            (
                self.check_id,
                self.name,
                metric,
                value,
                self.issues,
                self.status,
                self.message,
            )
            for metric, value in self.counts.items()
        ]


def count_duplicate_keys(
    rows: DataFrame, key_cols: Sequence[str], metric: str
) -> DataFrame:
    """Count the distinct values of ``key_cols`` that occur in more than one row."""
    return find_duplicate_keys(rows, key_cols).agg(F.count("*").alias(metric))


def count_orphans(warehouse: Warehouse) -> DataFrame:
    """Count the distinct condition ids and study keys in the link table that have no parent row."""
    orphan_conditions_df = find_foreign_key_violations(
        warehouse.links, "condition_id", warehouse.conditions, "id"
    )
    orphan_studies_df = find_foreign_key_violations(
        warehouse.links, "study_key", warehouse.studies, "study_key"
    )
    return orphan_conditions_df.unionByName(
        orphan_studies_df, allowMissingColumns=True
    ).agg(
        F.count("condition_id").alias("orphan_conditions"),
        F.count("study_key").alias("orphan_studies"),
    )


def count_suspect_dates(
    rows: DataFrame, column: str, as_of: date, recent_year: int = 2026
) -> DataFrame:
    """Count null dates, dates after ``as_of``, and dates in or after ``recent_year``."""
    date_col = F.col(column)
    recent_predicates = {f"year_{recent_year}_plus": F.year(date_col) >= recent_year}
    return _count_where(
        rows,
        nulls=date_col.isNull(),
        future=date_col > date_literal(as_of),
        **recent_predicates,
    )


def count_condition_outliers(
    warehouse: Warehouse,
    most: int = MAX_PLAUSIBLE_CONDITIONS,
    linked_only: bool = False,
) -> DataFrame:
    """Count the studies with no conditions and those with more than ``most``.

    ``linked_only`` reproduces the legacy report, which read only the link table: it could never
    detect a study without conditions, and it reported the number of linked keys as ``total_studies``.
    """
    num_conditions = F.col("num_conditions")
    outlier_predicates = {
        "no_conditions": num_conditions == 0,
        "many_conditions": num_conditions > most,
    }
    if linked_only:
        return _count_where(
            condition_counts(warehouse.links),
            **outlier_predicates,
            total_studies=F.lit(True),
        )
    return _count_where(
        with_condition_counts(warehouse.studies, warehouse.links), **outlier_predicates
    )


def build_standard_checks(as_of: date, legacy: bool = False) -> list[QualityCheck]:
    """Build the checks that run after every load. ``legacy`` counts conditions as the legacy report did."""
    get_duplicate_groups = cache(findings.duplicate_groups)

    def get_largest_groups(warehouse: Warehouse) -> DataFrame:
        return findings.largest_duplicate_groups(
            warehouse.studies, groups=get_duplicate_groups(warehouse.studies)
        )

    return [
        QualityCheck(
            1,
            "unique condition names",
            lambda warehouse: count_duplicate_keys(
                warehouse.conditions, ["condition_name"], "duplicate_names"
            ),
            "Merge the ids listed in duplicate_condition_names.",
            details={
                "duplicate_condition_names": lambda warehouse: findings.duplicate_names(
                    warehouse.conditions
                )
            },
        ),
        QualityCheck(
            2,
            "referential integrity",
            count_orphans,
            "Repair or remove the links listed by orphan_links.",
        ),
        QualityCheck(
            3,
            "required fields",
            lambda warehouse: warehouse.studies.agg(
                F.count("*").alias("total"), *empty_field_counts()
            ),
            "Fill the gaps from the registry, or ask the sponsors listed by quality_by_organization.",
            context=["total"],
        ),
        QualityCheck(
            4,
            "start dates",
            lambda warehouse: count_suspect_dates(
                warehouse.studies, "start_date", as_of
            ),
            "Review the studies listed by suspect_start_dates.",
            context=["year_2026_plus"],
        ),
        QualityCheck(
            5,
            "conditions per study",
            partial(count_condition_outliers, linked_only=legacy),
            "See how the lists of the studies in condition_count_outliers were split.",
            context=["total_studies"],
        ),
        QualityCheck(
            6,
            "repeated registrations",
            lambda warehouse: get_duplicate_groups(warehouse.studies).agg(
                F.count("*").alias("num_duplicate_groups")
            ),
            "Choose a survivor rule, or keep the registrations as numbered versions.",
            details={"top_duplicate_groups": get_largest_groups},
        ),
    ]


def run_checks(
    warehouse: Warehouse, checks: Sequence[QualityCheck], target: str
) -> Snapshot:
    """Run ``checks`` concurrently and publish ``quality_report`` and their detail tables to ``target``.

    A check that raises is recorded as ERROR and does not stop the others. Check 0 holds the overall result.
    """
    spark = warehouse.studies.sparkSession
    transaction = open_store(spark, target).edit()
    results = run_concurrently(
        spark, *[partial(_run_check, check, warehouse, transaction) for check in checks]
    )
    num_failed = sum(result.status != OK for result in results)
    overall_result = _CheckResult(
        0, "verdict", {"failed_checks": num_failed}, num_failed
    )
    rows = [row for result in (overall_result, *results) for row in result.rows()]
    transaction.write(
        REPORT_TABLE,
        small_table(spark, rows, _REPORT_SCHEMA).withColumn(
            "generated_at", timestamp_ntz_literal(utc_now())
        ),
    )
    log.log(
        logging.WARNING if num_failed else logging.INFO,
        "%d of %d quality checks failed",
        num_failed,
        len(checks),
    )
    return transaction.commit(verdict=overall_result.status, failed_checks=num_failed)


def _run_check(
    check: QualityCheck, warehouse: Warehouse, draft: Transaction
) -> _CheckResult:
    draft.drop(*check.details)
    try:
        detail_tables = {
            name: build_table(warehouse) for name, build_table in check.details.items()
        }
        metrics_row, _ = run_concurrently(
            draft.spark,
            check.measure(warehouse).first,
            partial(draft.write_all, detail_tables),
        )
    except Exception as error:
        log.exception("quality check %d (%s) could not run", check.check_id, check.name)
        return _CheckResult(
            check.check_id, check.name, {"error": None}, None, str(error)
        )
    counts = metrics_row.asDict()
    num_issues = sum(
        value or 0 for metric, value in counts.items() if metric not in check.context
    )
    return _CheckResult(
        check.check_id,
        check.name,
        counts,
        num_issues,
        check.advice if num_issues else None,
    )


def _count_where(rows: DataFrame, **conditions: Column) -> DataFrame:
    return rows.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
