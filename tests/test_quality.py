"""Tests for the standard data quality checks and constraints, covering passing and failing cases."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tests.worked_export import RECORDS, write_export
from trialmill.loading.warehouse import load_csv
from trialmill.model import REPORT_DATE, Warehouse
from trialmill.quality.checks import (
    REPORT_TABLE,
    QualityCheck,
    run_checks,
    build_standard_checks,
)
from trialmill.quality.rules import find_warehouse_violations


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    """Return a valid warehouse containing one study with two conditions."""
    tmp_dir = tmp_path_factory.mktemp("sound")
    return Warehouse.read(
        load_csv(
            spark,
            write_export(tmp_dir / "export.csv", RECORDS[:1]),
            str(tmp_dir / "store"),
        ).table
    )


def override_columns(df, **values):
    return df.withColumns(
        {
            name: F.lit(value).cast(df.schema[name].dataType)
            for name, value in values.items()
        }
    )


def get_check_statuses(report):
    return dict(rows_of(report.table(REPORT_TABLE).select("check_id", "status")))


def test_valid_warehouse_passes_all_checks(sound, target):
    report = run_checks(sound, build_standard_checks(REPORT_DATE), target)
    assert get_check_statuses(report) == dict.fromkeys(range(7), "OK")
    assert report.table(REPORT_TABLE).dropna(subset="generated_at").count() == 15
    assert find_warehouse_violations(sound).isEmpty()


def test_check_errors_are_recorded_and_remaining_checks_run(sound, target):
    analysis_error_check = QualityCheck(
        7, "typo", lambda warehouse: warehouse.studies.select("no_such_column")
    )
    runtime_error_check = QualityCheck(
        8,
        "crash",
        lambda warehouse: warehouse.studies.select(F.raise_error("lost the disk")),
    )
    report = run_checks(
        sound,
        [
            analysis_error_check,
            runtime_error_check,
            *build_standard_checks(REPORT_DATE),
        ],
        target,
    )
    assert get_check_statuses(report) == {
        0: "FAIL",
        **dict.fromkeys(range(1, 7), "OK"),
        7: "ERROR",
        8: "ERROR",
    }
    assert (
        "lost the disk"
        in report.table(REPORT_TABLE).filter("check_id = 8").first().message
    )


def test_detects_violations_of_every_constraint(sound):
    invalid_studies_df = override_columns(
        sound.studies,
        study_key="k",
        brief_title=None,
        overall_status="FOO",
        org_class="x" * 51,
    )
    invalid_warehouse = Warehouse(
        sound.studies.union(sound.studies).union(invalid_studies_df),
        sound.conditions.union(override_columns(sound.conditions, id=9)).union(
            override_columns(sound.conditions, condition_name=None)
        ),
        sound.links.union(
            override_columns(sound.links, study_key="absent", condition_id=999)
        ),
    )
    assert set(
        find_warehouse_violations(invalid_warehouse)
        .toArrow()["constraint_name"]
        .to_pylist()
    ) == {
        "studies.study_key:primary_key",
        "studies.brief_title:not_null",
        "studies.overall_status:domain",
        "studies.org_class:length",
        "conditions.id:primary_key",
        "conditions.condition_name:unique",
        "conditions.condition_name:not_null",
        "study_conditions:primary_key",
        "study_conditions.study_key:foreign_key",
        "study_conditions.condition_id:foreign_key",
    }
