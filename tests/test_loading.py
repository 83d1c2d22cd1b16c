"""Tests for full and incremental loads against hand-computed expected results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows_of
from tests.worked_export import HEADER, RECORDS, UNKNOWN_STATUS_RECORD, write_export
from trialmill.loading import incremental
from trialmill.loading.export import LEGACY_RULES, STANDARD_RULES, get_accepted_studies
from trialmill.loading.prototype import load_prototype_csv, build_prototype_view
from trialmill.loading.warehouse import (
    WarehouseRefresh,
    StagedExport,
    create_warehouse,
    load_csv,
    open_warehouse,
    refresh_warehouse,
)
from trialmill.model import SCHEMAS, Warehouse
from trialmill.operators.constraints import ConstraintError
from trialmill.sources.csv_io import read_export
from trialmill.sources.store import open_store

EXPECTED_RESULTS = {
    "standard": {
        "rows": [7, 15, 17],
        "delta_status": "APPROVED_FOR_MARKETING",
        "top_condition": ("gout", 3, 42.86, 2),
        "organizations": [("Org A", 2), ("Org B", 2), ("Org C", 2)],
        "histogram": [(0, 2), (1, 2), (2, 2), (11, 1)],
        "profile": (7, 0, 0, 0, 2, 3, 71.43),
        "summary": [7, 2, 2, 15, 2, 4, 1],
        "duplicates": ("Alpha", "Org A", 2, 2),
    },
    "legacy": {
        "rows": [6, 15, 16],
        "delta_status": "AVAILABLE",
        "top_condition": ("gout", 2, 33.33, 2),
        "organizations": [("Org D", 11), ("Org A", 3), ("Org B", 2), ("Org C", 2)],
        "histogram": [(0, 2), (1, 1), (2, 2), (11, 1)],
        "profile": (6, 0, 0, 0, 3, 6, 50.0),
        "summary": [6, 2, 1, 15, 2, 4, 1],
        "duplicates": ("Alpha", "Org A", 2, 1),
    },
}


@pytest.fixture
def source(tmp_path):
    """Return a factory that writes a CSV export and returns its path."""
    return lambda *args: write_export(
        tmp_path / f"export-{len(list(tmp_path.iterdir()))}.csv", *args
    )


def test_load_applies_schema_records_audit_metadata_and_quarantines_invalid_rows(
    spark, source, target, caplog
):
    valid_duplicate = UNKNOWN_STATUS_RECORD.replace("FOO", "COMPLETED")
    extra_field_record = "Eta,,Org E,COMPLETED,X,,,,surplus"
    snapshot = load_csv(
        spark,
        source([*RECORDS, UNKNOWN_STATUS_RECORD, valid_duplicate, extra_field_record]),
        target,
    )
    warehouse = Warehouse.read(snapshot.table)
    assert all(df.schema == SCHEMAS[name] for name, df in warehouse.tables().items())
    timestamps_df = (
        warehouse.studies.select("created_at")
        .union(warehouse.conditions.select("created_at"))
        .distinct()
    )
    assert (
        timestamps_df.dropna().count() == timestamps_df.count() == 1
        and warehouse.studies.dropna(subset="enrollment").isEmpty()
    )
    assert snapshot.notes["load"] == dict(
        rows_read=11, rows_unique=9, rows_filtered=0, rows_rejected=2, rows_accepted=7
    )
    rejected_df = snapshot.table("rejected_rows").select("brief_title", "broken_rules")
    assert_rows(
        rejected_df,
        [("Zeta", "overall_status:domain"), ("Eta", "record:too_many_fields")],
    )
    assert "1 rows have an unexpected overall_status ('FOO': 1)" in caplog.text


def test_failed_and_interrupted_loads_leave_warehouse_unchanged_and_rerun_is_idempotent(
    spark, source, target
):
    load_csv(spark, source(RECORDS[:1]), target)
    export = StagedExport.of(
        read_export(spark, source([*RECORDS, UNKNOWN_STATUS_RECORD]))
    )
    with pytest.raises(ConstraintError) as exc_info:
        refresh_warehouse(export, target, max_rejected=0)
    assert exc_info.value.violations == {"overall_status:domain": 1}
    with pytest.raises(ConstraintError, match="studies.study_key:primary_key"):
        refresh_warehouse(replace(export, kept=export.kept.union(export.kept)), target)
    WarehouseRefresh(export, target).write_studies()
    assert [df.count() for df in open_warehouse(spark, target).tables().values()] == [
        1,
        2,
        2,
    ]

    first = refresh_warehouse(export, target)
    second = refresh_warehouse(export, target)
    for name in "studies", "conditions", "study_conditions":
        assert_rows(
            second.table(name).drop("created_at"),
            rows_of(first.table(name).drop("created_at")),
        )
    assert_rows(second.table("conditions").select("id"), zip(range(1, 16)))


def test_rows_filtered_by_strict_statuses_do_not_count_toward_reject_limit(
    spark, source, target
):
    snapshot = load_csv(
        spark,
        source([*RECORDS, UNKNOWN_STATUS_RECORD]),
        target,
        replace(LEGACY_RULES, strict_statuses=True),
        0,
    )
    assert_rows(
        snapshot.table("rejected_rows").select("overall_status", "fate"),
        [("FOO", "filtered"), ("AVAILABLE", "filtered")],
    )
    assert snapshot.table("studies").count() == 5


def test_studies_are_loaded_from_an_export_without_conditions(spark, source, target):
    header = "brief-title,ORGANIZATION_FULL_NAME, Overall Status ,study.type"
    warehouse = Warehouse.read(
        load_csv(spark, source(["Test,Org,COMPLETED,X"], header), target).table
    )
    assert [df.count() for df in warehouse.tables().values()] == [1, 0, 0]
    assert (
        warehouse.studies.filter(
            F.md5(F.lit("Test||Org|")).startswith(F.col("study_key"))
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "first, readable",
    [
        ("2004-10", [date(2004, 10, 1), date(2011, 7, 1)]),
        ("junk", [date(2011, 7, 1), date(2019, 3, 4)]),
    ],
)
def test_legacy_date_format_is_inferred_from_first_date(spark, source, first, readable):
    records = [
        f"{raw_date or 'x'},,Org,COMPLETED,X,,{raw_date},"
        for raw_date in ("", first, "2019-03-04", "2011-07")
    ]
    studies_df = get_accepted_studies(
        read_export(spark, source(records)), ["start_date"], LEGACY_RULES
    )
    assert_rows(studies_df.select("start_date").dropna(), zip(readable))


def test_key_columns_and_length_are_configurable(spark, source):
    export_df = read_export(
        spark,
        source(
            [f"{RECORDS[0]},RG1", f"{RECORDS[0]},RG2", f"{RECORDS[2]},RG2"],
            f"{HEADER},Id",
        ),
    )
    studies_df = get_accepted_studies(
        export_df,
        ["org_name"],
        replace(STANDARD_RULES, key_columns=["id"], key_length=32),
    )
    assert_rows(
        studies_df.select(F.length("study_key"), "org_name"), [(32, "Org A")] * 2
    )


def test_incremental_loads_match_full_load(spark, source, target):
    def denormalize(snapshot):
        warehouse = Warehouse.read(snapshot.table)
        return warehouse.studies.drop("created_at").join(
            warehouse.named_links(), "study_key", "left"
        )

    create_warehouse(spark, target)
    first = incremental.append_export(read_export(spark, source(RECORDS[:4])), target)
    second, rerun = (
        incremental.append_export(read_export(spark, source()), target)
        for _ in range(2)
    )
    assert_rows(
        denormalize(second),
        rows_of(denormalize(load_csv(spark, source(), f"{target}-full"))),
    )
    for name in "studies", "conditions", "study_conditions":
        assert first.table(name).exceptAll(second.table(name)).isEmpty()
        assert_rows(rerun.table(name), rows_of(second.table(name)))


def test_prototype_assigns_sequential_ids_and_preserves_case_and_pipes(
    spark, source, target
):
    load_prototype_csv(spark, source(), target)
    rows = rows_of(
        build_prototype_view(load_prototype_csv(spark, source(), target)).orderBy(
            "study_id"
        )
    )
    assert [row[0] for row in rows] == list(range(8))
    assert rows[0] == (
        0,
        "Org A",
        "COMPLETED",
        date(2019, 3, 4),
        "PHASE1",
        "INTERVENTIONAL",
        "GOUT|Anemia, Gout",
        2,
    )
    assert rows[4][2:5] == ("ENROLLING_BY_INVITATION", date(2031, 1, 1), None)
    assert [row[-2:] for row in rows[5:7]] == [("MS, TB", 2), (None, 0)]


def test_prototype_rejects_missing_column_and_extra_fields(spark, source, target):
    with pytest.raises(ValueError, match="phases"):
        load_prototype_csv(
            spark, source(RECORDS, HEADER.replace("Phases", "Phase")), target
        )
    with pytest.raises(ConstraintError, match="too_many_fields"):
        load_prototype_csv(spark, source([f"{RECORDS[1]},surplus"]), target)
    assert open_store(spark, target).version == 0
