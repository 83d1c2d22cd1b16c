"""Tests on small synthetic feeds with hand-computed expected results."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows
from trialmill.changes.history import status_history
from trialmill.changes.merge import merge_changes
from trialmill.curation.backfill import backfill
from trialmill.loading.audits import find_unexpected_statuses, log_unexpected_statuses
from trialmill.loading.warehouse import load_export
from trialmill.model import SCHEMAS, Warehouse
from trialmill.operators.columns import conform_to_schema
from trialmill.quality.rules import find_warehouse_violations
from trialmill.sources.store import open_store, publish
from trialmill.streaming import api_responses, status_summary, study_states

START = date(2020, 1, 1)


def at(hour: int) -> datetime:
    return datetime(2026, 1, 1, hour)


# In arrival order: (change_id, study_key, change_type, changed_at, overall_status, start_date, conditions).
CHANGES = [
    (2, "a", "UPDATE", at(2), "COMPLETED", None, "Gout, Acne"),
    (3, "b", "DELETE", at(3), None, None, None),
    (4, "d", "INSERT", at(1), "RECRUITING", START, "Flu"),
    (1, "a", "UPDATE", at(1), "SUSPENDED", START, "Flu"),
    (5, "b", "UPDATE", at(2), "COMPLETED", START, "Flu"),
    (6, "c", "UPDATE", at(9), "NO_SUCH_STATUS", None, None),
    (2, "a", "UPDATE", at(2), "COMPLETED", None, "Gout, Acne"),
]


@pytest.fixture
def rows_for(table):
    """Return a factory that builds a model table from a subset of columns, defaulting required study fields."""

    def build_df(table_name, columns, rows):
        schema = ", ".join(
            SCHEMAS[table_name][column].simpleString().replace(":", " ")
            for column in columns.split()
        )
        defaults = {
            "brief_title": F.lit("T"),
            "org_name": F.lit("O"),
            "study_type": F.lit("OBSERVATIONAL"),
        }
        return conform_to_schema(table(rows, schema), SCHEMAS[table_name], **defaults)

    return build_df


@pytest.fixture
def warehouse(rows_for):
    studies = [("a", "A", "RECRUITING", START, 10), ("b", "B", "RECRUITING", None, 20)]
    studies.append(("c", "C", "UNKNOWN", None, None))
    return Warehouse(
        rows_for(
            "studies",
            "study_key brief_title overall_status start_date enrollment",
            studies,
        ),
        rows_for("conditions", "id condition_name", [(1, "flu"), (5, "gout")]),
        rows_for(
            "study_conditions", "study_key condition_id", [("a", 1), ("b", 1), ("c", 5)]
        ),
    )


@pytest.fixture
def changes(rows_for):
    columns = "change_id study_key change_type changed_at overall_status start_date conditions"
    return lambda rows=CHANGES: rows_for("study_changes", columns, rows)


def test_merge_applies_latest_valid_changes(warehouse, changes, target):
    publish(target, warehouse.tables())
    merged = merge_changes(changes(), target)
    assert_rows(
        merged.table("studies").select(
            "study_key", "overall_status", "start_date", "enrollment", "last_change_id"
        ),
        [
            ("a", "COMPLETED", None, 10, 2),
            ("c", "UNKNOWN", None, None, None),
            ("d", "RECRUITING", START, None, 4),
        ],
    )
    assert_rows(
        merged.table("conditions").drop("created_at"),
        [(1, "flu"), (5, "gout"), (6, "acne")],
    )
    assert_rows(
        merged.table("study_conditions"), [("a", 5), ("a", 6), ("c", 5), ("d", 1)]
    )


def test_status_history_builds_validity_periods(changes):
    periods = [
        ("a", "SUSPENDED", at(1), at(2)),
        ("a", "COMPLETED", at(2), None),
        ("d", "RECRUITING", at(1), None),
    ]
    history_df = status_history(changes()).select(
        "study_key", "state", "valid_from", "valid_to"
    )
    assert_rows(
        history_df,
        [*periods, ("b", "COMPLETED", at(2), at(3)), ("b", "DELETED", at(3), None)],
    )


def test_streamed_states_keep_latest_change_and_quarantine_invalid_rows(
    spark, changes, target
):
    txn = open_store(spark, target).edit()
    for batch in CHANGES[:3], CHANGES[3:]:
        study_states.apply_batch(txn, changes(batch))
    states_df = study_states.STATES.read(txn).select(
        "study_key", "change_id", "deleted", "overall_status"
    )
    assert_rows(
        states_df,
        [
            ("a", 2, False, "COMPLETED"),
            ("b", 3, True, None),
            ("d", 4, False, "RECRUITING"),
        ],
    )
    assert_rows(
        study_states.QUARANTINE.read(txn).select("change_id", "reason"),
        [(6, "overall_status:domain")],
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_streamed_status_summary(
    spark, warehouse, changes, target, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(status_summary, "_MAX_BROADCAST_KEYS", broadcast_keys)
    status_summary.begin(warehouse.studies, target)
    txn = open_store(spark, target).edit()
    for batch in CHANGES[:3], CHANGES[3:]:
        status_summary.apply_batch(txn, changes(batch))
        summary_df = txn.table(status_summary.SUMMARY_TABLE)
        assert_rows(
            summary_df,
            [("RECRUITING", 2, 1, 1), ("COMPLETED", 0, 1, 0), ("UNKNOWN", 1, 1, 0)],
        )


def test_streamed_api_responses_keep_latest_record_per_study(spark, rows_for, target):
    def make_response(response_id, hour, *entries):
        studies = [
            {"identification": {"registryId": registry_id, "briefTitle": title}}
            for registry_id, title in entries
        ]
        row = response_id, at(hour), json.dumps({"studies": studies})
        return rows_for("api_responses", "response_id fetched_at body", [row])

    txn = open_store(spark, target).edit()
    api_responses.apply_batch(
        txn, make_response(1, 5, ("R1", "first in page"), ("R1", "last in page"))
    )
    api_responses.apply_batch(
        txn, make_response(2, 3, ("R1", "older"), ("R2", "only"), (None, "no id"))
    )
    assert_rows(
        api_responses.CURRENT_STUDIES.read(txn).select(
            "registry_id", "brief_title", "first_seen", "last_seen", "responses"
        ),
        [("R1", "last in page", at(3), at(5), 2), ("R2", "only", at(3), at(3), 1)],
    )


def test_backfill_fills_nulls_from_unambiguous_matches(warehouse, rows_for, target):
    later_start = date(2021, 1, 1)
    records = [
        (1, "R1", "A", None, 99),
        (2, "R2", "B", later_start, 99),
        (3, "R3", "B", START, 99),
        (4, "R4", "C", later_start, 7),
    ]
    records.append((5, "R5", "A", later_start, 99))
    columns = "record_id registry_id brief_title start_date enrollment"
    backfilled_df = backfill(
        warehouse.studies, rows_for("registry_trials", columns, records), target
    ).table("studies")
    expected = [
        ("a", "R1", START, 10),
        ("b", None, None, 20),
        ("c", "R4", later_start, 7),
    ]
    assert_rows(
        backfilled_df.select("study_key", "registry_id", "start_date", "enrollment"),
        expected,
    )


def test_reports_key_length_violation(warehouse, rows_for):
    studies_df = warehouse.studies.union(
        rows_for("studies", "study_key overall_status", [("k" * 40, "UNKNOWN")])
    )
    invalid_warehouse = Warehouse(studies_df, warehouse.conditions, warehouse.links)
    assert_rows(
        find_warehouse_violations(invalid_warehouse),
        [("studies.study_key:length", "k" * 40, 1)],
    )
    assert_rows(find_warehouse_violations(invalid_warehouse, key_length=40), [])


def test_load_warns_about_all_unexpected_statuses_and_missing_columns(
    table, target, caplog
):
    rows = [(i, f"T{i}", f"ODD_{i}") for i in range(60)]
    export_df = table(rows, "src_row bigint, brief_title string, overall_status string")
    log_unexpected_statuses(find_unexpected_statuses(export_df))
    assert "60 rows" in caplog.text and all(
        f"'ODD_{i}': 1" in caplog.text for i in range(60)
    )
    load_export(export_df, target)
    assert any(
        "lacks the columns full_title" in message and "conditions" in message
        for message in caplog.messages
    )
