"""Tests for the restartable nightly pipeline."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_rows, rows_of
from tests.worked_export import RECORDS, UNKNOWN_STATUS_RECORD, write_export
from trialmill.model import REPORT_DATE
from trialmill.plans import nightly
from trialmill.sources.store import open_store

EXPECTED_RESULTS = {
    "load": {"rows_read": 9, "rows_unique": 8, "rows_rejected": 1},
    "validate": {"empty_dates": 2, "many_conditions": 1, "num_duplicate_groups": 1},
    "analyse": {
        "Total Studies": 7,
        "Completed Studies": 2,
        "Studies Recruiting": 2,
        "Unique Conditions": 15,
        "Studies with No Assigned Conditions": 2,
        "Participating Organizations": 4,
        "Studies with Future Dates (Anomaly)": 1,
    },
}


def read_journal(spark, output_path):
    journal_df = open_store(spark, f"{output_path}/journal").table(
        nightly.JOURNAL_TABLE
    )
    return rows_of(
        journal_df.filter("seconds >= 0")
        .orderBy("ended_at")
        .select("stage", "outcome", "rows")
    )


def test_run_resumes_after_stop_or_failure_and_restarts_for_new_export(
    spark, tmp_path, target, monkeypatch
):
    def run_pipeline(*args):
        return nightly.NightlyRun(spark, source_path, target, REPORT_DATE).run(*args)

    def raise_disk_full(*args):
        raise OSError("no space left")

    source_path = write_export(
        tmp_path / "export.csv", [*RECORDS, UNKNOWN_STATUS_RECORD]
    )
    assert run_pipeline("load").count() == 3
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(nightly, "export_reports", raise_disk_full)
        run_pipeline()
    for _ in range(2):
        assert_rows(
            run_pipeline(),
            [
                (stage, *metric)
                for stage, metrics in EXPECTED_RESULTS.items()
                for metric in metrics.items()
            ],
        )
    expected_journal = [
        ("load", "finished", 9),
        ("validate", "finished", 7),
        ("analyse", "failed", None),
        ("analyse", "finished", 7),
    ]
    assert read_journal(spark, target) == expected_journal
    assert open_store(spark, f"{target}/quality").notes["verdict"] == "FAIL"
    assert len(open_store(spark, f"{target}/reports").names) == 9

    write_export(tmp_path / "export.csv", RECORDS[:1])
    assert_rows(
        run_pipeline("load"),
        [
            ("load", "rows_read", 1),
            ("load", "rows_unique", 1),
            ("load", "rows_rejected", 0),
        ],
    )


def test_unreadable_source_fails_the_run(spark, tmp_path, target):
    with pytest.raises(AnalysisException):
        nightly.NightlyRun(
            spark, str(tmp_path / "absent.csv"), target, REPORT_DATE
        ).run()
    assert read_journal(spark, target) == [("load", "failed", None)]
