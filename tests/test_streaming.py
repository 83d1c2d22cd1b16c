"""Tests that streaming jobs produce the same tables regardless of batching, arrival order or failures."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.brute_force import read_table_rows
from tests.support import assert_rows, rows_of, fetch_sql_rows
from tests.worked_export import HEADER, RECORDS
from trialmill.loading.export import deduplicate_rows
from trialmill.loading.warehouse import load_csv
from trialmill.model import SCHEMAS
from trialmill.sources.csv_io import write_csv
from trialmill.sources.store import Transaction, open_store
from trialmill.sources.tables import read_table
from trialmill.streaming import (
    api_responses,
    exports,
    monitoring,
    status_summary,
    study_states,
)
from trialmill.streaming.batches import process_available_batches, read_file_stream
from trialmill.streaming.upsert import UpsertTable

# Job name -> (source feed, micro-batch handler, function returning the output tables).
JOBS = {
    "exports": (
        "trials_raw",
        exports.apply_batch,
        lambda store: [
            exports.studies(store).drop("condition_names"),
            exports.rejected_rows(store),
        ],
    ),
    "study_states": (
        "study_changes",
        study_states.apply_batch,
        lambda store: [
            study_states.STATES.read(store),
            study_states.QUARANTINE.read(store),
        ],
    ),
    "status_summary": (
        "study_changes",
        status_summary.apply_batch,
        lambda store: [store.table(status_summary.SUMMARY_TABLE)],
    ),
    "api_responses": (
        "api_responses",
        api_responses.apply_batch,
        lambda store: [
            api_responses.CURRENT_STUDIES.read(store).drop(
                "interventions", "countries"
            ),
            api_responses.QUARANTINE.read(store),
        ],
    ),
    "monitor": (
        "study_changes",
        monitoring.monitor_batch,
        lambda store: [store.table(monitoring.METRICS), store.table(monitoring.ALERTS)],
    ),
    "outages": (
        "study_changes",
        monitoring.outages_batch,
        lambda store: [store.table(monitoring.OUTAGES)],
    ),
}


def write_inbox_file(inbox: Path, feed: str, rows: list[dict]) -> None:
    inbox.mkdir(exist_ok=True)
    file = inbox / f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[feed])), file)


@pytest.mark.parametrize("job", JOBS)
def test_output_is_independent_of_batching_order_and_crashes(
    spark, folder, tmp_path, monkeypatch, job
):
    feed, apply_batch, read_outputs = JOBS[job]
    batch_target = str(tmp_path / "at-once")
    stream_target = str(tmp_path / "in-pieces")
    inbox = tmp_path / "inbox"
    if job == "status_summary":
        for target in batch_target, stream_target, stream_target:
            status_summary.begin(
                read_table(spark, folder("awkward"), "studies"), target
            )
    expected = open_store(spark, batch_target).edit()
    apply_batch(expected, read_table(spark, folder("awkward"), feed))

    rows = read_table_rows(folder("awkward"), feed)
    Random(7).shuffle(rows)
    original_commit = Transaction.commit

    def crash_before_commit(txn, **notes):
        raise OSError("stopped before publishing")

    def crash_after_commit(txn, **notes):
        original_commit(txn, **notes)
        raise OSError("stopped before Spark recorded the batch")

    for batch_rows, failing_commit in (rows[0::3], crash_before_commit), (
        rows[1::3],
        crash_after_commit,
    ):
        write_inbox_file(inbox, feed, batch_rows)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patch.setattr(Transaction, "commit", failing_commit)
            process_available_batches(
                read_file_stream(spark, str(inbox), feed, files_per_batch=1),
                stream_target,
                apply_batch,
            )
    write_inbox_file(inbox, feed, [])
    write_inbox_file(inbox, feed, rows[2::3])
    actual = process_available_batches(
        read_file_stream(spark, str(inbox), feed, files_per_batch=1),
        stream_target,
        apply_batch,
    )

    assert actual.notes["batch_id"] == 3
    for actual_df, expected_rows in zip(
        read_outputs(actual), map(rows_of, read_outputs(expected))
    ):
        assert expected_rows
        assert_rows(actual_df, expected_rows)


def test_streamed_csv_export_matches_full_load(spark, folder, tmp_path, target):
    export_df = read_table(spark, folder("awkward"), "trials_raw")
    write_csv(export_df.repartition(3), str(tmp_path / "inbox"))
    snapshot = process_available_batches(
        read_file_stream(spark, str(tmp_path / "inbox"), "trials_raw", 1, as_csv=True),
        target,
        exports.apply_batch,
    )
    accepted_rows = fetch_sql_rows(
        folder("awkward"),
        "SELECT * EXCLUDE (conditions, kept_src_row, names) FROM {{accepted_studies}}",
    )
    assert_rows(exports.studies(snapshot).drop("condition_names"), accepted_rows)
    assert_rows(
        exports.rejected_rows(snapshot),
        rows_of(
            deduplicate_rows(export_df).dropna(subset="broken_rules").drop("copies")
        ),
    )


def test_batch_uses_per_file_headers_and_quarantines_malformed_files(
    spark, tmp_path, target
):
    inbox = tmp_path / "in box"
    header = "Brief Title,Organization Full Name,Overall Status,Study Type"
    files = {
        "a [1].csv": f"{header}\nA,O,COMPLETED,X",
        "b.csv": f"Extra,{header}\n1,B,O,COMPLETED,X\n2,A,O,SUSPENDED,X",
        "c.csv": f'{header}\nC,O,COMPLETED,X\n"Cut o',
        "d.csv": "Phase,Phases\n1,2",
    }
    inbox.mkdir()
    for name, body in files.items():
        (inbox / name).write_text(body)
    snapshot = process_available_batches(
        read_file_stream(spark, str(inbox), "trials_raw", as_csv=True),
        target,
        exports.apply_batch,
    )
    studies_df = exports.studies(snapshot).select("brief_title", "overall_status")
    assert_rows(studies_df, [("A", "COMPLETED"), ("B", "COMPLETED")])
    rejected_df = snapshot.table("refused_files").selectExpr("right(file, 5)", "reason")
    assert_rows(rejected_df, [("c.csv", "ends_inside_quotes"), ("d.csv", "name_clash")])


def test_streamed_raw_export_files_produce_same_keys_as_full_load(
    spark, tmp_path, target
):
    inbox = tmp_path / "in box"
    multiline_record = '"Two\r\nlines",,Org A,COMPLETED,OBSERVATIONAL,,2020,Gout'
    inbox.mkdir()
    files = {
        "b [late].csv": [*RECORDS[1:], multiline_record],
        "blank.csv": None,
        "a.csv": RECORDS[:1],
    }
    for name, records in files.items():
        (inbox / name).write_bytes(
            "\r\n".join([HEADER, *records, ""] if records else ["", ""]).encode()
        )
        snapshot = process_available_batches(
            read_file_stream(spark, str(inbox), "trials_raw", as_csv=True),
            target,
            exports.apply_batch,
        )
    full_load_df = (
        load_csv(spark, str(inbox), f"{target}-full")
        .table("studies")
        .drop("enrollment", "created_at")
    )
    assert full_load_df.count() == 8
    assert_rows(
        exports.studies(snapshot).select(*full_load_df.columns), rows_of(full_load_df)
    )


def test_late_rows_split_outage_and_clear_alert(spark, tmp_path, target):
    def at_minute(minutes):
        return datetime(2026, 1, 1, 22) + timedelta(minutes=minutes)

    def process_changes(*changes):
        columns = "change_id", "changed_at", "received_at"
        rows = [
            dict(
                zip(
                    columns,
                    (change_id, at_minute(changed_minute), at_minute(received_minute)),
                ),
                change_type="DELETE",
            )
            for change_id, changed_minute, received_minute in changes
        ]
        write_inbox_file(tmp_path / "inbox", "study_changes", rows)
        stream = read_file_stream(spark, str(tmp_path / "inbox"), "study_changes")
        outages_df = process_available_batches(
            stream, target, monitoring.outages_batch
        ).table(monitoring.OUTAGES)
        alerts_df = process_available_batches(
            stream, f"{target}-monitor", monitoring.monitor_batch
        ).table(monitoring.ALERTS)
        return sorted(rows_of(outages_df)), rows_of(
            alerts_df.select("hour_start", "deliveries", "changes")
        )

    assert process_changes((1, 0, 0), (2, 50, 200), (2, 50, 200)) == (
        [(at_minute(0), at_minute(200), 12_000, 1)],
        [(at_minute(180), 2, 1)],
    )
    on_time_changes = [(change_id, 200, 200) for change_id in range(4, 8)]
    assert process_changes((3, 139, 140), (2, 50, 200), *on_time_changes) == (
        [(at_minute(0), at_minute(140), 8_400, 2)],
        [],
    )


def test_missing_checkpoint_for_existing_store_raises(spark, tmp_path, target):
    open_store(spark, target).edit().commit(batch_id=4)
    with pytest.raises(ValueError, match="progress"):
        process_available_batches(
            read_file_stream(spark, str(tmp_path), "study_changes"),
            target,
            study_states.apply_batch,
        )


def test_upserts_limit_folder_count_and_support_compaction(spark, table, target):
    totals = UpsertTable(
        "totals", lambda df: df.groupBy("key").sum("n").toDF("key", "n")
    )
    txn = open_store(spark, target).edit()
    folder_counts = []
    for batch_id in range(9):
        if batch_id == 7:
            totals.compact(txn)
        totals.upsert(
            txn, table([("all", 1), (str(batch_id % 2), 1)], "key string, n bigint")
        )
        folder_counts.append(len(txn.folders("totals")))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 2, 2]
    assert_rows(totals.read(txn), [("all", 9), ("0", 5), ("1", 4)])


def test_quarantines_malformed_records_without_failing_stream(spark, tmp_path, target):
    # The malformed records are synthetic.
    leading_columns = ["change_id", "study_key", "change_type", "changed_at"]
    header = ",".join(
        [
            *leading_columns,
            *[
                name
                for name in SCHEMAS["study_changes"].names
                if name not in leading_columns
            ],
        ]
    )
    records = [
        "1,a,DELETE,2026-01-01",
        "x,b,DELETE,2026-01-01",
        "3,c,DELETE,soon",
        "4,d,DELETE,2026-01-01" + "," * 30,
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "changes.csv").write_text("\n".join([header, *records]))
    stream = read_file_stream(
        spark, str(tmp_path / "inbox"), "study_changes", as_csv=True
    )
    snapshot = process_available_batches(stream, target, study_states.apply_batch)
    assert_rows(
        study_states.STATES.read(snapshot).select("study_key", "changed_at"),
        [("a", datetime(2026, 1, 1))],
    )
    rejected_df = snapshot.table("refused_records").selectExpr(
        "get_json_object(record, '$.study_key')", "reason"
    )
    assert_rows(
        rejected_df,
        [
            ("b", "unreadable_change_id"),
            ("c", "unreadable_changed_at"),
            ("d", "too_many_fields"),
        ],
    )
