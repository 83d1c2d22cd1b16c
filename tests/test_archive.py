"""Tests for archiving complete API entries. The responses are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward import write_tables
from tests.support import assert_rows, rows_of
from trialmill.ingest import archive
from trialmill.sources.tables import read_table


def test_preserves_all_fields_and_counts_json_paths_at_any_depth(
    spark, tmp_path, target
):
    nested_entry = json.loads('{"a": [' * 30 + "null" + "]}" * 30)
    entries = [
        {
            "design": {"enrollment": "12", "phases": []},
            "Design": {},
            "a.b": 1.5,
            "": [[1, "1"], [True, None]],
        },
        {"design": {"enrollment": 12}, "\xe9\n": 10**30, "status": None},
        *[nested_entry, None, 3, "text", []],
    ]
    bodies = [
        json.dumps({"studies": entries}),
        '{"error": {"code": 429}}',
        '{"studies": "[1]"}',
        '{"studies": [1]} x',
    ]
    responses = [
        {"response_id": n, "fetched_at": datetime(2026, 1, 1), "body": body}
        for n, body in enumerate(bodies)
    ]
    dataset_dir = write_tables(tmp_path, {"api_responses": responses})
    store = archive.archive_responses(
        read_table(spark, dataset_dir, "api_responses"), target
    )

    archived_df = store.table(archive.ARCHIVE).orderBy("entry_no")
    assert [
        json.loads(entry)
        for (entry,) in rows_of(archived_df.select(F.to_json("entry")))
    ] == entries
    enrollment = F.try_variant_get("entry", "$.design.enrollment", "variant")
    assert rows_of(archived_df.select(F.schema_of_variant(enrollment)))[:3] == [
        ("STRING",),
        ("BIGINT",),
        (None,),
    ]
    assert_rows(
        store.table(archive.PATHS), brute_force.archive_api_entries(dataset_dir)
    )
    expected_rejections = [
        (1, "error_response"),
        (2, "no_studies_array"),
        (3, "not_a_json_object"),
    ]
    assert_rows(
        store.table("quarantine").select("response_id", "reason"), expected_rejections
    )
