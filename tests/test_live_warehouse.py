"""Tests for the reorganized warehouse: shuffles in joins, data skipping in searches, and file rewrites on changes."""

from __future__ import annotations

import re
import shutil
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows_of, fetch_sql_rows
from trialmill.analytics import reports, summary
from trialmill.analytics.search import SearchFilters, find_studies
from trialmill.changes import live
from trialmill.changes.compaction import compact
from trialmill.changes.merge import merge_changes
from trialmill.changes.reorganize import KEY_COLUMNS, STATISTICS, reorganize
from trialmill.loading.incremental import append_export
from trialmill.loading.warehouse import load_export, open_warehouse
from trialmill.model import SCHEMAS
from trialmill.operators.columns import conform_to_schema
from trialmill.operators.pushdown import (
    LookupKeys,
    compute_covering_ranges,
    prefilter_by_keys,
)
from trialmill.sources.store import FILE_COLUMN, open_store
from trialmill.sources.tables import copy_tables, read_table, read_warehouse
from trialmill.streaming.batches import process_available_batches, read_file_stream

REQUESTS_SCHEMA = "request_id bigint, study_key string, condition_id bigint"
CHANGES_SCHEMA = "change_id bigint, study_key string, change_type string, changed_at timestamp_ntz, conditions string"


@pytest.fixture(scope="module")
def large(spark, folder):
    """Return the path to a reorganized copy of the largest sample warehouse."""
    target = copy_tables(spark, folder("sf0.1"), KEY_COLUMNS)
    reorganize(spark, target)
    return target


@pytest.fixture
def changes(table):
    """Return a factory that builds valid change records, filling required columns with defaults."""
    required = {
        "brief_title": "T",
        "org_name": "O",
        "overall_status": "SUSPENDED",
        "study_type": "X",
    }
    defaults = {name: F.lit(value) for name, value in required.items()}
    return lambda *rows: conform_to_schema(
        table(rows, CHANGES_SCHEMA), SCHEMAS["study_changes"], **defaults
    )


def get_max_rows_scanned_by_table(df) -> dict[str, int]:
    """Execute ``df`` and return the maximum rows read by any one scan of each table. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    max_rows = dict.fromkeys(KEY_COLUMNS, 0)
    for scan in (
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan")
    ):
        name = re.search(r"/data/(\w+)-", scan.relation().location().inputFiles()[0])[1]
        max_rows[name] = max(
            max_rows[name], scan.metrics().apply("numOutputRows").value()
        )
    return max_rows


def get_data_files(snapshot, name, predicate="true") -> set[str]:
    return {
        file
        for (file,) in rows_of(
            snapshot.stored(name).filter(predicate).select(FILE_COLUMN).distinct()
        )
    }


def test_covering_ranges_include_all_values_and_exclude_widest_gaps():
    assert compute_covering_ranges([1, 2, 3, 5, 40, 90], 3) == [
        (1, 5),
        (40, 40),
        (90, 90),
    ]
    assert (
        compute_covering_ranges([1, 2, 4], 9) == [(1, 2), (4, 4)]
        and compute_covering_ranges([], 3) == []
    )


def test_filter_pushdown_keeps_all_matching_rows_for_edge_case_keys(spark, table):
    keys = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "\\u0041",
        "\U0001d6fc\n",
        "\0",
        "%_",
        "",
    ]
    string_keys = table(zip([*keys, "other", None]), "key string")
    assert_rows(
        LookupKeys(string_keys.filter("key IS NULL OR key != 'other'")).within(
            string_keys
        ),
        zip(keys),
    )
    numeric_keys = table(
        zip([-(2**63), *range(0, 3000, 7), 2**63 - 1, None]), "id bigint"
    )
    assert_rows(prefilter_by_keys(numeric_keys, numeric_keys), rows_of(numeric_keys))
    many_keys = spark.range(5000).select(F.col("id").cast("string"))
    assert LookupKeys(many_keys.filter("id % 2 = 0")).within(many_keys).count() == 2500


def test_bucketed_join_avoids_shuffle_and_produces_same_reports(
    spark, folder, large, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    baseline = read_warehouse(spark, folder("sf0.1"))
    reorganized = read_warehouse(spark, large)
    for warehouse in baseline, reorganized:
        for df in reports.conditions_per_study(warehouse), warehouse.studies.join(
            warehouse.links, "study_key"
        ):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert ("hashpartitioning(study_key" in plan) == (
                warehouse is baseline
            ) and "BroadcastExchange" not in plan
    assert rows_of(reports.conditions_per_study(reorganized)) == rows_of(
        reports.conditions_per_study(baseline)
    )
    for name, df in baseline.tables().items():
        assert_rows(open_store(spark, large).table(name), rows_of(df))


def test_selective_searches_scan_small_fraction_of_each_table(
    spark, folder, large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    baseline = read_warehouse(spark, folder("sf0.1"))
    reorganized = open_warehouse(spark, large)
    row_counts = dict(
        rows_of(
            open_store(spark, large).table(STATISTICS).select("table_name", "row_count")
        )
    )
    rare_condition_sql = "SELECT min(condition_name) FROM {{materialize_condition_summary}} WHERE number_of_studies = 5"
    ((condition,),) = fetch_sql_rows(folder("sf0.1"), rare_condition_sql)
    for search in SearchFilters(
        started_from=date(2015, 3, 2), started_until=date(2015, 3, 20)
    ), SearchFilters(condition=condition):
        df = find_studies(reorganized, search)
        assert all(
            0 < scanned < 0.2 * row_counts[name]
            for name, scanned in get_max_rows_scanned_by_table(df).items()
        )
        assert_rows(df, rows_of(find_studies(baseline, search)))
    for search in (
        SearchFilters(status="SUSPENDED"),
        SearchFilters(phase="PHASE3"),
        SearchFilters(study_type="EXPANDED_ACCESS"),
    ):
        assert (
            0
            < get_max_rows_scanned_by_table(find_studies(reorganized, search))[
                "studies"
            ]
            < 0.4 * row_counts["studies"]
        )


def test_batch_rewrites_only_affected_files(
    spark, large, table, changes, target, configure
):
    shutil.copytree(large.removeprefix("file:"), target)
    before = open_store(spark, target)
    counts = (
        before.table("study_conditions")
        .join(before.table("studies"), "study_key")
        .groupBy("study_key")
        .count()
    )
    (deleted,), (updated,) = rows_of(
        counts.filter("count = 2").select("study_key").orderBy("study_key").limit(2)
    )
    live.apply_removals(table([(1, deleted, None)], REQUESTS_SCHEMA), target, "removal")
    after = live.apply_changes(
        changes((1, updated, "UPDATE", datetime(2026, 1, 1), "New Name")),
        target,
        "edit",
    )
    for name in "studies", "study_conditions":
        affected_files = get_data_files(
            before, name, f"study_key IN ('{deleted}', '{updated}')"
        )
        assert (
            get_data_files(before, name) - get_data_files(after, name) == affected_files
            and len(get_data_files(after, name)) > 15
        )
    assert_rows(
        live.BATCH_LOG.read(after).drop("version", "files_added"),
        [
            *[("removal", "studies", 1, 0, 1), ("removal", "conditions", 0, 0, 0)],
            *[("removal", "study_conditions", 2, 0, 1), ("edit", "studies", 1, 1, 1)],
            *[("edit", "conditions", 0, 1, 0), ("edit", "study_conditions", 2, 1, 1)],
        ],
    )
    remaining_count = after.table("studies").count()
    assert remaining_count == before.table("studies").count() - 1
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined = (
        after.table("studies")
        .join(after.table("study_conditions"), "study_key")
        .select("phase")
    )
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert get_max_rows_scanned_by_table(joined)["studies"] == remaining_count


def test_out_of_order_batches_match_single_merge_and_searches_remain_correct(
    spark, folder, tmp_path
):
    data_dir = folder("awkward")
    target = str(tmp_path / "it's a store")
    feed = read_table(spark, data_dir, "study_changes")
    reorganize(spark, copy_tables(spark, data_dir, KEY_COLUMNS, target))
    live.apply_changes(feed.filter("change_id % 2 = 1"), target, "odd ids first")
    feed.write.parquet(str(tmp_path / "inbox"))
    snapshot = process_available_batches(
        read_file_stream(spark, str(tmp_path / "inbox"), "study_changes"),
        target,
        live.apply_streamed_changes,
    )
    assert_rows(
        snapshot.table("studies").drop("created_at"),
        fetch_sql_rows(data_dir, "FROM {{merge_study_changes}}"),
    )
    expected_links = fetch_sql_rows(
        data_dir, "SELECT study_key, condition_name FROM {{merge_condition_links}}"
    )
    assert_rows(open_warehouse(spark, target).named_links().distinct(), expected_links)
    invalid_ids = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT change_id FROM study_changes WHERE NOT {{is_valid_change}}",
    )
    assert_rows(
        live.QUARANTINE.read(snapshot).dropna(subset="reason").select("change_id"),
        invalid_ids,
    )

    append_export(read_table(spark, data_dir, "trials_raw"), target)
    warehouse = open_warehouse(spark, target)
    for search in SearchFilters(status="COMPLETED"), SearchFilters(
        condition="gout", started_from=date(2020, 1, 1)
    ):
        expected = rows_of(find_studies(replace(warehouse, zoned=None), search))
        assert warehouse.zoned and expected
        assert_rows(find_studies(warehouse, search), expected)
    merge_changes(feed.limit(1), target, links=False)
    assert open_warehouse(spark, target).zoned is None


def test_batches_are_atomic_and_idempotent(spark, folder, table, changes, monkeypatch):
    target = copy_tables(spark, folder("empty"), KEY_COLUMNS)
    request = table([(1, "k", None)], REQUESTS_SCHEMA)
    insert = changes((1, "k", "INSERT", datetime(2026, 1, 1), "Gout"))
    live.apply_removals(request, target, "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(live, "merge_links", lambda *_: 1 / 0)
        live.apply_changes(insert, target, "second")
    assert open_warehouse(spark, target).studies.isEmpty()
    assert [live.apply_changes(insert, target, "second").version for _ in range(2)] == [
        3,
        3,
    ]
    live.apply_removals(request, target, "first, resent under another name")
    assert_rows(open_warehouse(spark, target).named_links(), [("k", "gout")])


def test_incremental_summary_refresh_matches_full_rebuild_in_any_batch_order(
    spark, folder, target, changes
):
    data_dir = folder("awkward")
    feed = read_table(spark, data_dir, "study_changes")
    stored = summary.store_summary(read_warehouse(spark, data_dir), target)
    assert_rows(
        stored.table(summary.SUMMARY),
        fetch_sql_rows(data_dir, "FROM {{materialize_condition_summary}}"),
    )
    for predicate in "change_id % 2 = 1", "true":
        refreshed = summary.refresh_summary(feed.filter(predicate), target)
    rebuilt = fetch_sql_rows(
        data_dir, "SELECT * EXCLUDE touched FROM {{refresh_condition_summary}}"
    )
    assert_rows(refreshed.table(summary.SUMMARY), rebuilt)

    insert = changes((5000, "new", "INSERT", datetime(2026, 1, 1), "New Name"))
    after = summary.refresh_summary(feed.union(insert), target)
    assert_rows(after.table(summary.TOUCHED), [("new name",)])
    assert_rows(
        after.table(summary.SUMMARY), [*rebuilt, ("new name", 1, 0, 0, 1, None, None)]
    )
    assert get_data_files(refreshed, summary.SUMMARY) < get_data_files(
        after, summary.SUMMARY
    )


def test_load_writes_bucketed_layout_and_later_loads_preserve_it(
    spark, folder, target, configure
):
    export = read_table(spark, folder("awkward"), "trials_raw")
    baseline = load_export(export, f"{target}-plain")
    load_export(export.limit(0), target, bucket_rows=1000)
    loaded = load_export(export, target)
    row_counts = dict(
        rows_of(loaded.table(STATISTICS).select("table_name", "row_count"))
    )
    for name in KEY_COLUMNS:
        expected = rows_of(baseline.table(name).drop("created_at"))
        assert_rows(loaded.table(name).drop("created_at"), expected)
        assert row_counts[name] == len(expected) > 0
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    warehouse = open_warehouse(spark, target)
    plan = (
        reports.conditions_per_study(warehouse)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        loaded.version == 2
        and warehouse.zoned
        and "hashpartitioning(study_key" not in plan
    )


def test_compaction_merges_only_small_files_and_preserves_rows(
    spark, large, changes, target, configure
):
    shutil.copytree(large.removeprefix("file:"), target)
    for start in 0, 20:
        inserts = [
            (n, f"new {n}", "INSERT", datetime(2026, 1, 1), f"Name {n}")
            for n in range(start, start + 20)
        ]
        before = live.apply_changes(changes(*inserts), target, f"from {start}")
    report = {
        name: metrics
        for name, *metrics in rows_of(compact(spark, target, file_rows=100))
    }
    after = open_store(spark, target)
    for name in *KEY_COLUMNS, live.LATEST_CHANGES:
        (_, removed, added), old, new = (
            report[name],
            get_data_files(before, name),
            get_data_files(after, name),
        )
        assert len(old - new) == removed > added == len(new - old)
        assert_rows(
            after.stored(name).drop(FILE_COLUMN),
            rows_of(before.stored(name).drop(FILE_COLUMN)),
        )
    assert all(
        report[name][0] < 0.2 * after.table(name).count() for name in KEY_COLUMNS
    )
    assert compact(spark, target, file_rows=100).filter("files_removed > 0").isEmpty()
    assert open_store(spark, target).version == after.version == before.version + 1

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined = (
        after.table("studies")
        .join(after.table("study_conditions"), "study_key")
        .filter("brief_title = 'T'")
    )
    assert (
        "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        and joined.count() == 40
    )
