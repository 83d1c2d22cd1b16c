"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import SKEW_JOIN_CONF
from trialmill.analytics import reports
from trialmill.analytics.search import SearchFilters, find_studies
from trialmill.changes.feed import get_latest_valid_changes
from trialmill.changes.merge import merged_studies
from trialmill.ingest.api import parse_responses
from trialmill.ingest.xml_files import parse_downloads
from trialmill.loading.warehouse import load_export
from trialmill.model import DESCRIPTIVE_COLUMNS, Warehouse
from trialmill.queries import get_named_queries
from trialmill.sources.csv_io import read_export
from trialmill.sources.scratch import materialize
from trialmill.sources.store import open_store
from trialmill.sources.tables import read_table
from trialmill.streaming import status_summary


def get_max_rows_scanned(df, column):
    """Execute ``df`` and return the largest output row count among scans of ``column``. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan")
    ]
    return max(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if column in scan.output().toString()
    )


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as text."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def query_plan(spark, folder, plan):
    return lambda query: plan(get_named_queries()[query](spark, folder("sf0.001")))


@pytest.mark.parametrize(
    "query, needed",
    [
        ("studies_by_start_year", "overall_status start_date"),
        ("top_conditions", "study_key overall_status condition_id id condition_name"),
        ("executive_summary", "study_key org_name overall_status start_date id"),
        ("approx_frequent_conditions", "conditions"),
        (
            "active_studies_by_month",
            "record_id registry_id updated_at start_date completion_date",
        ),
    ],
)
def test_scans_prune_unused_columns(query_plan, query, needed):
    schemas = re.findall("ReadSchema: struct<(.*)>", query_plan(query))
    assert {
        column.partition(":")[0]
        for schema in schemas
        for column in schema.split(",")
        if column
    } == set(needed.split())


def test_filters_are_pushed_down(query_plan):
    assert "PushedFilters: [IsNotNull(start_date)]" in query_plan("oldest_studies")
    assert "EqualTo(overall_status,COMPLETED)" in query_plan("top_conditions")


@pytest.mark.parametrize(
    "parse, feed, function",
    [
        (parse_responses, "api_responses", "from_json"),
        (parse_downloads, "xml_files", "from_xml"),
    ],
)
def test_payload_is_parsed_once_with_downstream_filter(
    spark, folder, plan, parse, feed, function
):
    parsed_df = parse(read_table(spark, folder("sf0.001"), feed)).dropna(
        subset="registry_id"
    )
    assert plan(parsed_df).count(f"{function}(") == 1


def test_aqe_splits_skewed_partition_in_condition_join(spark, plan, configure):
    configure(SKEW_JOIN_CONF)
    df = spark.range(60_000).withColumn("study_key", F.md5(F.col("id").cast("string")))
    top_conditions_df = reports.top_conditions(
        Warehouse(
            df.select("study_key", F.lit("COMPLETED").alias("overall_status")),
            df.withColumnRenamed("study_key", "condition_name"),
            df.select(
                "study_key",
                F.when(F.col("id") % 3 == 0, 0)
                .otherwise(F.col("id"))
                .alias("condition_id"),
            ),
        )
    )
    assert top_conditions_df.collect()[0].number_of_studies == 20_000
    assert "skew=true" in plan(top_conditions_df)


def test_warehouse_filters_use_data_skipping(spark, folder, target, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    warehouse = Warehouse.read(
        load_export(read_table(spark, folder("sf0.01"), "trials_raw"), target).table
    )
    total_rows = warehouse.studies.count()
    max_scan_fractions = {
        SearchFilters(status="SUSPENDED"): 0.1,
        SearchFilters(started_until=date(1990, 1, 1)): 0.7,
    }
    for filters, max_fraction in (
        max_scan_fractions
        | {
            SearchFilters(phase="PHASE3"): 0.7,
            SearchFilters(study_type="EXPANDED_ACCESS"): 0.7,
        }
    ).items():
        assert (
            0
            < get_max_rows_scanned(find_studies(warehouse, filters), "brief_title")
            < max_fraction * total_rows
        )


def test_single_line_records_are_parsed_without_a_shuffle(
    spark, tmp_path, plan, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.files.maxPartitionBytes": "200k",
        }
    )
    multiline_record = '"three\nlines, with, commas\nhere",1\n'
    (tmp_path / "a.csv").write_text(
        "x,y\n" + multiline_record * 30_000 + "one line,2\n" * 50_000
    )
    assert "partitioning" not in plan(read_export(spark, str(tmp_path)))


def test_small_merge_does_not_shuffle_studies(spark, folder, plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    studies_df, changes_df = (
        read_table(spark, folder("sf0.1"), name)
        for name in ("studies", "study_changes")
    )
    latest_changes_df = materialize(
        get_latest_valid_changes(changes_df.limit(3), DESCRIPTIVE_COLUMNS), "winners"
    )
    assert not re.findall(
        "partitioning|SortMergeJoin",
        plan(merged_studies(studies_df, latest_changes_df)),
    )


def test_single_key_batch_prunes_state_table_scan(spark, folder, target, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    studies_df = read_table(spark, folder("sf0.01"), "studies")
    status_summary.begin(studies_df, target)
    states_df = open_store(spark, target).table(status_summary.STATES.name)
    affected_df = status_summary.filter_affected_states(
        studies_df.orderBy("study_key").limit(1), states_df
    )
    assert (
        affected_df.count() == 1
        and get_max_rows_scanned(affected_df, "bucket") < studies_df.count() / 4
    )


@pytest.mark.parametrize("query", ["dropped_duplicates"])
def test_keys_are_computed_in_one_pass_over_the_source(query_plan, query):
    assert not re.findall("registry_trials|trials_raw", query_plan(query))
