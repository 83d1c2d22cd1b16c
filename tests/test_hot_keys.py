"""Tests that adaptive query execution splits skewed partitions in joins that rely on it. All data is synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import SKEW_JOIN_CONF, splits_skewed_partition
from trialmill.curation import organizations
from trialmill.loading.dimension import (
    link_to_unique_conditions,
    add_canonical_ids,
    remap_links,
    assign_condition_ids,
)
from trialmill.sources.scratch import materialize


@pytest.fixture
def rows(spark, configure):
    """Return skewed studies, a third of which share the same ``condition_id`` and ``name``."""
    configure(SKEW_JOIN_CONF)
    hot_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    columns = {
        "study_key": F.md5(F.col("id").cast("string")),
        "condition_id": hot_id,
        "name": hot_id.cast("string"),
    }
    return spark.range(60_000).withColumns(columns)


def test_condition_linking_splits_skewed_partition(rows):
    links = rows.select("study_key", F.col("name").alias("condition_name"))
    assert splits_skewed_partition(
        link_to_unique_conditions(
            links, assign_condition_ids(links, datetime(2026, 1, 1))
        ),
        60_000,
    )


def test_remap_links_splits_skewed_partition(rows):
    id_mapping = materialize(
        add_canonical_ids(
            rows.select("id", F.col("study_key").alias("condition_name"))
        ),
        "merged",
    )
    assert splits_skewed_partition(
        remap_links(rows.select("study_key", "condition_id"), id_mapping), 60_000
    )


def test_sponsor_matching_splits_skewed_partition(rows, monkeypatch):
    org_names = rows.select(F.col("id").cast("string"), "name", F.lit("standard"), "id")
    org_names = org_names.toDF(
        "org_name", "standard_name", "match", "organization_studies"
    )
    monkeypatch.setattr(organizations, "resolve_organizations", lambda *_: org_names)
    reports = rows.select("study_key", "name").toDF("report_id", "org_name")
    assert splits_skewed_partition(
        organizations.match_reports_to_sponsors(rows, reports), 60_000
    )
