"""Tests that skewed joins are split across tasks, using synthetic data where a third of the rows share one text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import SKEW_JOIN_CONF, splits_skewed_partition
from trialmill.llm import warc
from trialmill.llm.near_duplicates import cluster_duplicates

N_ROWS = 12_000


@pytest.fixture
def copies(spark, configure):
    # Skew detection uses compressed size. Identical hashes compress well, so the skew only shows with many partitions.
    configure(
        SKEW_JOIN_CONF
        | {
            "spark.trialmill.llm.blockBytes": "100000",
            "spark.sql.shuffle.partitions": "48",
        }
    )
    seed = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    return spark.range(N_ROWS).select(
        F.col("id").alias("doc_id"), F.sha2(seed, 256).alias("text")
    )


def test_duplicate_clustering_splits_skewed_partition(copies):
    assert splits_skewed_partition(cluster_duplicates(copies), N_ROWS)


def test_warc_record_planning_splits_skewed_partition(copies):
    pages_df = copies.select("doc_id", F.lit("https://example.org/"), "text").toDF(
        "page_id", "url", "html"
    )
    assert splits_skewed_partition(
        warc._plan_records(pages_df, min_revisit_bytes=10).filter("copies > 0"), N_ROWS
    )
