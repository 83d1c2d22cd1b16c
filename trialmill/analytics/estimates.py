"""Approximate aggregates computed from bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.dates import days_until
from trialmill.model import Warehouse

# 2^14 HyperLogLog (HLL) registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_BITS = 14


def yearly_sketches(warehouse: Warehouse) -> DataFrame:
    """Return the study count and HLL sketches of sponsors and conditions per ``start_year``, including null."""
    studies_df = warehouse.studies.withColumn("start_year", F.year("start_date"))
    # Hash the names first: the HLL sketch ignores the empty string, which is a valid sponsor name.
    sponsors_df = studies_df.select(
        "start_year", F.xxhash64("org_name").alias("sponsor")
    )
    conditions_df = warehouse.links.join(studies_df, "study_key").select(
        "start_year", "condition_id"
    )
    return (
        sponsors_df.unionByName(conditions_df, allowMissingColumns=True)
        .groupBy("start_year")
        .agg(
            F.count("sponsor").alias("number_of_studies"),
            F.hll_sketch_agg("sponsor", SKETCH_BITS).alias("organizations"),
            F.hll_sketch_agg("condition_id", SKETCH_BITS).alias("conditions"),
        )
    )


def distinct_counts_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts for each year, 'undated' and 'all', using only the ``yearly_sketches`` output."""
    year_label = F.coalesce(F.col("start_year").cast("string"), F.lit("undated"))
    return (
        sketches_df.withColumn("period", F.explode(F.array(year_label, F.lit("all"))))
        .groupBy("period")
        .agg(*_merge_sketch_aggregates())
    )


def distinct_counts_between(
    sketches_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Merge the ``yearly_sketches`` output into one row of estimated distinct counts for an inclusive year range."""
    return (
        sketches_df.filter(F.col("start_year").between(first_year, last_year))
        .agg(*_merge_sketch_aggregates())
        .fillna(0)
    )


def age_quantiles(
    studies_df: DataFrame,
    as_of: date,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Return approximate percentiles of days since study start per status, with at most 0.1% rank error."""
    age_percentiles = F.percentile_approx(
        days_until(as_of, "start_date"),
        [percentile / 100 for percentile in percentiles],
        1_000,
    )
    return (
        studies_df.filter(F.col("start_date").isNotNull())
        .groupBy("overall_status")
        .agg(F.count("*").alias("with_start_date"), age_percentiles.alias("age_days"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "overall_status",
            "with_start_date",
            F.inline(F.arrays_zip("percentile", "age_days")),
        )
        .select("overall_status", "percentile", "with_start_date", "age_days")
    )


def frequent_conditions(
    mentions_df: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find every ``condition_name`` with a relative frequency of at least ``support``, in a single pass.

    Names below ``support - error`` are excluded. A sketch with m counters has an error below 4/m of the
    total, so it is sized for ``error / 2`` and the threshold is set midway between the two frequencies.
    """
    max_items = math.ceil(1 / (support - error))
    num_counters = math.ceil(8 / error)
    sketch = F.expr(
        f"approx_top_k(condition_name, {max_items}, {max(num_counters, max_items)})"
    )
    return (
        mentions_df.agg(sketch.alias("top"), F.count("*").alias("total_mentions"))
        .select(
            F.inline("top").alias("condition_name", "approx_mentions"), "total_mentions"
        )
        .filter(
            F.col("approx_mentions") >= F.col("total_mentions") * (support - error / 2)
        )
    )


def _merge_sketch_aggregates() -> list[Column]:
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("organizations", "conditions")
    ]
    return [F.sum("number_of_studies").alias("number_of_studies"), *estimates]
