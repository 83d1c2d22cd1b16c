"""Row numbering and window functions that avoid moving a whole table or group into a single partition.

Rows are range-partitioned, which splits even a single huge group evenly. Each partition is numbered
independently, then adjusted across partition boundaries using a summary of one or two rows per partition. The
partitions are materialized first, because Spark resamples the range bounds every time it executes a plan. The
summaries have a known size, so Spark broadcasts them only when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialmill.session import small_table
from trialmill.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers from ``start`` as ``output_col``. ``order_by`` must be unique."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "numbered",
    )
    # Collect one row per partition, as RDD.zipWithIndex does.
    partition_stats = sorted(
        partitioned_df.groupBy("_slice")
        .agg(F.min("_serial").alias("first"), F.count("*").alias("rows"))
        .collect()
    )
    start_numbers = accumulate((stats.rows for stats in partition_stats), initial=start)
    offsets = [
        (stats["_slice"], start_number - stats.first)
        for stats, start_number in zip(partition_stats, start_numbers)
    ]
    joined_df = partitioned_df.join(
        small_table(df.sparkSession, offsets, "_slice int, _shift bigint"), "_slice"
    )
    return joined_df.select(
        (F.col("_serial") + F.col("_shift")).alias(output_col), *df.columns
    )


def add_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``value_col`` as ``output_col``. ``order_by`` must be unique."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    running_sum = F.sum(value_col).over(Window.partitionBy("_slice").orderBy(*order_by))
    windowed_df = materialize(
        partitioned_df.withColumn(output_col, running_sum), "totals"
    )
    partition_sums = dict(
        sorted(windowed_df.groupBy("_slice").sum(value_col).collect())
    )
    offsets_df = small_table(
        df.sparkSession,
        zip(partition_sums, accumulate(partition_sums.values(), initial=0)),
        "_slice int, _sum bigint",
    )
    return windowed_df.join(offsets_df, "_slice").select(
        *df.columns, (F.col(output_col) + F.col("_sum")).alias(output_col)
    )


def sequence_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add row numbers and lag/lead values within each group. ``order_by`` must be unique within a group.

    Adds ``position`` (1-based), ``group_size``, and the structs ``first``, ``previous`` and ``next``, which hold
    the ``carry`` columns of those rows. ``previous`` is null on a group's first row and ``next`` on its last.
    """
    window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    carry_struct = F.struct(*carry)
    windowed_df = materialize(
        partitioned_df.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "group_size": F.count("*").over(unbounded_window),
                "first": F.first(carry_struct).over(unbounded_window),
                "previous": F.lag(carry_struct).over(window),
                "next": F.lead(carry_struct).over(window),
            }
        ),
        "sequenced",
    ).withColumn("_group", F.struct(*keys))
    return windowed_df.join(
        materialize(_get_boundary_context(windowed_df, carry), "cuts"),
        ["_slice", "_group"],
        "left",
    ).select(
        *df.columns,
        (F.col("position") + F.coalesce("_before", F.lit(0))).alias("position"),
        F.coalesce("_total", "group_size").alias("group_size"),
        F.coalesce("_first", "first").alias("first"),
        F.coalesce("previous", "_previous").alias("previous"),
        F.coalesce("next", "_next").alias("next"),
    )


def _get_boundary_context(windowed_df: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return cross-partition window values for each partition's first and last group (at most two rows each)."""
    group_summary = F.struct(
        "_group", "group_size", "first", F.struct(*carry).alias("last")
    )
    boundary_df = (
        windowed_df.filter(F.col("position") == F.col("group_size"))
        .groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(group_summary), F.max(group_summary))).alias(
                "pieces"
            )
        )
        .select("_slice", F.inline("pieces"))
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return boundary_df.select(
        "_slice",
        "_group",
        (F.sum("group_size").over(window) - F.col("group_size")).alias("_before"),
        F.sum("group_size").over(unbounded_window).alias("_total"),
        F.first("first").over(unbounded_window).alias("_first"),
        F.lag("last").over(window).alias("_previous"),
        F.lead("first").over(window).alias("_next"),
    )
