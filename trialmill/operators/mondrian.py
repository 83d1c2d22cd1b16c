"""Mondrian partitioning of a table into small groups of similar rows (LeFevre, DeWitt and Ramakrishnan, 2006).

Each partition is split in half recursively along the column with the widest span of global ranks. Splits may
separate equal values and are aligned to multiples of the group size, so no group is larger than necessary.

Large partitions use a distributed sort. Once every partition fits in one task, that task performs the remaining
splits on a single array of ranks, so memory use does not grow with the number of splits. Both methods produce the
same groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialmill.operators.ordering import add_running_total, sequence_within_groups
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize


def assign_mondrian_groups(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    min_size: int,
    max_task_rows: int = 250_000,
) -> DataFrame:
    """Assign each row's unique ``key`` to a ``part``, a group of ``min_size`` to ``2 * min_size - 1`` rows.

    A table with fewer than ``min_size`` rows forms one group. For each of ``columns``, the ``below`` array counts
    the table's rows with a lower value, and ``through`` counts those with a lower or equal value. Nulls sort first.
    """
    n_rows = df.count()
    root_columns = {
        "part": F.lit(0).cast("bigint"),
        "size": F.lit(n_rows).cast("bigint"),
    }
    partitions, sizes = materialize(
        _rank_columns(df, key, columns, n_rows).withColumns(root_columns), "ranks"
    ), {n_rows}
    while max(sizes) >= 2 * min_size:
        if max(sizes) <= max_task_rows:
            partitions = _split_within_tasks(partitions, min_size)
            break
        numbered = _number_rows_across_tasks(partitions, len(columns))
        lower_size = F.expr(f"size DIV {2 * min_size} * {min_size}")
        is_upper = F.col("position") > lower_size
        child_columns = {
            "part": F.col("part") + F.when(is_upper, lower_size).otherwise(0),
            "size": F.when(is_upper, F.col("size") - lower_size).otherwise(lower_size),
        }
        partitions = numbered.withColumns(child_columns).select(*partitions.columns)
        sizes = {
            half
            for n in sizes
            for half in (
                n // (2 * min_size) * min_size,
                n - n // (2 * min_size) * min_size,
            )
        }
    return partitions.select(F.col("row").alias(key), "part", "below", "through")


def get_ancestor_partitions(group_id: Column, n_rows: int, min_size: int) -> Column:
    """Return the path of partitions from the root (all ``n_rows`` rows) down to and including the given group.

    Each is a struct of its ``first`` group and its number of ``groups``. Split points depend only on the sizes.
    """
    n_groups = max(n_rows // min_size, 1)

    def build_node(first_group: Column, group_count: Column) -> Column:
        return F.struct(first_group, group_count).cast(
            "struct<first: bigint, groups: bigint>"
        )

    def append_child(path: Column, _: Column) -> Column:
        first_group = F.element_at(path, -1)["first"]
        group_count = F.element_at(path, -1)["groups"]
        lower_count = F.shiftright(group_count, 1)
        split_point = first_group + lower_count * min_size
        child = F.when(
            group_id < split_point, build_node(first_group, lower_count)
        ).otherwise(build_node(split_point, group_count - lower_count))
        return F.when(group_count > 1, F.concat(path, F.array(child))).otherwise(path)

    levels = F.sequence(F.lit(1), F.lit(n_groups.bit_length()))
    return F.aggregate(
        levels, F.array(build_node(F.lit(0), F.lit(n_groups))), append_child
    )


def _rank_columns(
    df: DataFrame, key: str, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """All columns are ranked in one sort, as cells that hold their column's number and null for the other columns."""
    exploded = df.select(
        key, *columns, F.explode(F.lit(list(range(len(columns))))).alias("_number")
    )
    values = [
        F.when(F.col("_number") == i, F.col(name)).alias(name)
        for i, name in enumerate(columns)
    ]
    cells = exploded.select(
        F.col(key).alias("row"), F.struct("_number", *values).alias("cell")
    )
    running_totals = add_running_total(
        cells.groupBy("cell").count(), ["cell"], "count", "total"
    )
    max_rank = F.col("total") - F.col("cell._number").cast("bigint") * n_rows
    ranked = salted_join(cells, running_totals, ["cell"], ["row"])

    def pivot_to_array(rank: Column) -> Column:
        return F.array(
            *[
                F.max(F.when(F.col("cell._number") == i, rank))
                for i in range(len(columns))
            ]
        )

    ranks = ranked.groupBy("row").agg(
        pivot_to_array(max_rank - F.col("count")), pivot_to_array(max_rank)
    )
    return ranks.toDF("row", "below", "through")


def _number_rows_across_tasks(partitions: DataFrame, n_columns: int) -> DataFrame:
    split_dims = materialize(
        partitions.groupBy("part").agg(_widest_dimension(n_columns).alias("widest")),
        "widest",
    )
    with_sort_key = partitions.join(split_dims, "part").withColumn("place", _place())
    return sequence_within_groups(with_sort_key, ["part"], ["place", "row"], ["row"])


def _split_within_tasks(partitions: DataFrame, min_size: int) -> DataFrame:
    """Split each partition into its final groups. The UDF is nested so executors need not import this library."""

    def split_partition(table: pa.Table) -> pa.Table:
        ranks = (
            table[name].combine_chunks().flatten().to_numpy()
            for name in ("below", "through")
        )
        midranks = sum(ranks).reshape(len(table), -1)
        row_numbers = table["serial"].to_numpy()
        order = np.arange(len(table))
        boundaries = np.array([0, len(table)])
        while (sizes := np.diff(boundaries)).max() >= 2 * min_size:
            starts = boundaries[:-1]
            sorted_ranks = midranks[order]
            split_dims = (
                np.maximum.reduceat(sorted_ranks, starts)
                - np.minimum.reduceat(sorted_ranks, starts)
            ).argmax(axis=1)
            order = order[
                np.lexsort(
                    [
                        row_numbers[order],
                        midranks[order, split_dims.repeat(sizes)],
                        starts.repeat(sizes),
                    ]
                )
            ]
            boundaries = np.union1d(
                boundaries, starts + sizes // (2 * min_size) * min_size
            )
        group_ids = pa.array(
            table["part"][0].as_py() + boundaries[:-1].repeat(sizes), pa.int64()
        )
        return (
            table.select(["row", "below", "through"])
            .take(order)
            .append_column("part", group_ids)
        )

    numbered = partitions.withColumn(
        "serial", F.row_number().over(Window.partitionBy("part").orderBy("row"))
    )
    return numbered.groupBy("part").applyInArrow(
        split_partition, partitions.select("row", "below", "through", "part").schema
    )


def _widest_dimension(n_columns: int) -> Column:
    """Aggregate to the index of the first column with the widest rank span. Tied values share their midrank."""
    midranks = [f"below[{i}] + through[{i}]" for i in range(n_columns)]
    spans = [
        f"(min({midrank}) - max({midrank}), {i})" for i, midrank in enumerate(midranks)
    ]
    return F.expr(f"array_min(array({', '.join(spans)})).col2")


def _place() -> Column:
    return F.expr("below[widest] + through[widest]")
