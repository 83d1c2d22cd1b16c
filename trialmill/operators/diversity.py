"""Enforce l-diversity by merging Mondrian groups until each has enough distinct sensitive values.

Follows the definition in Machanavajjhala et al. (2006). The Mondrian splits form a tree whose smallest diverse
nodes seed the equivalence classes. Each non-diverse node with a diverse parent is then merged into the class in
its sibling subtree whose bounds it expands least. Undoing the split instead would generalize every record in that
subtree, and a single value covering half of the table would collapse the whole table into one class.

All tree levels are evaluated in one aggregation, so the number of steps does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.operators.mondrian import get_ancestor_partitions
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize

_TASK_ROWS = 100_000


def diverse_groups(
    members: DataFrame,
    sensitive_column: str,
    min_distinct: int,
    size: int,
    n_columns: int,
) -> DataFrame:
    """Map each ``part`` to a ``merged_part`` with at least ``min_distinct`` distinct values of ``sensitive_column``.

    ``members`` is the materialized output of ``assign_mondrian_groups`` for groups of ``size`` over ``n_columns``
    columns, with the sensitive column added. Nulls provide no privacy and are not counted. The result is empty
    if the whole table has too few distinct values.
    """
    n_rows = members.count()
    # Repartition explicitly: these small tables explode each row once per tree level, which size estimates miss.
    n_tasks = max(
        n_rows // _TASK_ROWS, members.sparkSession.sparkContext.defaultParallelism
    )
    cells = members.groupBy("part", F.col(sensitive_column).alias("value")).agg(
        _bounding_box(n_columns, F.count("*"))
    )
    cells = materialize(cells, "cells").repartitionByRange(n_tasks, "part")
    nodes = materialize(
        _evaluate_node_diversity(cells, min_distinct, n_columns, n_rows, size),
        "judged-parts",
    )

    diverse_nodes = nodes.filter("is_diverse")
    parent_nodes = diverse_nodes.select(F.col("parent").alias("node"))
    seeds = materialize(
        diverse_nodes.join(parent_nodes, "node", "left_anti").select("node", "box"),
        "seeds",
    )
    seeds = seeds.repartition(n_tasks, "node")
    nodes_to_merge = materialize(
        nodes.filter("NOT is_diverse").join(diverse_nodes, "parent", "left_semi"),
        "strays",
    )
    seed_ancestor = F.explode(
        get_ancestor_partitions(F.col("node.first"), n_rows, size)
    )
    candidates = seeds.select(
        F.col("node.first").alias("seed"),
        F.col("box").alias("seed_box"),
        seed_ancestor.alias("parent"),
    )
    candidates = salted_join(candidates, nodes_to_merge, ["parent"], ["seed"])
    best_seed = F.min(
        F.struct(_box_merge_cost(F.col("box"), F.col("seed_box")), "seed")
    )["seed"]
    classes = (
        candidates.groupBy("node")
        .agg(best_seed)
        .union(seeds.select("node", "node.first"))
        .toDF("node", "merged_part")
    )

    group_ancestor = F.explode(get_ancestor_partitions(F.col("part"), n_rows, size))
    groups = cells.select("part").distinct().withColumn("node", group_ancestor)
    return salted_join(
        groups, materialize(classes, "diverse-classes"), ["node"], ["part"]
    ).drop("node")


def _evaluate_node_diversity(
    cells: DataFrame, min_distinct: int, n_columns: int, n_rows: int, size: int
) -> DataFrame:
    """Return every tree ``node`` with its ``parent``, bounding ``box`` and ``is_diverse`` flag."""
    ancestors = cells.withColumn(
        "path", get_ancestor_partitions(F.col("part"), n_rows, size)
    )
    ancestors = ancestors.select(
        "value", "box.*", "path", F.posexplode("path").alias("depth", "node")
    )
    ancestors = ancestors.withColumn("parent", F.get("path", F.col("depth") - 1))
    by_value = (
        ancestors.groupBy("node", "parent", "value")
        .agg(_bounding_box(n_columns, F.sum("rows")))
        .select("*", "box.*")
    )
    is_diverse = (F.count("value") >= min_distinct).alias("is_diverse")
    return by_value.groupBy("node", "parent").agg(
        _bounding_box(n_columns, F.sum("rows")), is_diverse
    )


def _bounding_box(n_columns: int, rows: Column) -> Column:
    """Return an aggregate expression for a group's rank bounds in each column, with ``rows`` as its row count."""
    lower_bounds = F.array(*[F.min(F.col("below")[i]) for i in range(n_columns)])
    upper_bounds = F.array(*[F.max(F.col("through")[i]) for i in range(n_columns)])
    return F.struct(
        lower_bounds.alias("below"), upper_bounds.alias("through"), rows.alias("rows")
    ).alias("box")


def _box_merge_cost(left: Column, right: Column) -> Column:
    """Return the increase in rank span from merging two bounding boxes, weighted by their row counts."""

    def total_span(lower_bounds: Column, upper_bounds: Column) -> Column:
        widths = F.zip_with(upper_bounds, lower_bounds, lambda high, low: high - low)
        return F.aggregate(
            widths, F.lit(0).cast("bigint"), lambda acc, width: acc + width
        )

    merged_span = total_span(
        F.zip_with(left["below"], right["below"], lambda x, y: F.least(x, y)),
        F.zip_with(left["through"], right["through"], lambda x, y: F.greatest(x, y)),
    )
    return sum(
        box["rows"].cast("double")
        * (merged_span - total_span(box["below"], box["through"]))
        for box in (left, right)
    )
