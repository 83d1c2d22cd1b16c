"""Similarity joins that use blocking to compare only items with the same block key."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_counts,
)

MAX_SPLITS = 4

# Allow a split to increase comparisons temporarily: removing shared boilerplate takes several splits.
_MAX_GROWTH = 4

BlockSplitter = Callable[[DataFrame], DataFrame]


def find_pairs_by_block(
    index: DataFrame,
    probes: DataFrame,
    split_index: BlockSplitter,
    split_probes: BlockSplitter,
    predicate: Column,
    block_size: int,
) -> DataFrame:
    """Return pairs of ``indexed`` values from ``index`` and ``probing`` values from ``probes`` matching ``predicate``.

    Both inputs must have a ``block`` column. A splitter expands each row into a few rows in sub-blocks, such that
    a similar pair that shared a block still shares one. Blocks with more than ``block_size`` indexed rows are
    split again, so common words or suffixes do not cause quadratic work. Oversized blocks that splitting cannot
    reduce contain highly similar items; a salted join spreads their comparisons across tasks, so no matches
    are lost. The result may contain duplicate pairs.
    """
    candidate_dfs = []
    skewed_index_dfs = []
    skewed_probe_dfs = []
    for depth in range(1, MAX_SPLITS + 1):
        index = split_index(index)
        probes = split_probes(probes)
        oversized_counts = (
            index.groupBy("block").count().filter(F.col("count") > block_size)
        )
        oversized, counts = materialize_with_counts(
            oversized_counts, "crowded-blocks", blocks=F.count("*")
        )
        small_block_index = (
            index.join(oversized, "block", "left_anti") if counts["blocks"] else index
        )
        # Force a sort-merge join to prevent a broadcast: size estimates miss the rows added by splitting.
        candidate_dfs.append(
            probes.join(small_block_index.hint("shuffle_merge"), "block")
        )
        if not counts["blocks"]:
            break
        index, probes = materialize_all(
            index=_filter_to_blocks(index, oversized),
            probes=_filter_to_blocks(probes, oversized),
        )
        splittable = (
            _find_splittable_blocks(index, oversized, split_index)
            if depth < MAX_SPLITS
            else oversized.limit(0)
        )
        skewed_index_dfs.append(index.join(splittable, "block", "left_anti"))
        skewed_probe_dfs.append(probes.join(splittable, "block", "left_anti"))
        index = _filter_to_blocks(index, splittable)
        probes = _filter_to_blocks(probes, splittable)
    if skewed_index_dfs:
        index = reduce(DataFrame.union, skewed_index_dfs)
        probes = reduce(DataFrame.union, skewed_probe_dfs)
        candidate_dfs.append(
            salted_join(index, probes, ["block"], ["indexed"], part_size=block_size)
        )
    return reduce(
        DataFrame.union,
        [
            pairs.select("indexed", "probing").filter(predicate)
            for pairs in candidate_dfs
        ],
    )


def hash_to_bitmask(value: Column) -> Column:
    """Hash ``value`` to a bigint with one bit set, for bitmaps that a match predicate can compare cheaply."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(value), F.lit(64))
    )


def _filter_to_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame:
    return df.join(blocks, "block", "left_semi")


def _find_splittable_blocks(
    index: DataFrame, oversized: DataFrame, split_index: BlockSplitter
) -> DataFrame:
    """Return the oversized blocks where another split would multiply comparisons by less than ``_MAX_GROWTH``."""
    sub_blocks = (
        split_index(index.withColumn("parent", F.col("block")))
        .groupBy("parent", "block")
        .count()
    )
    split_costs = sub_blocks.groupBy(F.col("parent").alias("block")).agg(
        F.sum(F.pow("count", 2)).alias("after")
    )
    splittable = split_costs.join(oversized, "block").filter(
        F.col("after") < _MAX_GROWTH * F.pow("count", 2)
    )
    return materialize(splittable.select("block"), "divisible-blocks")
