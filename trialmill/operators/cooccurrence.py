"""Exact co-occurrence counts for item pairs that share at least two baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize


def find_frequent_pairs(memberships: DataFrame, tile_size: int = 128) -> DataFrame:
    """Find item pairs that share at least two baskets, given rows of ``basket`` and ``item``.

    Returns ``item_a`` < ``item_b``, their co-occurrence count ``together``, and the per-item basket counts
    ``baskets_a`` and ``baskets_b``. Three optimizations limit pair explosion in large baskets:

    * Items that occur in only one basket cannot form a frequent pair and are pruned first.
    * Each item skips its largest basket if that has more than ``tile_size`` items. Only the largest of a
      pair's shared baskets can be skipped, so a frequent pair is still generated from another, and one
      lookup adds the skipped basket back to its count. The largest basket overall therefore generates no
      pairs, and the second largest generates only pairs that appear in the result.
    * The remaining items of a basket are split into tiles, so no task holds more than about two of its tiles.
    """
    members = materialize(
        memberships.select("basket", "item").distinct(), "memberships"
    )
    large_baskets = materialize(
        members.groupBy("basket").count().filter(F.col("count") > tile_size),
        "large-baskets",
    )
    members_with_size = members.join(
        large_baskets.withColumnRenamed("count", "size"), "basket", "left"
    )
    is_large = F.col("size").isNotNull()
    largest_basket = F.max(F.when(is_large, F.struct("size", "basket")))
    item_stats = members_with_size.groupBy("item").agg(
        F.count("*").alias("baskets"), largest_basket.alias("sits_out")
    )
    eligible_members = salted_join(
        members_with_size, item_stats.filter(F.col("baskets") > 1), ["item"], ["basket"]
    )
    eligible_members = eligible_members.filter(
        ~F.col("basket").eqNullSafe(F.col("sits_out.basket"))
    )

    is_candidate = (F.col("count") > 1) | (
        F.isnotnull("a.sits_out") & F.isnotnull("b.sits_out")
    )
    pair_counts = (
        _generate_pairs_by_tile(eligible_members, tile_size)
        .groupBy("a", "b")
        .count()
        .filter(is_candidate)
    )
    pairs = _adjust_for_skipped_basket(pair_counts, members_with_size.filter(is_large))
    return pairs.filter(F.col("together") > 1).select(
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        "together",
        F.col("a.baskets").alias("baskets_a"),
        F.col("b.baskets").alias("baskets_b"),
    )


def _generate_pairs_by_tile(members: DataFrame, tile_size: int) -> DataFrame:
    """Group each basket's items by tile pair and emit each item pair once, as the structs ``a`` and ``b``."""
    n_tiles = F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))
    replicated = members.select(
        "basket",
        F.struct("item", "baskets", "sits_out").alias("member"),
        F.pmod(F.xxhash64("item"), n_tiles).alias("home"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("away"),
    )
    low_tile = F.least("home", "away")
    high_tile = F.greatest("home", "away")
    tile_pairs = replicated.groupBy(
        "basket", low_tile.alias("low"), high_tile.alias("high")
    ).agg(F.collect_list(F.struct("home", "member")).alias("visitors"))
    pairs = tile_pairs.withColumn("one", F.explode("visitors")).withColumn(
        "other", F.explode("visitors")
    )
    belongs_to_tile_pair = (F.col("low") == F.col("high")) | (
        F.col("one.home") != F.col("other.home")
    )
    return pairs.filter(
        belongs_to_tile_pair & (F.col("one.member.item") < F.col("other.member.item"))
    ).select(F.col("one.member").alias("a"), F.col("other.member").alias("b"))


def _adjust_for_skipped_basket(
    pair_counts: DataFrame, large_basket_members: DataFrame
) -> DataFrame:
    """Add 1 to a pair's count if the smaller of its two skipped baskets also contains the other item."""
    a_has_smaller = F.col("a.sits_out") <= F.col("b.sits_out")
    join_keys = {
        "basket": F.when(a_has_smaller, F.col("a.sits_out.basket")).otherwise(
            F.col("b.sits_out.basket")
        ),
        "item": F.when(a_has_smaller, F.col("b.item")).otherwise(F.col("a.item")),
    }
    joined = pair_counts.withColumns(join_keys).join(
        large_basket_members, ["basket", "item"], "left"
    )
    return joined.withColumn(
        "together", F.col("count") + F.col("size").isNotNull().cast("int")
    )
