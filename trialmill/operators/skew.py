"""Salted joins for skewed data, where a few hot keys account for most of the rows.

Adaptive query execution splits a hot key only if both sides of the join come directly from a shuffle. That covers
joins between stored tables, but not the common pattern of joining group aggregates back to their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.sources.scratch import materialize_with_counts

# Session config: a key with more rows than this is split into salt buckets of about this size.
HOT_KEY_ROWS_CONF = "spark.trialmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    part_size: int | None = None,
) -> DataFrame:
    """Return ``df.join(lookup_df, on, how)``, salting the hot keys of ``df`` to spread them across tasks.

    The salt is a hash of ``salt_cols``, which should distinguish the rows of a hot key. It is deterministic, so
    task retries assign the same salts. Only the lookup rows of hot keys are replicated. Use a small
    ``part_size`` if each row matches many lookup rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    part_size = part_size or int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = F.xxhash64(*on)
    bucket_counts_df = df.groupBy(key_hash.alias("_key_hash")).agg(
        F.ceil(F.count("*") / part_size).alias("_parts")
    )
    # Materialize the hot keys so they are computed once for both sides and broadcast only if small enough.
    hot_keys_df, counts = materialize_with_counts(
        bucket_counts_df.filter(F.col("_parts") > 1), "hot-keys", keys=F.count("*")
    )
    if not counts["keys"]:
        return df.join(lookup_df, list(on), how)
    num_buckets = F.coalesce("_parts", F.lit(1))

    def with_bucket_counts(side_df: DataFrame) -> DataFrame:
        return side_df.withColumn("_key_hash", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )

    salted_df = with_bucket_counts(df).select(
        *df.columns, F.pmod(F.xxhash64(*salt_cols), num_buckets).alias("_part")
    )
    replicated_df = with_bucket_counts(lookup_df).select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_part"),
    )
    return salted_df.join(replicated_df, [*on, "_part"], how).drop("_part")
