"""An exact Jaccard similarity self-join using prefix filtering.

Each set's tokens are sorted by ascending frequency. Similar sets can differ in only a few tokens, so their first
shared token lies within a short prefix of each (Bayardo, Ma and Srikant, 2007; Xiao et al., 2008). The same
holds for the second and third shared tokens, which are used to split oversized blocks further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.operators.blocking import (
    MAX_SPLITS,
    hash_to_bitmask,
    find_pairs_by_block,
)
from trialmill.operators.dedup import keep_first, find_duplicate_keys
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize, materialize_with_counts

# Tokens above this fraction of all occurrences are broadcast. There are at most 100,000, and no other is a hot key.
_COMMON_TOKEN_FRACTION = 1e-5

# Floating-point tolerance, so that a bound that is exactly an integer is not rounded the wrong way.
_EPSILON = 1e-9


def find_similar_sets(
    rows: DataFrame, threshold: float, block_size: int = 512
) -> DataFrame:
    """Return all pairs ``id_a`` < ``id_b`` within a ``scope`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``rows`` must have a unique ``id``, a ``scope`` and an array of distinct ``words``. Identical sets are
    deduplicated before comparison and expanded back to row ids at the end.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    set_hash = F.unhex(F.md5(F.to_json(F.struct("scope", F.sort_array("words")))))
    members_df = materialize(
        rows.filter(F.array_size("words") > 0).withColumn("set_id", set_hash),
        "set-members",
    )
    sets_df = keep_first(members_df, ["set_id"], ["id"])

    similar_df = _verify_candidates(
        _candidates(
            _sort_tokens_by_frequency(sets_df, members_df), threshold, block_size
        ),
        members_df,
        threshold,
    )
    identical_df = find_duplicate_keys(members_df, ["set_id"]).select(
        "set_id", "set_id", F.lit(1.0)
    )
    return _expand_to_id_pairs(
        similar_df.union(identical_df), members_df.select("id", "set_id"), block_size
    )


def _sort_tokens_by_frequency(sets_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Return each set's ``tokens`` in ascending frequency order, and a ``bitmap`` that XORs one bit per word.

    A token packs a word's log frequency into the high bits and its hash into the low bits, so it sorts as an integer.
    """
    word_hash = F.xxhash64("word").alias("word")
    repeated_words_df = (
        members_df.select(F.explode("words").alias("word"))
        .groupBy(word_hash)
        .count()
        .filter(F.col("count") > 1)
    )
    counts_df, totals = materialize_with_counts(
        repeated_words_df, "word-counts", mentions=F.sum("count")
    )
    is_common = F.col("count") > _COMMON_TOKEN_FRACTION * totals["mentions"]
    # Common words get their count from the broadcast join, so salt their keys to avoid skew in the second join.
    rare_join_key = F.when(F.isnull("count"), F.col("word")).otherwise(
        F.xxhash64("id", "word")
    )
    log_frequency = F.floor(4 * F.log2(F.coalesce("count", "rare_count", F.lit(1))))
    token = F.shiftleft(log_frequency, 54).bitwiseOR(F.shiftrightunsigned("word", 10))
    sorted_sets_df = (
        sets_df.select(
            "set_id",
            "id",
            F.xxhash64("scope").alias("block"),
            F.explode("words").alias("word"),
        )
        .withColumn("word", word_hash)
        .join(F.broadcast(counts_df.filter(is_common)), "word", "left")
        .join(
            counts_df.filter(~is_common).toDF("rare_word", "rare_count"),
            rare_join_key == F.col("rare_word"),
            "left",
        )
        .groupBy("set_id", "id", "block")
        .agg(
            F.sort_array(F.collect_list(token)).alias("tokens"),
            F.count("*").alias("size"),
            F.bit_xor(hash_to_bitmask(F.col("word"))).alias("bitmap"),
        )
    )
    return materialize(sorted_sets_df.drop("set_id"), "ordered-sets")


def _candidates(
    sorted_sets_df: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return set pairs that pass the prefix and bitmap filters, by first id: ``a`` (smaller) and ``b`` (larger)."""

    def build_join_side(alias: str, min_overlap_fraction: float) -> DataFrame:
        slack = F.floor(F.col("size") * (1 - min_overlap_fraction) + _EPSILON).cast(
            "int"
        )
        padded_tokens = F.concat(
            "tokens", F.array_repeat(F.lit(0).cast("bigint"), MAX_SPLITS)
        )
        return sorted_sets_df.select(
            F.struct("size", "id", "bitmap").alias(alias),
            "block",
            slack.alias("slack"),
            F.slice(padded_tokens, 1, slack + MAX_SPLITS).alias("rest"),
        )

    smaller = F.col("indexed")
    larger = F.col("probing")
    max_hamming_distance = (smaller["size"] + larger["size"]) * (1 - threshold) / (
        1 + threshold
    ) + _EPSILON
    is_candidate = (
        F.bit_count(smaller["bitmap"].bitwiseXOR(larger["bitmap"]))
        <= max_hamming_distance
    ) & (smaller < larger)
    index_df = build_join_side("indexed", 2 * threshold / (1 + threshold))
    probe_df = build_join_side("probing", threshold)
    pairs_df = find_pairs_by_block(
        index_df,
        probe_df,
        _explode_prefix_tokens,
        _explode_prefix_tokens,
        is_candidate,
        block_size,
    )
    return pairs_df.select(smaller["id"].alias("a"), larger["id"].alias("b")).distinct()


def _explode_prefix_tokens(rows: DataFrame) -> DataFrame:
    """Emit one row per prefix token that could be the next shared one. Each skipped token decrements ``slack``."""
    exploded_df = rows.select(
        "*",
        F.posexplode(F.slice("rest", 1, F.col("slack") + 1)).alias("skipped", "token"),
    )
    updated_columns = {
        "block": F.xxhash64("block", "token"),
        "slack": F.col("slack") - F.col("skipped"),
        "rest": F.slice("rest", F.col("skipped") + 2, F.array_size("rest")),
    }
    return exploded_df.withColumns(updated_columns).select(*rows.columns)


def _verify_candidates(
    candidates_df: DataFrame, members_df: DataFrame, threshold: float
) -> DataFrame:
    for side in "ab":
        words_df = members_df.select("id", "set_id", "words").toDF(
            side, f"set_{side}", f"words_{side}"
        )
        candidates_df = candidates_df.join(words_df, side)
    overlap = F.array_size(F.array_intersect("words_a", "words_b"))
    total_size = F.array_size("words_a") + F.array_size("words_b")
    similar_df = candidates_df.filter(
        overlap >= total_size * threshold / (1 + threshold) - _EPSILON
    )
    return similar_df.select(
        "set_a", "set_b", (overlap / (total_size - overlap)).alias("similarity")
    )


def _expand_to_id_pairs(
    set_pairs_df: DataFrame, members_df: DataFrame, block_size: int
) -> DataFrame:
    left_expanded_df = members_df.toDF("one", "set_a").join(set_pairs_df, "set_a")
    pairs_df = salted_join(
        members_df.toDF("other", "set_b"),
        left_expanded_df,
        ["set_b"],
        ["other"],
        part_size=block_size,
    )
    return pairs_df.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("id_a"),
        F.greatest("one", "other").alias("id_b"),
        "similarity",
    )
