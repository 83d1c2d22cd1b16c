"""Exact similarity join on Levenshtein edit distance.

If two strings are at most k edits apart and one is split into k + 1 segments, at least one segment appears
unchanged in the other, near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Removing that
segment from both strings preserves the distance bound, so oversized blocks can be split recursively.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.operators.blocking import hash_to_bitmask, find_pairs_by_block


def find_fuzzy_matches(
    texts: DataFrame,
    terms: DataFrame,
    max_distance: int,
    block_size: int = 256,
    scope: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Return the distinct ``text`` and ``term`` pairs within ``max_distance`` edits, with their ``distance``.

    An edit inserts, deletes or replaces one code point. Equal values match at distance 0. If given, ``scope``
    maps a text column name to a blocking key, and only values with the same key are compared.
    """

    def prepare_join_side(
        rows: DataFrame, column: str, alias: str, max_length_diff: int
    ) -> DataFrame:
        """Emit one row per term length a value could match. ``surplus`` is the value's length minus the term's."""
        with_bitmaps = rows.select(
            _with_bitmaps(column).alias(alias), F.col(column).alias("rest")
        )
        scoped = with_bitmaps.withColumn(
            "block", F.xxhash64(scope("rest")) if scope else F.lit(0)
        )
        length_diff = F.explode(
            F.sequence(
                F.lit(-max_length_diff),
                F.least(F.lit(max_length_diff), F.length("rest")),
            )
        )
        block_key = F.xxhash64("block", F.length("rest") - F.col("surplus"))
        return scoped.withColumn("surplus", length_diff).withColumn("block", block_key)

    text, term = F.col("probing"), F.col("indexed")
    distance = F.levenshtein(text["value"], term["value"], max_distance)
    char_hamming, bigram_hamming = (
        F.bit_count(text[name].bitwiseXOR(term[name]))
        for name in ("letters", "bigrams")
    )
    pairs = find_pairs_by_block(
        prepare_join_side(terms, "term", "indexed", 0),
        prepare_join_side(texts, "text", "probing", max_distance),
        partial(_explode_segments, edits=max_distance, may_shift=False),
        partial(_explode_segments, edits=max_distance, may_shift=True),
        (char_hamming <= 2 * max_distance)
        & (bigram_hamming <= 4 * max_distance)
        & (distance >= 0),
        block_size,
    )
    return (
        pairs.select(text["value"], term["value"], distance)
        .toDF("text", "term", "distance")
        .distinct()
    )


def _with_bitmaps(column: str) -> Column:
    """Return a struct of the value and two 64-bit XOR bitmaps, one of its characters and one of its bigrams.

    An edit flips at most two character bits and four bigram bits, which prunes most pairs cheaply.
    """

    def build_bitmap(ngrams: Column) -> Column:
        return F.aggregate(
            ngrams,
            F.lit(0).cast("bigint"),
            lambda acc, ngram: acc.bitwiseXOR(hash_to_bitmask(ngram)),
        )

    chars = F.split(column, "")
    bigrams = F.zip_with(
        F.array_prepend(chars, ""),
        chars,
        lambda prev_char, char: F.xxhash64(prev_char, char),
    )
    return F.struct(
        F.col(column).alias("value"),
        build_bitmap(chars).alias("letters"),
        build_bitmap(bigrams).alias("bigrams"),
    )


def _explode_segments(rows: DataFrame, edits: int, may_shift: bool) -> DataFrame:
    """Emit one row per segment and candidate position, for a term ``surplus`` characters shorter than ``rest``.

    A match has some unchanged segment i with at most i edits before it and the remaining edits after it,
    which bounds its shift from both ends of the string.
    """
    segment = F.col("segment")
    length_diff = F.col("surplus")
    shift = F.col("shift")
    term_length = F.length("rest") - length_diff
    begin, end = (
        F.floor(term_length * i / (edits + 1)).cast("int")
        for i in (segment, segment + 1)
    )
    segment_positions = (
        rows.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(edits))))
        .withColumn(
            "shift", F.explode(F.sequence(-segment, segment)) if may_shift else F.lit(0)
        )
        .filter(F.abs(shift - length_diff) <= edits - segment)
        .withColumns({"begin": begin + shift, "end": end + shift})
        .filter((F.col("begin") >= 0) & (F.col("end") <= F.length("rest")))
    )
    segment_text = F.substr("rest", F.col("begin") + 1, F.col("end") - F.col("begin"))
    remainder = F.concat(F.left("rest", "begin"), F.substr("rest", F.col("end") + 1))
    sub_blocks = segment_positions.withColumns(
        {"block": F.xxhash64("block", segment, segment_text), "rest": remainder}
    )
    return sub_blocks.select(*rows.columns)
