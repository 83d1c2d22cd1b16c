"""Splitting condition lists with a dictionary's help, so that a name such as "lymphoma, b-cell" stays whole.

Every run of a list's pieces that has as many pieces as some term is joined to the dictionary, which may be of any
size. Most matches overlap nothing and simply stand. Where they compete, dynamic programming picks the best cover.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialmill.functions.text import strip
from trialmill.operators.skew import salted_join

_SPAN_SCHEMA = "struct<start: int, pieces: int, in_dictionary: boolean, is_name: boolean, condition_name: string>"
_SEGMENTATION_SCHEMA = (
    f"struct<covered: int, thrift: int, first_run: int, runs: array<{_SPAN_SCHEMA}>>"
)


def split_by_dictionary(
    df: DataFrame,
    key: str,
    dictionary: DataFrame,
    delimiters: str = ",|",
    min_length: int = 3,
) -> DataFrame:
    """Return ``key``, ``condition_name``, ``in_dictionary`` and ``pieces`` for each distinct name in each list.

    ``df`` has one row per ``key`` and a ``conditions`` column. Tokens separated only by commas match a ``term`` if
    they equal it when stripped, lowercased and joined by ", ". Matches are chosen to cover the most tokens
    with the fewest terms; ties are broken by earliest start, then by longest span. An unmatched token is kept
    as a name if it has at least ``min_length`` characters. An empty dictionary gives a plain delimiter split.
    """
    terms = (
        dictionary.select("term", F.lit(True))
        .toDF("condition_name", "in_dictionary")
        .dropna()
        .distinct()
    )
    # Safe to collect: n distinct term lengths require about n * n / 2 tokens in the dictionary, so n is small.
    span_lengths = {
        1,
        *(
            row[0]
            for row in terms.select(F.size(F.split("condition_name", ",")))
            .distinct()
            .collect()
        ),
    }
    candidates = salted_join(
        _runs(df, key, delimiters, sorted(span_lengths)),
        terms,
        ["condition_name"],
        [key],
        "left",
    )
    is_term = F.isnotnull("in_dictionary")
    span = F.struct(
        "start",
        "pieces",
        is_term,
        is_term | (F.col("length") >= min_length),
        "condition_name",
    ).cast(_SPAN_SCHEMA)

    span_window = Window.partitionBy(key).orderBy("start", "pieces")
    max_previous_end = F.max(F.col("start") + F.col("pieces")).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_groups = (
        candidates.filter(is_term | (F.col("pieces") == 1))
        .withColumn("overlaps", F.col("start") < max_previous_end)
        .withColumn("stretch", F.count_if(~F.col("overlaps")).over(span_window))
        .groupBy(key, "stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct(-F.col("start"), span.alias("run"))))[
                "run"
            ].alias("runs")
        )
    )
    selected_spans = overlap_groups.select(
        key, F.inline(_find_best_segmentation(F.col("runs"), max(span_lengths)))
    )
    return (
        selected_spans.filter("is_name")
        .select(key, "condition_name", "in_dictionary", "pieces")
        .distinct()
    )


def _runs(
    df: DataFrame, key: str, delimiters: str, span_lengths: list[int]
) -> DataFrame:
    """Return spans of non-empty tokens for each span length, with ``start``, ``pieces``, text and first-token ``length``."""
    conditions = F.col("conditions")
    for delimiter in delimiters.replace(",", ""):
        # Doubling a non-comma delimiter inserts an empty token, which prevents spans from crossing it.
        conditions = F.replace(conditions, F.lit(delimiter), F.lit(2 * delimiter))
    tokens = F.explode(
        F.array(F.transform(F.split(conditions, f"[{re.escape(delimiters)}]"), strip))
    )

    def build_spans_from(token: Column, start: Column) -> Column:
        def build_span(num_tokens: Column) -> Column:
            span_tokens = F.slice("split", start + 1, num_tokens)
            is_valid = (F.size(span_tokens) == num_tokens) & ~F.array_contains(
                span_tokens, ""
            )
            text = F.when(is_valid, F.lower(F.array_join(span_tokens, ", "))).alias(
                "condition_name"
            )
            return F.struct(
                start.alias("start"),
                num_tokens.alias("pieces"),
                F.length(token).alias("length"),
                text,
            )

        return F.transform(F.lit(span_lengths), build_span)

    spans = df.select(key, tokens.alias("split")).select(
        key, F.inline(F.flatten(F.transform("split", build_spans_from)))
    )
    return spans.dropna(subset="condition_name")


def _find_best_segmentation(spans: Column, max_span_length: int) -> Column:
    """Select the best non-overlapping spans. ``spans`` must be sorted by start descending, then length ascending.

    The accumulator holds the best segmentation from each of the next ``max_span_length`` tokens; greater structs are better.
    """

    def update_segmentations(acc: Column, span: Column) -> Column:
        is_new_start = span["pieces"] == 1
        is_term = span["in_dictionary"].cast("int")
        suffixes = F.slice(acc, F.when(is_new_start, 1).otherwise(2), max_span_length)
        best_suffix = F.element_at(suffixes, span["pieces"])
        scores = (
            best_suffix["covered"] + is_term * span["pieces"],
            best_suffix["thrift"] - is_term,
        )
        candidate = F.struct(
            *scores, span["pieces"], F.array_prepend(best_suffix["runs"], span)
        ).cast(_SEGMENTATION_SCHEMA)
        return F.array_prepend(
            suffixes,
            F.when(is_new_start, candidate).otherwise(F.greatest(candidate, acc[0])),
        )

    initial_state = F.array(F.struct(F.lit(0), F.lit(0), F.lit(0), F.array())).cast(
        f"array<{_SEGMENTATION_SCHEMA}>"
    )
    return F.when(F.size(spans) == 1, spans).otherwise(
        F.aggregate(spans, initial_state, update_segmentations)[0]["runs"]
    )
