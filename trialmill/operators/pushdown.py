"""Predicate pushdown for joins: filter the large side by the small side's keys so that its scan can skip data.

Parquet prunes only on literals. These filters allow false positives but never false negatives, and the join
still runs afterwards, so the size limits affect only the query plan, not the result.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions import quoted, sql_text
from trialmill.sources.scratch import materialize

# Limits on values collected to the driver. The numeric limit is higher because numbers are merged into a few ranges.
_MAX_TEXTS = 1000
_MAX_NUMBERS = 1 << 17
_MAX_RANGES = 64


class LookupKeys:
    """The distinct non-null values of a single-column DataFrame, materialized for semi and anti joins."""

    def __init__(self, keys_df: DataFrame) -> None:
        (self.column,) = keys_df.columns
        self.values = materialize(keys_df.dropna().distinct(), "keys")
        self._listed = _collect_if_small(self.values)

    def within(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Return the rows whose ``column`` matches a key. ``column`` defaults to the key column's name."""
        column = column or self.column
        return self._join(
            df.filter(_build_pushdown_predicate(column, self._listed)),
            column,
            "left_semi",
        )

    def outside(self, df: DataFrame, column: str | None = None) -> DataFrame:
        """Return the rows whose ``column`` does not match any key."""
        return self._join(df, column or self.column, "left_anti")

    def _join(self, df: DataFrame, column: str, how: str) -> DataFrame:
        return df.join(self.values.toDF(column), column, how).select(
            *map(quoted, df.columns)
        )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows matching the single-column ``keys_df`` (null-safe). Keys are collected eagerly."""
    (column,) = keys_df.columns
    return df.filter(
        _build_pushdown_predicate(column, _collect_if_small(keys_df.distinct()))
    )


def isin_strings(column: str, values: Collection[str]) -> Column:
    """Build an IN predicate over any number of strings with a single JVM call."""
    return (
        F.expr(f"{quoted(column)} IN ({', '.join(map(sql_text, values))})")
        if values
        else F.lit(False)
    )


def compute_covering_ranges(
    values: Sequence[int], max_ranges: int
) -> list[tuple[int, int]]:
    """Cover the distinct, ascending ``values`` as tightly as possible with at most ``max_ranges`` inclusive ranges."""
    gaps = {
        i: values[i] - values[i - 1]
        for i in range(1, len(values))
        if values[i] > values[i - 1] + 1
    }
    split_points = [
        0,
        *sorted(nlargest(max_ranges - 1, gaps, key=gaps.get)),
        len(values),
    ]
    return [
        (values[start], values[end - 1])
        for start, end in pairwise(split_points)
        if end > start
    ]


def _collect_if_small(keys_df: DataFrame) -> list | None:
    max_values = _MAX_TEXTS if keys_df.dtypes[0][1] == "string" else _MAX_NUMBERS
    values = keys_df.limit(max_values + 1).toArrow()[0].to_pylist()
    return values if len(values) <= max_values else None


def _build_pushdown_predicate(column: str, values: list | None) -> Column:
    if values is None:
        return F.lit(True)
    non_null_values = sorted(value for value in values if value is not None)
    if non_null_values and isinstance(non_null_values[0], int):
        ranges = compute_covering_ranges(non_null_values, _MAX_RANGES)
        predicate = F.expr(
            " OR ".join(
                f"{quoted(column)} >= {low} AND {quoted(column)} <= {high}"
                for low, high in ranges
            )
        )
    else:
        predicate = isin_strings(column, non_null_values)
    return predicate | F.isnull(quoted(column)) if None in values else predicate
