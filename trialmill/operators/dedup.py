"""Deduplication by key.

These operators use aggregations rather than window functions. Partial aggregation keeps one row per key in
each task before the shuffle, so even a key with billions of duplicates does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions import ColumnOrName


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    /,
    **aggs: Column,
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` ascending with nulls first.

    ``aggs`` are additional aggregates over all rows for the key. They replace columns of the same name.
    """
    return _deduplicate(F.min_by, rows, keys, order_by, aggs)


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    /,
    **aggs: Column,
) -> DataFrame:
    """Like ``keep_first``, but keep the last row per key when sorted by ``order_by``."""
    return _deduplicate(F.max_by, rows, keys, order_by, aggs)


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], /, **aggs: Column
) -> DataFrame:
    """Return duplicate values of ``keys`` with their ``count`` and any additional aggregates in ``aggs``."""
    agg_exprs = [expr.alias(name) for name, expr in aggs.items()]
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("count"), *agg_exprs)
        .filter(F.col("count") > 1)
    )


def _deduplicate(
    select_row: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggs: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggs
    ]
    selected_row = select_row(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_kept"
    )
    grouped = rows.groupBy(*keys).agg(
        selected_row, *[expr.alias(name) for name, expr in aggs.items()]
    )
    return grouped.select(*keys, "_kept.*", *aggs)
