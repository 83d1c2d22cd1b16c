"""Z-ordering: a single sort key that clusters rows by several columns at once (Morton, 1966).

A lexicographic sort helps filters on its first column but barely helps those on its last. Interleaving the columns'
bits gives each run of rows a narrow range in every column. The bits come from each value's quantile rank, so
strings and dates can be combined, and skewed values are still distributed evenly along the curve.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sample size for estimating quantiles. It affects only the sort order, not query results.
_SAMPLE_ROWS = 10_000


class Dimension(NamedTuple):
    """A string or numeric column and its number of Z-value bits. More bits improve pruning for selective filters."""

    value: Column
    bits: int


def with_z_value(
    df: DataFrame, output_col: str, dimensions: Sequence[Dimension], sample_key: str
) -> DataFrame:
    """Add each row's Z-value as the int column ``output_col``. Rows are sampled by a hash of ``sample_key``."""
    rank_cols = [f"_rank{i}" for i in range(len(dimensions))]
    sample_df = df.orderBy(F.xxhash64(sample_key)).limit(_SAMPLE_ROWS)
    sample = (
        sample_df.select(*[dim.value for dim in dimensions]).toDF(*rank_cols).toArrow()
    )
    ranked_df = df.withColumns(
        {
            col: _quantile_rank(dim, sample[col].to_pylist())
            for col, dim in zip(rank_cols, dimensions)
        }
    )
    # Interleave each dimension's bits evenly across the Z-value, most significant bit first.
    bit_order = sorted(
        (i / bits, col, bits - 1 - i)
        for col, (_, bits) in zip(rank_cols, dimensions)
        for i in range(bits)
    )
    z_value_sql = " + ".join(
        f"getbit({col}, {bit}) * {1 << position}"
        for position, (_, col, bit) in enumerate(reversed(bit_order))
    )
    return ranked_df.withColumn(output_col, F.expr(z_value_sql)).drop(*rank_cols)


def _quantile_rank(dimension: Dimension, sample: list) -> Column:
    """Return the midrank of the quantiles that the value spans, so that two frequent values never share a rank."""
    value = dimension.value
    num_buckets = 1 << dimension.bits
    sorted_sample = sorted(sample, key=lambda x: (x is not None, x))
    quantiles = [
        sorted_sample[(2 * i + 1) * len(sorted_sample) // (2 * num_buckets)]
        for i in range(num_buckets if sorted_sample else 0)
    ]
    bounds = [quantile for quantile in quantiles if quantile is not None]
    if not bounds:
        return F.lit(0)
    num_null_buckets = num_buckets - len(bounds)

    def accumulate_rank(acc: Column, bound: Column) -> Column:
        return acc + (bound < value).cast("int") + (bound <= value).cast("int")

    doubled_rank = F.aggregate(
        F.lit(bounds), F.lit(2 * num_null_buckets), accumulate_rank
    )
    return F.least(
        F.shiftright(F.coalesce(doubled_rank, F.lit(num_null_buckets)), 1),
        F.lit(num_buckets - 1),
    )
