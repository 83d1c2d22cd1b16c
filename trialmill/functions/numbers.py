"""Ratios and percentages with decimal half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialmill.functions import ColumnOrName, as_column


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide two integers and round half away from zero; return null if the denominator is 0.

    Uses decimal division because in binary floating point 201 / 20,000 would round down to 1.00%.
    """
    ratio = F.try_divide(
        as_column(numerator).cast("decimal(22,0)"),
        as_column(denominator).cast("bigint"),
    )
    return F.round(ratio, scale).cast("double")


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0."""
    return rounded_ratio(as_column(part).cast("bigint") * 100, total, 2)
