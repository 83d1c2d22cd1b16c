"""Date parsing and arithmetic on timezone-naive timestamps."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialmill.functions import ColumnOrName, as_column

# Dates outside this range are typos or placeholders such as 9999-12-31.
EARLIEST_DATE = date(1677, 9, 22)
LATEST_DATE = date(2262, 4, 11)

_DATE_PATTERN = r"\A[0-9]{4}(-[0-9]{1,2}){0,2}\z"


def date_literal(value: date) -> Column:
    """Return a date literal that is unaffected by time zone settings."""
    return F.lit(value.isoformat()).cast("date")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the same wall-clock time as ``value``."""
    return F.lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the audit columns."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def readable_date(text: ColumnOrName, further_forms: Sequence[str] = ()) -> Column:
    """Strictly parse ``yyyy-M-d``, ``yyyy-M`` or ``yyyy``, defaulting omitted parts to 1. Return null if invalid.

    ``further_forms`` are fallback Spark datetime patterns, such as ``M/d/yyyy``, tried in order.
    """
    text_col = as_column(text)
    parsed_date = F.when(
        text_col.rlike(_DATE_PATTERN), _null_if_out_of_range(text_col.try_cast("date"))
    )
    return F.coalesce(
        parsed_date,
        *[_null_if_out_of_range(F.try_to_date(text_col, fmt)) for fmt in further_forms],
    )


def count_date_parts(text: ColumnOrName, further_forms: Sequence[str] = ()) -> Column:
    """Count the parts (year, month, day) present in a date string; return null if it cannot be parsed."""
    part_count = F.when(
        readable_date(text).isNotNull(), F.array_size(F.split(text, "-"))
    )
    for fmt in further_forms:
        pattern_letters = set(re.sub("'[^']*'", "", fmt))
        matches_format = _null_if_out_of_range(F.try_to_date(text, fmt)).isNotNull()
        part_count = part_count.when(
            matches_format,
            (
                3
                if pattern_letters & set("dD")
                else 2 if pattern_letters & set("ML") else 1
            ),
        )
    return part_count


def days_until(as_of: date, start: ColumnOrName) -> Column:
    """Return the signed number of days from ``start`` to ``as_of``."""
    return F.datediff(date_literal(as_of), start)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.dayofmonth(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact signed number of seconds from ``start`` to ``end``, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def _null_if_out_of_range(parsed_date: Column) -> Column:
    return F.when(
        parsed_date.between(date_literal(EARLIEST_DATE), date_literal(LATEST_DATE)),
        parsed_date,
    )
