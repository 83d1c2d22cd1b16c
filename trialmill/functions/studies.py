"""Column expressions and aggregates for study data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialmill.functions.numbers import percentage
from trialmill.functions.text import is_empty, missing_to_null, words

# In a phase column this token means "not applicable", which is a phase and not a missing value.
NOT_APPLICABLE = "NA"


def export_cell(name: str) -> Column:
    """Return the export column ``name`` with missing-value tokens replaced by null."""
    return missing_to_null(
        name, keep=[NOT_APPLICABLE] if name in ("phase", "phases") else []
    )


def count_studies() -> Column:
    """Count rows, aliased as ``number_of_studies``."""
    return F.count("*").alias("number_of_studies")


def count_status(status: str) -> Column:
    """Count rows with exactly this status, aliased as the lower-cased status."""
    return F.count_if(F.col("overall_status") == status).alias(status.lower())


def completion_rate() -> Column:
    """Return ``completed`` as a percentage of ``number_of_studies``."""
    return percentage("completed", "number_of_studies").alias("completion_rate")


def empty_field_counts() -> list[Column]:
    """Return aggregates that count missing titles, organizations, statuses and start dates."""
    return [
        F.count_if(is_empty("brief_title")).alias("empty_titles"),
        F.count_if(is_empty("org_name")).alias("empty_orgs"),
        F.count_if(F.isnull("overall_status")).alias("empty_statuses"),
        F.count_if(F.isnull("start_date")).alias("empty_dates"),
    ]


def title_words() -> Column:
    """Return the distinct words across the brief and full titles."""
    return F.array_distinct(words(F.concat_ws(" ", "brief_title", "full_title")))
