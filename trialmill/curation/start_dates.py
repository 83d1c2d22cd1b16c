"""Trace missing start dates back to the source export and backfill those lost during loading."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.functions.dates import count_date_parts, readable_date
from trialmill.functions.text import missing_to_null
from trialmill.loading.export import build_keyed_rows
from trialmill.operators.columns import normalize_headers, require_columns
from trialmill.sources.store import Snapshot, open_store

log = logging.getLogger(__name__)

MISSING_START_DATES = "missing_start_dates"

_PRECISIONS = ["year", "month", "day"]


def trace_start_dates(
    studies: DataFrame, export: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return each undated study with the ``cause``, the first export row matching its key, and that row's date.

    ``date_formats`` are fallback Spark datetime patterns, such as ``M/d/yyyy``, for values the default formats
    cannot parse. No dates are imputed; ``date_precision`` is the finest date part present in the source value.
    """
    normalized = normalize_headers(export)
    require_columns(normalized, ["src_row", "start_date"])
    source_struct = F.struct("src_row", F.col("start_date").alias("source_text"))
    source_rows = (
        build_keyed_rows(normalized.withColumn("src_row", source_struct))
        .groupBy("study_key")
        .agg(F.min("src_row").alias("source"))
    )
    traced = (
        studies.filter(F.isnull("start_date"))
        .join(source_rows, "study_key", "left")
        .select("study_key", "source.*")
    )
    parsed_date = readable_date("source_text", date_formats)
    cause = (
        F.when(F.isnull("src_row"), "not_in_export")
        .when(missing_to_null("source_text").isNull(), "missing_in_source")
        .when(parsed_date.isNotNull(), "lost_in_load")
        .otherwise("unreadable")
    )
    precision = F.try_element_at(
        F.lit(_PRECISIONS), count_date_parts("source_text", date_formats)
    )
    classified = traced.select(
        "study_key", cause.alias("cause"), "src_row", "source_text"
    )
    return classified.withColumns(
        {"start_date": parsed_date, "date_precision": precision}
    )


def recover_start_dates(
    studies: DataFrame, export: DataFrame, target: str, date_formats: Sequence[str] = ()
) -> Snapshot:
    """Publish the trace results as ``missing_start_dates``, and all ``studies`` with recovered dates backfilled.

    ``date_precision`` is set for dates recovered in this run or an earlier one. All other columns, including keys,
    are unchanged. The ``causes`` commit metadata counts the undated studies by cause.
    """
    draft = open_store(studies.sparkSession, target).edit()
    traces = draft.write(
        MISSING_START_DATES, trace_start_dates(studies, export, date_formats)
    )
    backfill_cols = "start_date", "date_precision"
    recovered = traces.dropna(subset="start_date").select(
        "study_key", F.struct(*backfill_cols).alias("found")
    )
    backfill_exprs = {
        name: F.coalesce(*{name} & set(studies.columns), f"found.{name}")
        for name in backfill_cols
    }
    draft.write(
        "studies",
        studies.join(recovered, "study_key", "left")
        .withColumns(backfill_exprs)
        .drop("found"),
    )
    cause_counts = dict(traces.groupBy("cause").count().collect())
    log.info("undated studies by cause: %s", cause_counts)
    return draft.commit(causes=cause_counts)
