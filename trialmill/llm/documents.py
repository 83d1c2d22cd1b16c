"""Helpers for selecting operator inputs from a documents table and joining operator results back to its rows.

Operators read an integer ``doc_id`` and ``text`` and ignore all other columns, whatever their names. Null text is
treated as empty. Ids may be null or duplicated, so results use the composite key (``doc_id``, ``text_hash``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialmill.llm.tasks import store


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and sanitized ``text``, followed by ``extra_cols``."""
    return docs.select(
        *_document_key_columns(), sanitize_text().alias("text"), *extra_cols
    )


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, *extra_keys: str
) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on the document key and any ``extra_keys``, which are cast to strings."""
    join_key = _temp_column_name()
    extra_cols = [F.col(name).cast("string") for name in extra_keys]
    rejected_keys = rejected.select(
        F.struct("doc_id", "text_hash", *extra_cols).alias(join_key)
    )
    return docs.join(
        rejected_keys,
        F.struct(*_document_key_columns(), *extra_cols) == F.col(join_key),
        "left_anti",
    )


def select_distinct_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` for each document key in ``selected``.

    Ties between rows with the same id and text are broken on the other columns, so deduplication is deterministic.
    """
    join_key = _temp_column_name()
    row_num_col = _temp_column_name()
    tiebreak_cols = [
        docs["`" + name.replace("`", "``") + "`"]
        for name in docs.columns
        if name != "text"
    ]
    dedup_window = Window.partitionBy(join_key).orderBy(
        F.to_json(F.struct(*tiebreak_cols))
    )
    selected_keys = selected.select(F.struct("doc_id", "text_hash").alias(join_key))
    candidates = docs.withColumn(join_key, F.struct(*_document_key_columns())).join(
        selected_keys, join_key, "left_semi"
    )
    return (
        candidates.withColumn(row_num_col, F.row_number().over(dedup_window))
        .filter(F.col(row_num_col) == 1)
        .drop(join_key, row_num_col)
    )


def filter_kept_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Return one row per document flagged ``kept`` in ``filter_results``, which must cover every row of ``docs``.

    Like ``select_distinct_documents``, but faster when most rows are kept, because only duplicates are sorted.
    """
    doc_stats = filter_results.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("rows"), F.some("kept").alias("kept")
    )
    duplicate_or_rejected = store(
        doc_stats.filter((F.col("rows") > 1) | ~F.col("kept")), "exceptions"
    )
    return exclude_documents(docs, duplicate_or_rejected).union(
        select_distinct_documents(docs, duplicate_or_rejected.filter("kept"))
    )


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    ]


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
