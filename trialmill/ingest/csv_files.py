"""Parse delivered CSV files, stored one per row as ``file_id`` and ``body``, using each file's own header."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions import quoted
from trialmill.functions.csv_text import (
    CELL_TYPES,
    extract_header,
    split_records,
    parse_fields,
    widest_type,
)
from trialmill.functions.studies import export_cell
from trialmill.functions.text import header_cell, join_items, missing_to_null, recode
from trialmill.ingest.staging import stage
from trialmill.model import RECORD_COLUMNS, REQUIRED_COLUMNS, WAREHOUSE_COLUMN_MAPPING
from trialmill.sources.csv_io import ABSENT_FIELDS_COLUMN, UNCLOSED_QUOTE_REASON
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Snapshot, open_store

log = logging.getLogger(__name__)

STAGING_TABLE = "delivered_records"
TYPED_TABLE = "typed_records"
COLUMN_TYPES = "column_types"

# Lineage columns for typed records. Normalised headers never contain a hyphen, so these names cannot collide.
SOURCE_FILE = "source-file"
SOURCE_RECORD = "source-record"


def parse_deliveries(
    files: DataFrame, records: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record with the twelve known columns as strings, or one rejected row per invalid file.

    Each ``body`` is split into records, unless ``records`` supplies them as rows of ``file_id``, ``record_no`` and
    ``record``. ``src_absent`` lists the file's missing columns. The ``keep`` columns of ``files`` are passed through.
    """
    is_rejected = F.col("reason").isNotNull()
    column_indexes = F.transform(
        F.lit(list(RECORD_COLUMNS)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    layouts = _with_header(files, WAREHOUSE_COLUMN_MAPPING).withColumns(
        {
            "width": F.array_size("header"),
            "places": column_indexes,
            ABSENT_FIELDS_COLUMN: _missing_columns(),
        }
    )
    layouts = layouts.withColumn("refused_body", F.when(is_rejected, F.col("body")))
    if records is None:
        exploded = F.posexplode_outer(
            F.when(~is_rejected, split_records("body"))
        ).alias("record_no", "record")
        rows = layouts.select("*", exploded).filter(
            is_rejected | (F.col("record_no") > 0)
        )
    else:
        valid_file_records = records.join(
            materialize(layouts.filter(~is_rejected), "csv-layouts"), "file_id"
        )
        rows = valid_file_records.unionByName(
            layouts.filter(is_rejected), allowMissingColumns=True
        )
    has_extra_fields = F.array_size("fields") > F.col("width")
    parsed = rows.withColumn("fields", parse_fields("record")).select(
        "file_id",
        "record_no",
        *[
            F.get("fields", F.col("places")[i]).alias(name)
            for i, name in enumerate(RECORD_COLUMNS)
        ],
        ABSENT_FIELDS_COLUMN,
        *keep,
        F.coalesce("reason", F.when(has_extra_fields, "too_many_fields")).alias(
            "reason"
        ),
        F.coalesce("refused_body", F.when(has_extra_fields, F.col("record"))).alias(
            "body"
        ),
    )
    return parsed.withColumns({name: export_cell(name) for name in RECORD_COLUMNS})


def load_deliveries(
    files: DataFrame, target: str, records: DataFrame | None = None
) -> Snapshot:
    """Publish ``delivered_records`` (a valid source for ``load_export``) and ``quarantine``."""
    parsed = parse_deliveries(files, records).withColumn(
        "src_row", F.struct("file_id", "record_no")
    )
    return stage(parsed, target, STAGING_TABLE, ["file_id", "record_no"]).commit()


def audit_headers(files: DataFrame) -> DataFrame:
    """Report each file's most severe deviation from the expected header, and its missing columns."""
    missing_columns = _missing_columns()
    unknown_count = F.array_size(
        F.filter("header", lambda name: ~name.isin(*RECORD_COLUMNS))
    )
    drift_status = (
        F.when(
            F.arrays_overlap(missing_columns, F.lit(list(REQUIRED_COLUMNS))),
            "required_absent",
        )
        .when((F.array_size(missing_columns) > 0) | (unknown_count > 0), "drift")
        .otherwise("ok")
    )
    return _with_header(files, WAREHOUSE_COLUMN_MAPPING).select(
        "file_id",
        F.coalesce("reason", drift_status).alias("verdict"),
        F.array_size("header").alias("header_fields"),
        unknown_count.alias("unknown_fields"),
        join_items(missing_columns, ",").alias("absent_columns"),
    )


def infer_types(files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Infer the narrowest type in ``CELL_TYPES`` that fits each column's values across all valid files."""
    cells = _get_valid_records(files, records).select(
        "is_header", F.inline(F.arrays_zip("header", "fields"))
    )
    values = cells.select(
        "*", F.when(~F.col("is_header"), missing_to_null("fields")).alias("value")
    )
    return values.groupBy(F.col("header").alias("column_name")).agg(
        F.count_if("is_header").alias("files"),
        F.count("value").alias("filled"),
        widest_type(F.col("value")).alias("inferred_type"),
    )


def load_typed(
    files: DataFrame, target: str, records: DataFrame | None = None
) -> Snapshot:
    """Publish ``typed_records``, with the union of all files' columns, and the inferred ``column_types``.

    Missing-value tokens are replaced with null before casting, so they do not prevent a column from being numeric.
    """
    draft = open_store(files.sparkSession, target).edit()
    inferred = draft.write(COLUMN_TYPES, infer_types(files, records))
    column_types = dict(
        sorted(inferred.select("column_name", "inferred_type").collect())
    )
    log.info("column types: %s", column_types)
    raw_columns = [
        F.get("fields", F.array_position("header", name).cast("int") - 1).alias(name)
        for name in column_types
    ]
    data_rows = _get_valid_records(files, records).filter(~F.col("is_header"))
    raw_records = data_rows.select("file_id", "record_no", *raw_columns).toDF(
        SOURCE_FILE, SOURCE_RECORD, *column_types
    )
    typed_columns = [
        missing_to_null(name).cast(CELL_TYPES[type_name]).alias(name)
        for name, type_name in column_types.items()
    ]
    draft.write(
        TYPED_TABLE, raw_records.select(SOURCE_FILE, SOURCE_RECORD, *typed_columns)
    )
    return draft.commit()


def unpivot_typed_records(records: DataFrame) -> DataFrame:
    """Unpivot ``typed_records`` to one row per non-null cell, with a separate value column for each type."""
    value_columns = {
        "bigint": "integer_value",
        "double": "number_value",
        "string": "text_value",
    }

    def build_cell_struct(name: str, column_type: str | None) -> Column:
        values = [
            (
                F.col(quoted(name))
                if value_type == column_type
                else F.lit(None).cast(value_type)
            )
            for value_type in value_columns
        ]
        aliased = [
            value.alias(alias) for value, alias in zip(values, value_columns.values())
        ]
        return F.struct(F.lit(name).alias("column_name"), *aliased)

    cells = [
        build_cell_struct(name, column_type)
        for name, column_type in records.dtypes[2:] or [("", None)]
    ]
    lineage_columns = F.col(SOURCE_FILE).alias("file_id"), F.col(SOURCE_RECORD).alias(
        "record_no"
    )
    return records.select(*lineage_columns, F.inline(F.array(*cells))).dropna(
        "all", subset=list(value_columns.values())
    )


def _get_valid_records(files: DataFrame, records: DataFrame | None) -> DataFrame:
    """Parse valid files into ``fields``, dropping records wider than the ``header``. ``is_header`` flags header rows."""
    files = _with_header(files, {})
    if records is None:
        exploded = F.posexplode(
            F.when(F.isnull("reason"), split_records("body"))
        ).alias("record_no", "record")
        records = files.select("file_id", "header", exploded).withColumn(
            "is_header", F.col("record_no") == 0
        )
    else:
        valid_files = materialize(
            files.filter(F.isnull("reason")).select("file_id", "header", "body"),
            "csv-layouts",
        )
        headers = valid_files.select(
            "file_id",
            "header",
            F.col("body").alias("record"),
            F.lit(True).alias("is_header"),
        )
        records = records.join(valid_files.drop("body"), "file_id").withColumn(
            "is_header", F.lit(False)
        )
        records = records.unionByName(headers, allowMissingColumns=True)
    parsed = records.withColumn("fields", F.explode(F.array(parse_fields("record"))))
    return parsed.filter(F.array_size("fields") <= F.array_size("header"))


def _missing_columns() -> Column:
    return F.array_except(F.lit(sorted(RECORD_COLUMNS)), "header")


def _with_header(files: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Add ``header`` (the normalised column names) and a rejection ``reason`` (null for valid files)."""
    normalised = F.transform(parse_fields(extract_header("body")), header_cell)
    names = F.transform(normalised, lambda name: recode(name, column_mapping))
    field_count = F.array_size("header")
    reason = F.when(field_count == 0, "no_header").when(
        F.array_size(F.array_distinct("header")) < field_count, "name_clash"
    )
    if "is_cut_off" in files.columns:
        reason = reason.when(F.col("is_cut_off"), UNCLOSED_QUOTE_REASON)
    return files.withColumn("header", F.coalesce(names, F.array())).withColumn(
        "reason", reason
    )
