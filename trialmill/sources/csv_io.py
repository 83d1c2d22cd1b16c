"""Read and write comma-delimited CSV files with a header row. Quotes in quoted fields are escaped by doubling."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib import parse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialmill.functions import quoted
from trialmill.functions.csv_text import (
    CELL_TYPES,
    parse_fields,
    unquote,
    widest_type,
    split_raw_fields,
)
from trialmill.functions.text import header_cell, missing_to_null
from trialmill.model import WAREHOUSE_COLUMN_MAPPING
from trialmill.operators.columns import normalize_column_names
from trialmill.sources.csv_records import read_records
from trialmill.sources.scratch import materialize

POSITION_COLUMN = "src_row"
OVERLONG_COLUMN = "src_overlong"
ABSENT_FIELDS_COLUMN = "src_absent"

UNCLOSED_QUOTE_REASON = "ends_inside_quotes"

# Spark reads both an empty field and "" as null unless nullValue is a string that never occurs in the data.
_NULL_MARKER = uuid.uuid4().hex


class CsvBatch(NamedTuple):
    """One export per distinct header, rejected files with reasons (``refused``), and invalid records (``misfits``)."""

    exports: list[DataFrame]
    refused: list[tuple[str, str]]
    misfits: Sequence[DataFrame] = ()


def read_export(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, or a directory of files, that share a header into string columns with normalized names.

    Adds two columns. ``src_row`` orders records by file name and then by position in the file, unless the
    export already has its own row numbers in a column of that name. ``src_overlong`` flags records with more
    fields than the header; records with fewer fields are padded with nulls.
    """
    records = read_records(spark, paths)
    headers = [
        row[0] for row in records.headers.select(_parse_header()).distinct().take(2)
    ]
    if not headers:
        raise ValueError(f"{paths} has no header")
    if len(headers) > 1:
        raise ValueError(
            f"{paths} has files with different headers, such as {headers[0]} and {headers[1]}"
        )
    return _apply_header(records.data, headers[0])


def read_grouped_by_header(
    spark: SparkSession, paths: Sequence[str], required_columns: Sequence[str] = ()
) -> CsvBatch:
    """Like ``read_export``, for a bounded number of files that may have different headers or be invalid.

    Files with the same header are read together. Files with no records are skipped.
    """
    records = read_records(spark, list(map(_escape_glob, paths)), allow_cut_off=True)
    files_by_header = {}
    rejected_files = []
    for file, header, is_cut_off in records.headers.select(
        "position.file", _parse_header(), "is_cut_off"
    ).collect():
        column_names = [WAREHOUSE_COLUMN_MAPPING.get(name, name) for name in header]
        missing_columns = set(required_columns) - set(header)
        violations = {
            UNCLOSED_QUOTE_REASON: is_cut_off,
            "name_clash": len(set(column_names)) < len(column_names),
            "required_absent": missing_columns,
        }
        if reason := next(filter(violations.get, violations), None):
            rejected_files.append((file, reason))
        else:
            files_by_header.setdefault(tuple(header), []).append(
                _escape_glob(parse.unquote(file))
            )
    if len(files_by_header) == 1 and not rejected_files:
        return CsvBatch([_apply_header(records.data, *files_by_header)], [])
    return CsvBatch(
        [read_export(spark, files) for _, files in sorted(files_by_header.items())],
        rejected_files,
    )


def is_overlong(export_df: DataFrame) -> Column:
    """Return the ``src_overlong`` column, defaulting to false for an export not produced by ``read_export``."""
    return (
        F.col(OVERLONG_COLUMN)
        if OVERLONG_COLUMN in export_df.columns
        else F.lit(False).alias(OVERLONG_COLUMN)
    )


def split_valid_invalid(
    export_df: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split an export into valid records, cast to ``schema``, and invalid ones, as ``reason`` and JSON ``record``.

    A record is invalid if it has more fields than its header or a value that cannot be cast to its column's type.
    """
    reason = F.when(F.col(OVERLONG_COLUMN), "too_many_fields")
    for field in schema:
        value = F.col(quoted(field.name))
        reason = reason.when(
            value.isNotNull() & value.try_cast(field.dataType).isNull(),
            f"unreadable_{field.name}",
        )
    validated_df = materialize(
        export_df.select(F.struct("*").alias("record"), reason.alias("reason")),
        "csv-batch",
    )
    invalid_df = validated_df.dropna(subset="reason").select(
        "reason", F.to_json(F.col("record").dropFields(OVERLONG_COLUMN))
    )
    typed_columns = [
        F.col("record")[field.name].try_cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return validated_df.filter(F.isnull("reason")).select(
        *typed_columns
    ), invalid_df.toDF("reason", "record")


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, converting missing-value tokens to null and inferring the narrowest type for each column."""
    export_df = read_export(spark, path)
    data_columns = {
        name: missing_to_null(name)
        for name in export_df.columns
        if name not in (POSITION_COLUMN, OVERLONG_COLUMN)
    }
    inferred_types = export_df.agg(
        F.count("*"), *map(widest_type, data_columns.values())
    ).first()[1:]
    typed_columns = {
        name: column.cast(CELL_TYPES[inferred_type])
        for (name, column), inferred_type in zip(data_columns.items(), inferred_types)
    }
    return export_df.select(
        *[
            typed_columns.get(name, F.col(quoted(name))).alias(name)
            for name in export_df.columns
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory so that values round-trip through ``read_csv``. Every file includes the header."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv``, distinguishing nulls from empty strings and failing on malformed records."""
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, nullValue=_NULL_MARKER, lineSep="\n"
    )
    return reader.csv(paths, schema=schema, mode="FAILFAST", enforceSchema=False)


def _parse_header() -> Column:
    return F.transform(parse_fields("record"), header_cell)


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _apply_header(records_df: DataFrame, header: Sequence[str]) -> DataFrame:
    column_names = normalize_column_names(header)
    fields = F.col("fields")
    values = F.transform(
        split_raw_fields("record"), lambda field: F.when(field != "", unquote(field))
    )
    # Wrap the split in a generator so that predicate pushdown does not re-evaluate it for every column.
    fields_df = records_df.select(
        "position", F.explode(F.array(values)).alias("fields")
    )
    parsed_df = fields_df.select(
        "position",
        *[F.get(fields, i) for i in range(len(column_names))],
        F.array_size(fields) > len(column_names),
    )
    if POSITION_COLUMN in column_names:
        source_numbered_df = parsed_df.toDF(
            "file position", *column_names, OVERLONG_COLUMN
        ).drop("file position")
        return source_numbered_df.withColumn(
            POSITION_COLUMN, F.col(POSITION_COLUMN).cast("bigint")
        )
    return parsed_df.toDF(POSITION_COLUMN, *column_names, OVERLONG_COLUMN)
