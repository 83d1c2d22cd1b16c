"""Helpers for renaming, selecting and casting columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trialmill.functions import quoted
from trialmill.functions.text import header_name


def normalize_column_names(
    headers: Iterable[str], renames: Mapping[str, str] | None = None
) -> list[str]:
    """Normalize ``headers`` and apply ``renames``. Raise ``ValueError`` if this produces duplicate names."""
    names = [(renames or {}).get(name, name) for name in map(header_name, headers)]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"several headers stand for each of the columns {duplicates}")
    return names


def normalize_headers(
    rows: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename every column to its normalized name."""
    return rows.toDF(*normalize_column_names(rows.columns, renames))


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any column in ``names`` is missing from ``rows``."""
    if missing := [name for name in names if name not in rows.columns]:
        raise ValueError(f"the input lacks the columns {missing}")


def conform_to_schema(
    rows: DataFrame, schema: StructType, **defaults: Column
) -> DataFrame:
    """Arrange ``rows`` as ``schema``: other columns go, and absent ones take their default or null."""
    existing_columns = {
        name: F.col(quoted(name)) for name in rows.columns if name in schema.names
    }
    column_exprs = defaults | existing_columns
    return rows.select(
        *[
            column_exprs.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def flatten_structs(rows: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by its path. Arrays are not exploded."""

    def iter_leaf_columns(path: list[str], schema: StructType) -> Iterable[Column]:
        for field in schema:
            field_path = [*path, field.name]
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field_path, field.dataType)
            else:
                yield F.col(".".join(map(quoted, field_path))).alias(
                    separator.join(field_path)
                )

    return rows.select(*iter_leaf_columns([], rows.schema))


def row_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for computing fractions of a total without a cross join."""
    return rows.agg(F.count("*")).scalar()
