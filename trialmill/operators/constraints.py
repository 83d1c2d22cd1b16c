"""Table constraints. Parquet does not enforce them, so jobs validate them before publishing.

Row-level rules are column expressions, so a job can quarantine invalid rows as it processes them.
Key constraints are queries that return the violations.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.text import join_flagged_names
from trialmill.operators.dedup import find_duplicate_keys


class ConstraintError(Exception):
    """Validation failed and nothing was published. ``violations`` holds the violation count per failed constraint."""

    def __init__(self, violations: Mapping[str, int]) -> None:
        self.violations = dict(sorted(violations.items()))
        super().__init__(
            "; ".join(f"{name}: {count}" for name, count in self.violations.items())
        )


class RowRule(NamedTuple):
    """A validation rule for one column. ``broken`` is true for rows that violate it."""

    column: str
    name: str
    broken: Column


def not_null(column: str) -> RowRule:
    """Require the column to be non-null."""
    return RowRule(column, "not_null", F.col(column).isNull())


def one_of(column: str, allowed: Collection[str]) -> RowRule:
    """Require the column to be null or exactly match a value in ``allowed``."""
    return RowRule(column, "domain", ~F.col(column).isin(list(allowed)))


def max_length(column: str, max_chars: int) -> RowRule:
    """Require the column to fit ``VARCHAR(max_chars)``, which ignores excess trailing spaces."""
    return RowRule(column, "length", F.length(F.rtrim(column)) > max_chars)


def broken_rules(rules: Iterable[RowRule]) -> Column:
    """Return a row's violated rules as comma-separated ``column:rule`` entries, or null if there are none."""
    return join_flagged_names(
        {f"{rule.column}:{rule.name}": rule.broken for rule in rules}
    )


def find_rule_violations(
    df: DataFrame, rules: Sequence[RowRule], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and violated rule, with ``id_columns``, ``column_name``, ``rule`` and ``value``."""
    rule_results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.col(rule.column).cast("string").alias("value"),
            rule.broken.alias("broken"),
        )
        for rule in rules
    ]
    invalid_rows = df.filter(
        reduce(lambda acc, condition: acc | condition, [rule.broken for rule in rules])
    )
    return (
        invalid_rows.select(*id_columns, F.inline(F.array(*rule_results)))
        .filter("broken")
        .drop("broken")
    )


def find_unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``count``. As in SQL, keys containing nulls are never duplicates."""
    return find_duplicate_keys(df.dropna(subset=list(columns)), columns)


def find_primary_key_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``count``."""
    has_null = F.array_contains(
        F.array(*[F.isnull(column) for column in columns]), True
    )
    return df.groupBy(*columns).count().filter((F.col("count") > 1) | has_null)


def find_foreign_key_violations(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the non-null values of ``column`` that are missing from ``parent``, with their row ``count``.

    Aggregating before the join avoids skew: a key with many child rows is reduced to a single row.
    """
    key_counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return key_counts.join(
        parent.select(F.col(parent_column).alias(column)), column, "left_anti"
    )


def find_unexpected_values(
    df: DataFrame, column: str, expected: Collection[str]
) -> DataFrame:
    """Return values not in ``expected``, including null, with the ``number_of_rows`` for each."""
    unexpected = df.filter(F.col(column).isNull() | one_of(column, expected).broken)
    return unexpected.groupBy(column).agg(F.count("*").alias("number_of_rows"))


def enforce_constraints(violation_queries: Mapping[str, DataFrame]) -> None:
    """Raise ``ConstraintError`` if any of the named violation queries returns rows. Runs as one job."""
    labelled_dfs = [
        df.select(F.lit(name).alias("constraint"))
        for name, df in violation_queries.items()
    ]
    if violations := dict(
        reduce(DataFrame.union, labelled_dfs).groupBy("constraint").count().collect()
    ):
        raise ConstraintError(violations)
