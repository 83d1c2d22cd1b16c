"""Warehouse constraint definitions and validation."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.model import (
    DESCRIPTIVE_COLUMNS,
    KEY_LENGTH,
    MAX_LENGTHS,
    REQUIRED_COLUMNS,
    STATUSES,
    Warehouse,
)
from trialmill.operators.constraints import (
    RowRule,
    find_foreign_key_violations,
    max_length,
    not_null,
    one_of,
    find_primary_key_violations,
    find_rule_violations,
    find_unique_violations,
)


def build_study_rules(columns: Collection[str] = DESCRIPTIVE_COLUMNS) -> list[RowRule]:
    """Build the row-level validation rules for studies that apply to ``columns``."""
    rules = [
        *map(not_null, REQUIRED_COLUMNS),
        one_of("overall_status", STATUSES),
        *[max_length(column, max_chars) for column, max_chars in MAX_LENGTHS.items()],
    ]
    return [rule for rule in rules if rule.column in columns]


def build_stored_study_rules(key_length: int = KEY_LENGTH) -> list[RowRule]:
    """Extend ``build_study_rules`` with a key length rule, since stored keys may have been generated externally."""
    return [*build_study_rules(), max_length("study_key", key_length)]


def find_key_violations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the violating values and their ``count`` for each key constraint on the three tables."""
    studies = warehouse.studies
    conditions = warehouse.conditions
    links = warehouse.links
    return {
        "studies.study_key:primary_key": find_primary_key_violations(
            studies, ["study_key"]
        ),
        "conditions.id:primary_key": find_primary_key_violations(conditions, ["id"]),
        "conditions.condition_name:unique": find_unique_violations(
            conditions, ["condition_name"]
        ),
        "study_conditions:primary_key": find_primary_key_violations(
            links, ["study_key", "condition_id"]
        ),
        "study_conditions.study_key:foreign_key": find_foreign_key_violations(
            links, "study_key", studies, "study_key"
        ),
        "study_conditions.condition_id:foreign_key": find_foreign_key_violations(
            links, "condition_id", conditions, "id"
        ),
    }


def find_warehouse_violations(
    warehouse: Warehouse, key_length: int = KEY_LENGTH
) -> DataFrame:
    """Return all constraint violations as ``constraint_name``, ``offender`` and ``number_of_rows``.

    ``offender`` is the study key or condition id for row-level rules, and the key value for key constraints.
    """
    violation_dfs = [
        df.select(
            F.lit(constraint_name), F.concat_ws("|", *df.drop("count").columns), "count"
        )
        for constraint_name, df in find_key_violations(warehouse).items()
    ]
    row_rules = [
        ("studies", "study_key", build_stored_study_rules(key_length)),
        ("conditions", "id", [not_null("condition_name")]),
    ]
    for table, key, rules in row_rules:
        constraint_name = F.format_string(f"{table}.%s:%s", "column_name", "rule")
        df = find_rule_violations(warehouse.tables()[table], rules, [key])
        violation_dfs.append(
            df.select(constraint_name, F.col(key).cast("string"), F.lit(1))
        )
    return reduce(DataFrame.union, violation_dfs).toDF(
        "constraint_name", "offender", "number_of_rows"
    )
