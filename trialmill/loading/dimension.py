"""Assign surrogate keys in the conditions dimension and resolve study links to them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.functions.dates import timestamp_ntz_literal
from trialmill.model import CONDITIONS_SCHEMA
from trialmill.operators.columns import conform_to_schema
from trialmill.operators.constraints import (
    enforce_constraints,
    find_primary_key_violations,
)
from trialmill.operators.ordering import number_rows
from trialmill.operators.skew import salted_join
from trialmill.sources.store import Transaction


def assign_condition_ids(
    names_df: DataFrame, created_at: datetime, first_id: int = 1
) -> DataFrame:
    """Build one conditions row per distinct ``condition_name``, with sequential ids in name order."""
    numbered_df = number_rows(
        names_df.select("condition_name").distinct(), ["condition_name"], "id", first_id
    )
    return conform_to_schema(
        numbered_df, CONDITIONS_SCHEMA, created_at=timestamp_ntz_literal(created_at)
    )


def write_conditions(
    txn: Transaction, mentions_df: DataFrame, created_at: datetime
) -> None:
    """Overwrite conditions and study_conditions from pairs of ``study_key`` and ``condition_name``."""
    conditions_df = assign_condition_ids(mentions_df, created_at)
    txn.write_all(
        {
            "conditions": conditions_df,
            "study_conditions": link_to_unique_conditions(mentions_df, conditions_df),
        }
    )


def link_to_unique_conditions(
    mentions_df: DataFrame, conditions_df: DataFrame
) -> DataFrame:
    """Like ``link_to_condition_ids``, but assumes unique names. Adaptive query execution handles skewed keys here."""
    return mentions_df.join(conditions_df, "condition_name").select(
        "study_key", F.col("id").alias("condition_id")
    )


def append_new_conditions(
    txn: Transaction,
    names_df: DataFrame,
    created_at: datetime,
    above: int | None = None,
) -> DataFrame:
    """Append names that are not yet in the conditions table, and return the new rows.

    New ids start after the table's maximum id, or after ``above`` if that is higher.
    """
    existing_df = txn.table("conditions")
    max_id = existing_df.agg(F.greatest(F.max("id"), F.lit(above))).first()[0] or 0
    new_names_df = (
        names_df.select("condition_name")
        .distinct()
        .join(get_min_condition_ids(existing_df), "condition_name", "left_anti")
    )
    inserted_df = txn.append(
        "conditions", assign_condition_ids(new_names_df, created_at, max_id + 1)
    )
    enforce_constraints(
        {
            "conditions.id:primary_key": find_primary_key_violations(
                txn.table("conditions"), ["id"]
            )
        }
    )
    return inserted_df


def get_min_condition_ids(conditions_df: DataFrame) -> DataFrame:
    """Return the lowest id for each ``condition_name`` as ``condition_id``."""
    return conditions_df.groupBy("condition_name").agg(
        F.min("id").alias("condition_id")
    )


def link_to_condition_ids(
    mentions_df: DataFrame, conditions_df: DataFrame
) -> DataFrame:
    """Resolve pairs of ``study_key`` and ``condition_name`` into links to each name's lowest id."""
    joined_df = salted_join(
        mentions_df,
        get_min_condition_ids(conditions_df),
        ["condition_name"],
        ["study_key"],
    )
    return joined_df.select("study_key", "condition_id")


def add_canonical_ids(conditions_df: DataFrame) -> DataFrame:
    """Add ``kept_id``: the lowest id among the rows that have the same ``condition_name``."""
    joined_df = salted_join(
        conditions_df, get_min_condition_ids(conditions_df), ["condition_name"], ["id"]
    )
    return joined_df.select(
        *conditions_df.columns, F.col("condition_id").alias("kept_id")
    )


def remap_links(links_df: DataFrame, canonical_ids_df: DataFrame) -> DataFrame:
    """Remap links to their condition's ``kept_id`` and deduplicate them. Links to unknown ids are dropped."""
    id_mapping_df = canonical_ids_df.select(
        F.col("id").alias("condition_id"), "kept_id"
    )
    return (
        links_df.join(id_mapping_df, "condition_id")
        .select("study_key", F.col("kept_id").alias("condition_id"))
        .distinct()
    )
