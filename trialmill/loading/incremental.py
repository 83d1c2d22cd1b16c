"""Incremental, append-only loads that leave existing warehouse rows unchanged."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.functions.dates import timestamp_ntz_literal, utc_now
from trialmill.functions.text import join_flagged_names
from trialmill.loading.dimension import append_new_conditions, link_to_condition_ids
from trialmill.loading.export import (
    STANDARD_RULES,
    LoadRules,
    get_accepted_studies,
    explode_conditions,
)
from trialmill.loading.warehouse import REJECTED_TABLE, StagedExport
from trialmill.model import DESCRIPTIVE_COLUMNS, STUDIES_SCHEMA
from trialmill.operators.columns import conform_to_schema
from trialmill.session import run_concurrently
from trialmill.sources.layout import STUDY_SORT_COLUMNS
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Transaction, Snapshot, open_store


def append_studies(
    export: DataFrame, target: str, rules: LoadRules = STANDARD_RULES
) -> Snapshot:
    """Append accepted studies whose key is not already in the studies table at ``target``."""
    txn = open_store(export.sparkSession, target).edit()
    _append_studies(txn, StagedExport.of(export, rules), utc_now())
    return txn.commit()


def append_condition_names(
    export: DataFrame, target: str, rules: LoadRules = STANDARD_RULES
) -> Snapshot:
    """Append new condition names from accepted studies to the conditions table at ``target``, preserving existing IDs."""
    txn = open_store(export.sparkSession, target).edit()
    append_new_conditions(
        txn,
        explode_conditions(get_accepted_studies(export, ["conditions"], rules), rules),
        utc_now(),
    )
    return txn.commit()


def append_export(
    export: DataFrame, target: str, rules: LoadRules = STANDARD_RULES
) -> Snapshot:
    """Atomically append new studies, their new condition names and their study-condition links."""
    txn = open_store(export.sparkSession, target).edit()
    staged = StagedExport.of(export, rules)
    loaded_at = utc_now()
    appended = _append_studies(txn, staged, loaded_at)
    exploded_conditions = materialize(
        explode_conditions(
            staged.accepted.join(appended, "study_key", "left_semi"), rules
        ),
        "listed",
    )
    existing_links = txn.table("study_conditions")
    # Existing links may be orphaned. New conditions must not reuse their IDs, and re-added studies must not duplicate them.
    append_new_conditions(
        txn,
        exploded_conditions,
        loaded_at,
        above=existing_links.agg(F.max("condition_id")).first()[0],
    )
    links = link_to_condition_ids(exploded_conditions, txn.table("conditions"))
    txn.append(
        "study_conditions", links.join(existing_links, links.columns, "left_anti")
    )
    return txn.commit()


def compute_refresh_diff(
    export: DataFrame, studies: DataFrame, rules: LoadRules = STANDARD_RULES
) -> DataFrame:
    """Return the studies that a full load of ``export`` would add, remove or change, with the changed columns."""
    values = F.struct(*DESCRIPTIVE_COLUMNS)
    incoming = get_accepted_studies(export, DESCRIPTIVE_COLUMNS, rules).select(
        "study_key", values.alias("new")
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = join_flagged_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in DESCRIPTIVE_COLUMNS}
    )
    return (
        studies.select("study_key", values.alias("old"))
        .join(incoming, "study_key", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "study_key",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("difference"),
            F.when(old.isNotNull() & new.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
            old["overall_status"].alias("old_status"),
            new["overall_status"].alias("new_status"),
        )
    )


def _append_studies(
    txn: Transaction, staged: StagedExport, loaded_at: datetime
) -> DataFrame:
    new_studies = staged.accepted.join(
        txn.table("studies"), "study_key", "left_anti"
    ).sortWithinPartitions(*STUDY_SORT_COLUMNS)
    appended, _ = run_concurrently(
        txn.spark,
        partial(
            txn.append,
            "studies",
            conform_to_schema(
                new_studies, STUDIES_SCHEMA, created_at=timestamp_ntz_literal(loaded_at)
            ),
        ),
        partial(txn.write, REJECTED_TABLE, staged.set_aside),
    )
    return appended
