"""Full load that atomically replaces the three warehouse tables from an export."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.analytics.views import register_views
from trialmill.changes.reorganize import BUCKET_ROWS_KEY, write_bucketed_tables
from trialmill.functions.dates import timestamp_ntz_literal, utc_now
from trialmill.loading.audits import log_unexpected_statuses
from trialmill.loading.dimension import (
    link_to_unique_conditions,
    assign_condition_ids,
    write_conditions,
)
from trialmill.loading.export import (
    EXPECTED_STATUSES,
    STANDARD_RULES,
    LoadRules,
    classify_load_outcome,
    deduplicate_rows,
    explode_conditions,
)
from trialmill.model import (
    CONDITIONS_SCHEMA,
    STUDIES_SCHEMA,
    STUDY_CONDITIONS_SCHEMA,
    ZONE,
    ZONES_AGREE,
    Warehouse,
)
from trialmill.operators.columns import conform_to_schema
from trialmill.operators.constraints import (
    ConstraintError,
    enforce_constraints,
    find_unexpected_values,
)
from trialmill.quality.rules import find_key_violations
from trialmill.session import run_concurrently
from trialmill.sources.csv_io import read_export
from trialmill.sources.layout import STUDY_SORT_COLUMNS, clustered
from trialmill.sources.scratch import materialize, materialize_with_counts
from trialmill.sources.store import FILE_COLUMN, Snapshot, open_store

log = logging.getLogger(__name__)

REJECTED_TABLE = "rejected_rows"


@dataclass(frozen=True)
class StagedExport:
    """Deduplicated export rows, materialized so that parsing and deduplication run only once."""

    kept: DataFrame
    counts: dict[str, int]
    rules: LoadRules

    @classmethod
    def of(cls, export: DataFrame, rules: LoadRules = STANDARD_RULES) -> StagedExport:
        """Clean and stage ``export``, collecting row counts in the same pass."""
        deduplicated, counts = materialize_with_counts(
            deduplicate_rows(export, rules).withColumn(
                "fate", classify_load_outcome(rules)
            ),
            "export",
            rows_read=F.sum("copies"),
            rows_unique=F.count("*"),
            **{
                f"rows_{outcome}": F.count_if(F.col("fate") == outcome)
                for outcome in ("filtered", "rejected", "accepted")
            },
        )
        log.info("export staged: %s", counts)
        return cls(deduplicated, counts, rules)

    @property
    def accepted(self) -> DataFrame:
        """Rows accepted for loading into the studies table."""
        return self.kept.filter(F.col("fate") == "accepted")

    @property
    def set_aside(self) -> DataFrame:
        """Filtered and rejected rows, with their load outcome (``fate``) and ``broken_rules``."""
        return self.kept.filter(F.col("fate") != "accepted")

    def require_at_most_rejected(self, max_rejected: int) -> None:
        """Raise ``ConstraintError`` with violation counts per rule if more than ``max_rejected`` rows are rejected."""
        if self.counts["rows_rejected"] > max_rejected:
            violations = self.kept.filter(F.col("fate") == "rejected").select(
                F.explode(F.split("broken_rules", ","))
            )
            raise ConstraintError(dict(violations.groupBy("col").count().collect()))


class WarehouseRefresh:
    """A single full refresh of the warehouse at ``target``. Changes are not visible to readers until ``publish``.

    If ``bucket_rows`` is set, tables use the bucketed layout from ``reorganize``. A bucketed warehouse stays bucketed.
    """

    def __init__(
        self, export: StagedExport, target: str, bucket_rows: int | None = None
    ) -> None:
        self._export = export
        self._draft = open_store(export.kept.sparkSession, target).edit()
        self._loaded_at = utc_now()
        self._bucket_rows = bucket_rows or self._draft.notes.get(BUCKET_ROWS_KEY)
        self._studies = conform_to_schema(
            export.accepted,
            STUDIES_SCHEMA,
            created_at=timestamp_ntz_literal(self._loaded_at),
        )

    def write_studies(self) -> None:
        """Write the accepted rows to the studies table, clustered for data skipping."""
        self._draft.write("studies", clustered(self._studies, *STUDY_SORT_COLUMNS))

    def write_conditions(self) -> None:
        """Write the condition dimension with IDs starting at 1, then the link table."""
        write_conditions(
            self._draft,
            explode_conditions(self._export.accepted, self._export.rules),
            self._loaded_at,
        )

    def write_laid_out(self) -> None:
        """Write all three tables in the bucketed layout, with their statistics."""
        exploded_conditions = explode_conditions(
            self._export.accepted, self._export.rules
        )
        conditions = assign_condition_ids(exploded_conditions, self._loaded_at)
        links = materialize(
            link_to_unique_conditions(exploded_conditions, conditions), "links"
        )
        write_bucketed_tables(
            self._draft, Warehouse(self._studies, conditions, links), self._bucket_rows
        )

    def write_findings(self) -> None:
        """Write the filtered and rejected rows, and record and log unexpected statuses."""
        statuses = find_unexpected_values(
            self._export.kept, "overall_status", EXPECTED_STATUSES
        )
        self._draft.write_all(
            {REJECTED_TABLE: self._export.set_aside, "unexpected_statuses": statuses}
        )
        log_unexpected_statuses(self._draft.table("unexpected_statuses"))

    def publish(self, extra_tables: Mapping[str, DataFrame] | None = None) -> Snapshot:
        """Write all tables, including ``extra_tables``, validate key constraints and commit the new version."""
        write_extra_tables = partial(self._draft.write_all, extra_tables or {})
        table_writers = (
            [self.write_laid_out]
            if self._bucket_rows
            else [self.write_studies, self.write_conditions]
        )
        run_concurrently(
            self._draft.spark, *table_writers, self.write_findings, write_extra_tables
        )
        enforce_constraints(find_key_violations(Warehouse.read(self._draft.table)))
        return self._draft.commit(load=self._export.counts)


def refresh_warehouse(
    export: StagedExport,
    target: str,
    max_rejected: int | None = None,
    bucket_rows: int | None = None,
) -> Snapshot:
    """Run a full refresh of the warehouse, failing if more than ``max_rejected`` rows violate a constraint."""
    if max_rejected is not None:
        export.require_at_most_rejected(max_rejected)
    return WarehouseRefresh(export, target, bucket_rows).publish()


def load_export(
    export: DataFrame,
    target: str,
    rules: LoadRules = STANDARD_RULES,
    max_rejected: int | None = None,
    bucket_rows: int | None = None,
) -> Snapshot:
    """Load an export into the store at ``target`` and register SQL views for the new warehouse.

    The snapshot also contains ``rejected_rows`` and ``unexpected_statuses``, with row counts in its ``load`` metadata.
    """
    snapshot = refresh_warehouse(
        StagedExport.of(export, rules), target, max_rejected, bucket_rows
    )
    register_views(Warehouse.read(snapshot.table))
    return snapshot


def load_csv(
    spark: SparkSession,
    source: str,
    target: str,
    rules: LoadRules = STANDARD_RULES,
    max_rejected: int | None = None,
) -> Snapshot:
    """Run ``load_export`` on the CSV file or directory of CSV files at ``source``."""
    return load_export(read_export(spark, source), target, rules, max_rejected)


def open_warehouse(
    spark: SparkSession, target: str, version: int | None = None
) -> Warehouse:
    """Open a snapshot of the three tables. It stays readable and consistent while later loads are published."""
    snapshot = open_store(spark, target, version)
    warehouse = Warehouse.read(snapshot.table)
    has_zones = all(
        ZONE in snapshot.layout(name).hidden for name in ("studies", "study_conditions")
    )
    if has_zones and snapshot.notes.get(ZONES_AGREE):
        return replace(
            warehouse,
            zoned=Warehouse.read(lambda name: snapshot.stored(name).drop(FILE_COLUMN)),
        )
    return warehouse


def create_warehouse(spark: SparkSession, target: str) -> Snapshot:
    """Create and commit the three empty warehouse tables with their schemas."""
    txn = open_store(spark, target).edit()
    for name, schema in {
        "studies": STUDIES_SCHEMA,
        "conditions": CONDITIONS_SCHEMA,
        "study_conditions": STUDY_CONDITIONS_SCHEMA,
    }.items():
        txn.create(name, schema)
    return txn.commit()
