"""A resumable nightly pipeline that loads an export, validates it and exports the reports.

It writes four stores to the output directory: ``warehouse``, ``quality``, ``reports`` and ``journal``.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.analytics.reports import export_reports
from trialmill.functions.dates import timestamp_ntz_literal, utc_now
from trialmill.loading.export import STANDARD_RULES, LoadRules
from trialmill.loading.warehouse import load_csv, open_warehouse
from trialmill.model import Warehouse
from trialmill.quality.checks import REPORT_TABLE, run_checks, build_standard_checks
from trialmill.session import small_table
from trialmill.sources.store import open_store

log = logging.getLogger(__name__)

STAGES = ("load", "validate", "analyse")
JOURNAL_TABLE = "stage_runs"

_LOAD_METRICS = ("rows_read", "rows_unique", "rows_rejected")
_QUALITY_METRICS = ("empty_dates", "many_conditions", "num_duplicate_groups")
_JOURNAL_SCHEMA = (
    "run_id string, stage string, outcome string, rows bigint, seconds double, error string,"
    " metrics map<string, bigint>"
)

Metrics = dict[str, int]


@dataclass
class NightlyRun:
    """A pipeline run for a single export.

    The run id is derived from the options and the source files' paths, sizes and modification times. A rerun
    with the same id skips completed stages; any other run starts from the load stage. ``legacy_reports`` uses
    the counting logic of the legacy quality report and organisation ranking.
    """

    spark: SparkSession
    source: str
    output: str
    as_of: date
    rules: LoadRules = STANDARD_RULES
    legacy_reports: bool = False

    _run_id: str | None = field(default=None, init=False)
    _finished: list[str] = field(default_factory=list, init=False)
    _warehouse_version: int | None = field(default=None, init=False)

    def run(self, last_stage: str = STAGES[-1]) -> DataFrame:
        """Run the stages through ``last_stage``, and return ``stage``, ``metric`` and ``value``.

        Failed quality checks do not stop the run. Exceptions are recorded in the journal and re-raised.
        """
        self._resume()
        stage_fns = {
            "load": self._load,
            "validate": self._validate,
            "analyse": self._analyse,
        }
        for stage in STAGES[: STAGES.index(last_stage) + 1]:
            if stage in self._finished:
                log.info("stage %s was finished earlier", stage)
            else:
                self._run_stage(stage, stage_fns[stage])
        journal_df = open_store(self.spark, self._store("journal")).table(JOURNAL_TABLE)
        current_run_df = journal_df.filter(
            (F.col("run_id") == self._run_id) & F.col("stage").isin(self._finished)
        )
        finished_df = current_run_df.filter(F.col("outcome") == "finished")
        latest_df = finished_df.groupBy("stage").agg(
            F.max_by("metrics", "ended_at").alias("metrics")
        )
        return latest_df.select("stage", F.explode("metrics").alias("metric", "value"))

    def _resume(self) -> None:
        try:
            self._run_id = self._identify()
        except Exception as error:
            self._record("load", 0.0, error=error)
            raise
        checkpoint = open_store(self.spark, self._store("journal")).notes
        current_version = open_store(self.spark, self._store("warehouse")).version
        can_resume = (
            checkpoint.get("run_id") == self._run_id
            and checkpoint.get("warehouse_version") == current_version
        )
        self._finished, self._warehouse_version = (
            (list(checkpoint["finished"]), current_version)
            if can_resume
            else ([], None)
        )

    def _identify(self) -> str:
        files_df = self.spark.read.format("binaryFile").load(self.source)
        (files_hash,) = files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        dictionary_df = self.rules.dictionary
        terms_hash = (
            None
            if dictionary_df is None
            else dictionary_df.agg(F.bit_xor(F.xxhash64("term"))).first()[0]
        )
        options = self.as_of, self.rules, terms_hash, self.legacy_reports
        return hashlib.sha256(repr((files_hash, options)).encode()).hexdigest()[:16]

    def _run_stage(
        self, stage: str, stage_fn: Callable[[], tuple[int | None, Metrics]]
    ) -> None:
        start_time = time.monotonic()
        try:
            row_count, metrics = stage_fn()
        except Exception as error:
            self._record(stage, time.monotonic() - start_time, error=error)
            raise
        self._finished.append(stage)
        self._record(stage, time.monotonic() - start_time, row_count, metrics)

    def _load(self) -> tuple[int, Metrics]:
        snapshot = load_csv(
            self.spark, self.source, self._store("warehouse"), self.rules
        )
        self._warehouse_version, counts = snapshot.version, snapshot.notes["load"]
        return counts["rows_read"], {name: counts[name] for name in _LOAD_METRICS}

    def _validate(self) -> tuple[int | None, Metrics]:
        report = run_checks(
            self._warehouse(),
            build_standard_checks(self.as_of, self.legacy_reports),
            self._store("quality"),
        )
        counts = dict(report.table(REPORT_TABLE).select("metric", "value").collect())
        return counts.get("total"), {
            name: counts.get(name) for name in _QUALITY_METRICS
        }

    def _analyse(self) -> tuple[int, Metrics]:
        reports = export_reports(
            self._warehouse(), self.as_of, self._store("reports"), self.legacy_reports
        )
        summary = dict(reports.table("executive_summary").collect())
        return summary["Total Studies"], summary

    def _record(
        self,
        stage: str,
        seconds: float,
        rows: int | None = None,
        metrics: Metrics | None = None,
        error: Exception | None = None,
    ) -> None:
        outcome = "failed" if error else "finished"
        log.log(
            logging.ERROR if error else logging.INFO,
            "stage %s %s after %.1f s",
            stage,
            outcome,
            seconds,
        )
        values = (
            self._run_id,
            stage,
            outcome,
            rows,
            seconds,
            str(error) if error else None,
            metrics,
        )
        entry_df = small_table(self.spark, [values], _JOURNAL_SCHEMA).withColumn(
            "ended_at", timestamp_ntz_literal(utc_now())
        )
        transaction = open_store(self.spark, self._store("journal")).edit()
        transaction.append(JOURNAL_TABLE, entry_df)
        checkpoint = {
            "run_id": self._run_id,
            "finished": self._finished,
            "warehouse_version": self._warehouse_version,
        }
        transaction.commit(**({} if error else checkpoint))

    def _warehouse(self) -> Warehouse:
        return open_warehouse(
            self.spark, self._store("warehouse"), self._warehouse_version
        )

    def _store(self, name: str) -> str:
        return f"{self.output}/{name}"
