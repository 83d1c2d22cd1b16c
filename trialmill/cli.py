"""Command-line interface. Each command is a thin wrapper around one library job."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.analytics import summary
from trialmill.analytics.reports import export_reports
from trialmill.analytics.search import SearchFilters, find_studies
from trialmill.analytics.views import register_views
from trialmill.changes import live
from trialmill.changes.compaction import compact
from trialmill.changes.merge import merge_changes
from trialmill.changes.removal import cascade_delete
from trialmill.changes.reorganize import BUCKET_ROWS, STATISTICS, reorganize
from trialmill.curation.duplicates import SURVIVOR_RULES
from trialmill.curation.repair import repair
from trialmill.delivery.anonymity import DiversityConstraint, anonymize
from trialmill.delivery.database import publish_to_database
from trialmill.ingest import api, archive, csv_files, inbox, registry, xml_folder
from trialmill.ingest.staging import QUARANTINE
from trialmill.loading.export import LEGACY_RULES, STANDARD_RULES, LoadRules
from trialmill.loading.incremental import append_export
from trialmill.loading.prototype import load_prototype
from trialmill.loading.warehouse import create_warehouse, load_export, open_warehouse
from trialmill.model import SCHEMAS
from trialmill.operators.constraints import ConstraintError
from trialmill.plans.nightly import STAGES, NightlyRun
from trialmill.quality.checks import OK, REPORT_TABLE, run_checks, build_standard_checks
from trialmill.queries import get_named_queries
from trialmill.session import build_session
from trialmill.sources.csv_io import read_export, read_inferred
from trialmill.sources.deliveries import read_deliveries, read_split_deliveries
from trialmill.sources.jdbc import Database
from trialmill.sources.json_io import read_json_records
from trialmill.sources.store import open_store, publish
from trialmill.streaming import (
    api_responses,
    batches,
    exports,
    monitoring,
    status_summary,
    study_states,
)

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], int | None]

_CSV_INGESTS = {"csv": csv_files.load_deliveries, "typed-csv": csv_files.load_typed}
_API_INGESTS = {"api": api.load_responses, "api-archive": archive.archive_responses}
_STREAMS = {
    "export": ("trials_raw", exports.apply_batch),
    "changes": ("study_changes", study_states.apply_batch),
    "warehouse": ("study_changes", live.apply_streamed_changes),
    "status-summary": ("study_changes", status_summary.apply_batch),
    "api": ("api_responses", api_responses.apply_batch),
    "monitor": ("study_changes", monitoring.monitor_batch),
    "outages": ("study_changes", monitoring.outages_batch),
}

_ARGUMENTS = {
    "source": {"help": "input file or folder"},
    "warehouse": {"help": "folder of the warehouse"},
    "target": {"help": "folder to publish to"},
    "url": {
        "help": "JDBC URL; the login is read from TRIALMILL_DB_USER and TRIALMILL_DB_PASSWORD"
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "day to report for (default: today)",
    },
    "--legacy": {
        "action": "store_true",
        "help": "behave as the legacy loader and reports did",
    },
    "--strict": {
        "action": "store_true",
        "help": "leave out studies with an unexpected status",
    },
    "--date-form": {
        "action": "append",
        "default": [],
        "help": "a further form of start dates, such as M/d/yyyy",
    },
    "--dictionary": {
        "metavar": "PARQUET",
        "help": "a table whose every term stays whole in a condition list",
    },
    "--staged": {
        "metavar": "TABLE",
        "help": "read this table of an ingest's output instead of CSV",
    },
    "--csv": {
        "metavar": "FOLDER",
        "help": "publish the whole result as CSV instead of showing its first rows",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 on a constraint violation or a failed ``check --gate``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trialmill").setLevel(logging.INFO)
    try:
        return args.command(build_session(), args) or 0
    except ConstraintError as error:
        log.error("nothing was published: %s", error)
        return 1


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "trialmill",
        description="Load, check, curate and analyse clinical-study registries.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    rule_flags = "--legacy", "--strict", "--date-form", "--dictionary"
    run_parser = add_command("run", _run, "source", "target", "--as-of", *rule_flags)
    run_parser.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    add_command("create", _create, "warehouse")
    load_parser = add_command(
        "load", _load, "source", "warehouse", "--staged", *rule_flags
    )
    load_parser.add_argument(
        "--max-rejected",
        type=int,
        help="publish nothing if more rows than this break a constraint",
    )
    load_parser.add_argument(
        "--organize",
        action="store_true",
        help="write the tables in the layout of reorganize",
    )
    add_command("append", _append, "source", "warehouse", "--staged", *rule_flags)
    add_command("load-inbox", _load_inbox, "source", "warehouse")
    add_command("load-xml", _load_xml, "source", "warehouse", *rule_flags)
    add_command("load-prototype", _load_prototype, "source", "target", "--staged")
    load_typed_parser = add_command("load-typed", _load_typed, "source", "target")
    load_typed_parser.add_argument(
        "--json",
        metavar="PATH",
        help="read JSON files, whose records are the array at this path",
    )
    add_command("repair", _repair, "warehouse", "target", "--as-of")
    search_parser = add_command("search", _search, "warehouse", "--csv")
    for name in "--status", "--phase", "--study-type", "--condition":
        search_parser.add_argument(name)
    for name in "--started-from", "--started-until":
        search_parser.add_argument(name, type=date.fromisoformat)
    check_parser = add_command(
        "check", _check, "warehouse", "target", "--as-of", "--legacy"
    )
    check_parser.add_argument(
        "--gate",
        action="store_true",
        help="exit with status 1 unless every check passes",
    )
    add_command("report", _report, "warehouse", "target", "--as-of", "--legacy")
    add_command("sql", _sql, "warehouse", "--csv").add_argument("statement")
    ingest_parser = add_command("ingest", _ingest, "source", "target")
    ingest_parser.add_argument(
        "--format", choices=[*_CSV_INGESTS, *_API_INGESTS, "xml"], required=True
    )
    add_command("ingest-database", _ingest_database, "url", "target").add_argument(
        "--query", default=registry.DEFAULT_QUERY
    )
    add_command("publish-database", _publish_database, "warehouse", "url", "target")
    add_command("merge", _merge, "source", "warehouse")
    add_command("delete", _delete, "source", "warehouse")
    maintain_parser = add_command("maintain", _maintain, "source", "warehouse")
    maintain_parser.add_argument(
        "--batch", help="name by which a repeated batch is known (default: its path)"
    )
    add_command("reorganize", _reorganize, "warehouse")
    add_command("compact", _compact, "warehouse")
    refresh_parser = add_command(
        "refresh-summary", _refresh_summary, "source", "target"
    )
    refresh_parser.add_argument(
        "--warehouse", help="build the summary anew from this warehouse first"
    )
    anonymize_parser = add_command("anonymize", _anonymize, "source", "target")
    anonymize_parser.add_argument("--min-class-size", type=int, default=5)
    anonymize_parser.add_argument(
        "--min-statuses",
        type=int,
        help="the fewest different statuses that a class may have",
    )
    stream_parser = add_command("stream", _stream, "source", "target")
    stream_parser.add_argument("--job", choices=_STREAMS, required=True)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute' (default: catch up and stop)",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    stream_parser.add_argument(
        "--warehouse", help="the studies that the status summary starts from"
    )
    query_parser = add_command("query", _query, "--as-of", "--csv")
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "data_dir",
        help="a warehouse, or a folder with a <table>.parquet for each table read",
    )
    query_parser.add_argument(
        "--target", help="where a query that stores tables publishes them"
    )
    query_parser.add_argument(
        "--rule",
        choices=SURVIVOR_RULES,
        default="most_complete",
        help="for pick_survivors",
    )
    return parser


def _run(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV export, check it and export the reports; resumes if it was stopped."""
    _show_or_export(
        NightlyRun(
            spark,
            args.source,
            args.target,
            args.as_of,
            _rules(spark, args),
            args.legacy,
        ).run(args.until)
    )


def _create(spark: SparkSession, args: Namespace) -> None:
    """Publish an empty warehouse."""
    create_warehouse(spark, args.warehouse)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse from an export."""
    bucket_rows = BUCKET_ROWS if args.organize else None
    load_export(
        _export(spark, args),
        args.warehouse,
        _rules(spark, args),
        args.max_rejected,
        bucket_rows,
    )


def _append(spark: SparkSession, args: Namespace) -> None:
    """Add an export's new studies to the warehouse."""
    append_export(_export(spark, args), args.warehouse, _rules(spark, args))


def _load_inbox(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse from CSV files that each have their own header, and show their receipts."""
    _show_or_export(
        inbox.load_inbox(spark, args.source, args.warehouse).table(inbox.RECEIPTS_TABLE)
    )


def _load_xml(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse from XML downloads of any size, and show the files that were refused."""
    _show_or_export(
        xml_folder.load_xml_folder(
            spark, args.source, args.warehouse, _rules(spark, args)
        ).table(QUARANTINE)
    )


def _load_typed(spark: SparkSession, args: Namespace) -> None:
    """Store a CSV export, or JSON records, without a declared schema, and print the types found."""
    df = (
        read_json_records(spark, args.source, args.json)
        if args.json
        else read_inferred(spark, args.source)
    )
    publish(args.target, {csv_files.TYPED_TABLE: df}).table(
        csv_files.TYPED_TABLE
    ).printSchema()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Publish the warehouse without broken rows and with duplicates merged."""
    repair(open_warehouse(spark, args.warehouse), args.target, args.as_of)


def _search(spark: SparkSession, args: Namespace) -> None:
    """Find studies by any combination of status, phase, type, start date and condition."""
    filters = SearchFilters(
        **{field.name: getattr(args, field.name) for field in fields(SearchFilters)}
    )
    _show_or_export(
        find_studies(open_warehouse(spark, args.warehouse), filters), args.csv
    )


def _load_prototype(spark: SparkSession, args: Namespace) -> None:
    """Load an export into two tables, with nothing merged or rejected."""
    load_prototype(_export(spark, args), args.target)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run the quality checks and store the report."""
    report = run_checks(
        open_warehouse(spark, args.warehouse),
        build_standard_checks(args.as_of, args.legacy),
        args.target,
    )
    _show_or_export(
        report.table(REPORT_TABLE).withColumn(
            "generated_at", F.date_format("generated_at", "yyyy-MM-dd HH:mm:ss")
        )
    )
    return int(args.gate and report.notes["verdict"] != OK)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Export the nine standard reports as CSV, and print where each is."""
    export = export_reports(
        open_warehouse(spark, args.warehouse), args.as_of, args.target, args.legacy
    )
    for name in export.notes["reports"]:
        print(name, *export.folders(name))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on studies, conditions, study_conditions and v_studies_with_conditions."""
    register_views(open_warehouse(spark, args.warehouse))
    _show_or_export(spark.sql(args.statement), args.csv)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stage a folder of delivered CSV, XML or API files."""
    if args.format == "xml":
        xml_folder.stage_xml_folder(spark, args.source, args.target)
    elif args.format in _CSV_INGESTS:
        files, records = read_split_deliveries(spark, args.source)
        _CSV_INGESTS[args.format](files, args.target, records)
    else:
        _API_INGESTS[args.format](
            read_deliveries(spark, args.source, "api_responses"), args.target
        )


def _ingest_database(spark: SparkSession, args: Namespace) -> None:
    """Load studies from another database."""
    registry.load_from_database(_connect_database(spark, args), args.target, args.query)


def _publish_database(spark: SparkSession, args: Namespace) -> None:
    """Replace the three tables in a relational database; rows it would refuse go to the target."""
    publish_to_database(
        open_warehouse(spark, args.warehouse),
        _connect_database(spark, args),
        args.target,
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet batch of study changes into the warehouse."""
    merge_changes(
        spark.read.parquet(args.source).to(SCHEMAS["study_changes"]), args.warehouse
    )


def _delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the studies and conditions named in a Parquet table of removal requests."""
    cascade_delete(
        spark.read.parquet(args.source).to(SCHEMAS["removal_requests"]), args.warehouse
    )


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Apply one Parquet batch of study changes or of removal requests exactly once, and show what it changed."""
    batch_df = spark.read.parquet(args.source)
    batch_name = args.batch or args.source
    if "request_id" in batch_df.columns:
        snapshot = live.apply_removals(
            batch_df.to(SCHEMAS["removal_requests"]), args.warehouse, batch_name
        )
    else:
        snapshot = live.apply_changes(
            batch_df.to(SCHEMAS["study_changes"]), args.warehouse, batch_name
        )
    _show_or_export(
        live.BATCH_LOG.read(snapshot).filter(F.col("batch") == batch_name).drop("batch")
    )


def _reorganize(spark: SparkSession, args: Namespace) -> None:
    """Lay the warehouse out for joins, searches and small changes, and show its statistics."""
    _show_or_export(reorganize(spark, args.warehouse).table(STATISTICS))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files that batches have left in a warehouse or a summary, and show what was rewritten."""
    _show_or_export(compact(spark, args.warehouse))


def _refresh_summary(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored condition summary up to date with a Parquet batch of study changes."""
    if args.warehouse:
        summary.store_summary(open_warehouse(spark, args.warehouse), args.target)
    summary.refresh_summary(
        spark.read.parquet(args.source).to(SCHEMAS["study_changes"]), args.target
    )


def _anonymize(spark: SparkSession, args: Namespace) -> None:
    """Publish a copy of a Parquet registry table in which no record can be singled out."""
    diversity = DiversityConstraint(args.min_statuses) if args.min_statuses else None
    anonymize(
        spark.read.parquet(args.source),
        args.min_class_size,
        args.target,
        diversity=diversity,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current from the files that arrive in a folder."""
    table, apply_batch = _STREAMS[args.job]
    if args.job == "status-summary" and args.warehouse:
        status_summary.begin(open_warehouse(spark, args.warehouse).studies, args.target)
    stream_df = batches.read_file_stream(
        spark, args.source, table, args.files_per_batch, as_csv=args.format == "csv"
    )
    batches.start(stream_df, args.target, apply_batch, args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder."""
    query = get_named_queries()[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: getattr(args, name)
        for name in ("as_of", "target", "rule")
        if name in query_params
    }
    _show_or_export(query(spark, args.data_dir, **options), args.csv)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.staged:
        return open_store(spark, args.source).table(args.staged)
    return read_export(spark, args.source)


def _rules(spark: SparkSession, args: Namespace) -> LoadRules:
    dictionary = spark.read.parquet(args.dictionary) if args.dictionary else None
    base_rules = LEGACY_RULES if args.legacy else STANDARD_RULES
    return replace(
        base_rules,
        strict_statuses=args.strict,
        date_forms=tuple(args.date_form),
        dictionary=dictionary,
    )


def _connect_database(spark: SparkSession, args: Namespace) -> Database:
    credentials = {
        name: os.environ.get(f"TRIALMILL_DB_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        spark, args.url, {name: value for name, value in credentials.items() if value}
    )


def _show_or_export(df: DataFrame, csv_target: str | None = None) -> None:
    if csv_target:
        print(*publish(csv_target, {"result": df}, as_csv=True).folders("result"))
    else:
        df.show(50, truncate=90)
