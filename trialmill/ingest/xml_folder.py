"""Load the warehouse from a folder of XML downloads of any size.

Spark's XML source reads each file in a single task and accepts a ``trial`` at any depth, even in a document that is
malformed later on. This module instead splits files on ``</trial>`` with the text source, so a file is read in
parallel, one fragment at a time per task. Each fragment is wrapped into a standalone document and parsed. If all
fragments of a file are well-formed, so is the file, and together they contain exactly its trials.

The delimiter can also appear in a comment, in CDATA or nested in another element, producing malformed fragments
from a well-formed file. Only these ambiguous files fall back to a sequential read with Python's incremental parser.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialmill.analytics.views import register_views
from trialmill.ingest.staging import QUARANTINE
from trialmill.ingest.xml_files import (
    MALFORMED,
    OWN_ENTITIES,
    PROLOG_PATTERN,
    STAGING_TABLE,
    parse_downloads,
)
from trialmill.loading.export import STANDARD_RULES, LoadRules
from trialmill.loading.warehouse import WarehouseRefresh, StagedExport
from trialmill.model import EXPORT_COLUMNS, Warehouse
from trialmill.operators.pushdown import prefilter_by_keys
from trialmill.sources.scratch import materialize, materialize_with_counts
from trialmill.sources.store import Snapshot, publish

ORIGINS_TABLE = "study_origins"

_TRIAL_END_TAG = "</trial>"
_ROOT_END_PATTERN = r"</trials\s*>|<trials(\s[^<]*)?/>"
_TRIAL_COLUMNS = ("registry_id", *EXPORT_COLUMNS)
_TASK_BYTES = 8 << 20


class Downloads(NamedTuple):
    """The ``trials`` from well-formed files in the export schema, and the ``refused`` files with their ``reason``."""

    trials: DataFrame
    refused: DataFrame


def load_xml_folder(
    spark: SparkSession, folder: str, target: str, rules: LoadRules = STANDARD_RULES
) -> Snapshot:
    """Fully refresh the warehouse at ``target`` from the downloads in ``folder`` and register its SQL views.

    Besides the full-load tables, the result has the rejected files in ``quarantine`` and each study's lineage
    (``file`` and ``trial_no``) in ``study_origins``.
    """
    downloads = read_downloads(spark, folder)
    export = StagedExport.of(downloads.trials, rules)
    origins = export.accepted.select("study_key", "src_row.*")
    snapshot = WarehouseRefresh(export, target).publish(
        {QUARANTINE: downloads.refused, ORIGINS_TABLE: origins}
    )
    register_views(Warehouse.read(snapshot.table))
    return snapshot


def stage_xml_folder(spark: SparkSession, folder: str, target: str) -> Snapshot:
    """Publish ``xml_trials`` (a valid source for a full load or an append) and ``quarantine``."""
    return publish(
        target, dict(zip((STAGING_TABLE, QUARANTINE), read_downloads(spark, folder)))
    )


def read_downloads(spark: SparkSession, folder: str) -> Downloads:
    """Recursively read the UTF-8 files in ``folder``. Each trial's ``src_row`` holds its ``file`` URI and ``trial_no``.

    A malformed file produces no trials, regardless of where the error occurs. Spark skips zero-byte files.
    """
    lines = spark.read.text(folder, lineSep=_TRIAL_END_TAG, recursiveFileLookup=True)
    metadata_columns = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
    )
    fragments = lines.select(*metadata_columns, "value").toDF(
        "file", "size", "block", "text"
    )
    line_id = F.monotonically_increasing_id()
    parsed = materialize(
        _parse_fragments(
            fragments.coalesce(_max_partitions(lines)).withColumn("line", line_id)
        ),
        "xml-pieces",
    )
    blocks = materialize(_summarize_blocks(parsed), "xml-blocks")
    files, counts = materialize_with_counts(
        _validate_files(blocks), "xml-files", doubtful=F.count_if("doubtful")
    )

    file_window = Window.partitionBy("file").orderBy("block")
    offset = F.sum("rows").over(file_window) - F.col("rows") - F.col("first_serial") + 1
    offsets = blocks.join(files.filter("sound"), "file", "left_semi").select(
        "file", "block", offset.alias("shift")
    )
    # Materialize for accurate size statistics. Otherwise Spark broadcasts the trials and joins in a single task.
    offsets = materialize(offsets, "xml-shifts")
    trials = (
        parsed.filter("has_trial")
        .join(offsets, ["file", "block"])
        .withColumn("trial_no", F.expr("serial + shift"))
    )
    rejected_files = files.filter("NOT sound AND NOT doubtful").select("file", "reason")
    trials = trials.select("file", "trial_no", *_TRIAL_COLUMNS)
    if counts["doubtful"]:
        ambiguous_files = files.filter("doubtful").select("file")
        ambiguous_fragments = (
            prefilter_by_keys(fragments, ambiguous_files)
            .withColumn("line", line_id)
            .join(ambiguous_files, "file", "left_semi")
        )
        reparsed = materialize(_read_in_order(ambiguous_fragments), "xml-trials")
        malformed_files = (
            reparsed.dropna(subset="reason")
            .groupBy("file")
            .agg(F.min("reason").alias("reason"))
        )
        trials = trials.unionByName(
            reparsed.join(malformed_files, "file", "left_anti").drop("reason")
        )
        rejected_files = rejected_files.union(malformed_files)
    src_row = F.struct("file", F.col("trial_no").cast("int").alias("trial_no"))
    return Downloads(
        trials.select(src_row.alias("src_row"), *_TRIAL_COLUMNS), rejected_files
    )


def _max_partitions(lines: DataFrame) -> int:
    """Derive a partition limit from the input size. By default Spark creates a task for every few dozen files."""
    size_bytes = int(lines._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(
        size_bytes // _TASK_BYTES + 1,
        lines.sparkSession.sparkContext.defaultParallelism,
    )


def _parse_fragments(fragments: DataFrame) -> DataFrame:
    """Return one row per trial, or one for a fragment without trials. ``serial`` is consecutive within a block."""
    text = F.col("text")
    derived_columns = {
        "opens": text.rlike(PROLOG_PATTERN),
        "closes": text.rlike(_ROOT_END_PATTERN),
        "bytes": F.octet_length(text),
    }
    prefix = F.when(~F.col("opens"), "<trials>")
    suffix = F.when(~F.col("closes"), f"{_TRIAL_END_TAG}</trials>")
    body = F.when(F.is_valid_utf8(text), F.concat_ws("", prefix, text, suffix))
    context = F.struct("file", "size", "block", "line", *derived_columns)
    return _parse_xml_bodies(
        fragments.withColumns(derived_columns), context, body
    ).select(
        "context.*",
        F.monotonically_increasing_id().alias("serial"),
        F.isnotnull("trial_no").alias("has_trial"),
        (F.coalesce("trial_no", F.lit(1)) == 1).alias("begins_piece"),
        "reason",
        *_TRIAL_COLUMNS,
    )


def _summarize_blocks(parsed: DataFrame) -> DataFrame:
    position = F.struct("block", "line")
    return parsed.groupBy("file", "size", "block").agg(
        F.min("serial").alias("first_serial"),
        F.count("*").alias("rows"),
        F.sum(
            F.when(F.col("begins_piece"), F.col("bytes") + len(_TRIAL_END_TAG))
        ).alias("bytes"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        F.max(F.when(F.col("opens"), position)).alias("last_opening"),
        F.min(F.when(F.col("closes"), position)).alias("first_closing"),
        F.min(F.when(F.isnotnull("reason"), position)).alias("first_broken"),
        F.min("reason").alias("reason"),
    )


def _validate_files(blocks: DataFrame) -> DataFrame:
    """Flag a file as ``sound`` if all fragments parse, only the first opens the root and only the last closes it.

    If only the last fragment is invalid, as in a truncated download, the file is definitely malformed.
    """
    last_position = F.max("last")
    only_first_opens_root = F.max("last_opening").eqNullSafe(F.min("first"))
    valid_before_last = only_first_opens_root & F.least(
        F.min("first_broken"), F.min("first_closing"), last_position
    ).eqNullSafe(last_position)
    # The text source drops both a trailing separator and a leading byte-order mark.
    ends_with_separator = (F.col("size") - F.sum("bytes")).isin(
        0, len("\ufeff".encode())
    )
    has_valid_end = (
        F.min("first_broken").isNull()
        & F.min("first_closing").isNotNull()
        & ~ends_with_separator
    )
    return blocks.groupBy("file", "size").agg(
        (valid_before_last & has_valid_end).alias("sound"),
        (~valid_before_last & (F.min("first") != last_position)).alias("doubtful"),
        F.coalesce(F.min("reason"), F.lit(MALFORMED)).alias("reason"),
    )


def _read_in_order(fragments: DataFrame) -> DataFrame:
    """Parse each file sequentially into ``file``, ``trial_no`` and the trial columns, adding a ``reason`` row on error.

    The helper functions are nested so that executors do not need to import this library.
    """
    separator = _TRIAL_END_TAG.encode()
    malformed_reason = MALFORMED
    entities_reason = OWN_ENTITIES
    schema = pa.schema(
        {
            "file": pa.string(),
            "trial_no": pa.int64(),
            "body": pa.string(),
            "fault": pa.string(),
        }
    )

    def iter_trials(chunks: Iterator[bytes]) -> Iterator[str]:
        parser = expat.ParserCreate("UTF-8")
        tag_stack = []
        builders = []
        completed_trials = []

        def start_element(name: str, attributes: dict[str, str]) -> None:
            tag_stack.append(name)
            if tag_stack[0] != "trials":
                raise ValueError(malformed_reason)
            if tag_stack == ["trials", "trial"]:
                builders.append(ElementTree.TreeBuilder())
            for builder in builders:
                builder.start(name, attributes)

        def end_element(name: str) -> None:
            tag_stack.pop()
            for builder in builders:
                builder.end(name)
            if builders and len(tag_stack) == 1:
                completed_trials.append(
                    ElementTree.tostring(builders.pop().close(), "unicode").replace(
                        "\r", "&#13;"
                    )
                )

        def reject_entity(*_: object) -> None:
            raise ValueError(entities_reason)

        (
            parser.StartElementHandler,
            parser.EndElementHandler,
            parser.EntityDeclHandler,
        ) = (start_element, end_element, reject_entity)
        parser.CharacterDataHandler = lambda text: builders and builders[0].data(text)
        for i, chunk in enumerate(chunks):
            parser.Parse(separator + chunk if i else chunk)
            yield from completed_trials
            completed_trials.clear()
        parser.Parse(b"", True)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        input_fragments = (
            fragment
            for batch in batches
            for fragment in zip(batch["file"].to_pylist(), batch["text"].to_pylist())
        )
        for file, file_fragments in groupby(input_fragments, itemgetter(0)):
            try:
                for trial_no, trial in enumerate(
                    iter_trials(map(itemgetter(1), file_fragments)), start=1
                ):
                    yield {
                        "file": file,
                        "trial_no": trial_no,
                        "body": f"<trials>{trial}</trials>",
                    }
            except (expat.ExpatError, ValueError) as error:
                yield {
                    "file": file,
                    "fault": (
                        entities_reason
                        if str(error) == entities_reason
                        else malformed_reason
                    ),
                }

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        while batch_rows := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    sorted_fragments = fragments.repartition("file").sortWithinPartitions(
        "file", "block", "line"
    )
    trial_documents = sorted_fragments.select(
        "file", F.col("text").cast("binary")
    ).mapInArrow(
        parse_partition, "file string, trial_no bigint, body string, fault string"
    )
    parsed = _parse_xml_bodies(
        trial_documents, F.struct("file", "trial_no", "fault"), F.col("body")
    )
    reason = F.coalesce("context.fault", "reason").alias("reason")
    return parsed.select("context.file", "context.trial_no", *_TRIAL_COLUMNS, reason)


def _parse_xml_bodies(rows: DataFrame, context: Column, body: Column) -> DataFrame:
    """Parse each ``body`` as an XML download, passing ``context`` through to the output."""
    downloads = rows.select(context, F.lit(None), body).toDF(
        "file_id", "received_at", "body"
    )
    return parse_downloads(downloads, keep_empty=True).withColumnRenamed(
        "file_id", "context"
    )
