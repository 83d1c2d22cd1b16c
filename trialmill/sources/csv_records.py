"""Split CSV files of any size into records in parallel, even when quoted fields contain line breaks.

Spark's CSV reader assigns a multi-line file to a single task, because a task that starts mid-file cannot know
whether it is inside quotes. This module reads files as plain lines instead. The first pass finds each split's
multi-line records for both possible initial quote states, and extracts the irregular lines: those that are not
well-formed records on their own. One summary row per split then determines the actual state. Only the irregular
lines are shuffled and reassembled; a second pass parses the rest without a shuffle.

A line inside a quoted field may happen to look like a well-formed record. The summaries detect this too, and
only then does a third pass fetch those lines.

Small files are read whole, since each is a single split that starts outside quotes. Both paths give the same records.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from statistics import mode
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.functions.csv_text import (
    extract_header,
    is_truncated,
    split_records,
    ends_inside_quotes,
    is_well_formed_record,
    split_raw_fields,
)
from trialmill.session import small_table
from trialmill.sources.scratch import materialize, materialize_with_counts

_POSITION_SCHEMA = "struct<file: string, block: bigint, line: bigint>"

# A file is small if it is uncompressed and exceeds neither this size nor the maximum split size.
_SMALL_FILE_BYTES = 8 << 20
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# Splits with more lines than this, such as large compressed files, are summarized in chunks.
_LINES_PER_CHUNK = 1 << 20

# Lines sampled to estimate the most common field count. A wrong estimate only marks more lines as irregular.
_SAMPLE_LINES = 100

# A chunk's quote transitions are encoded as a line number and a letter per relevant line: O (always ends inside
# quotes), C (always ends outside) or S (toggles the state). A record spans from its opening to its closing line.
_MULTILINE_RECORD_PATTERN = r" (\d++)[OS](?: \d++O)*+(?: (\d++)[CS])?"


class CsvRecords(NamedTuple):
    """The header ``record`` of each file and the data records. ``position`` sorts by ``file``, then by record order."""

    headers: DataFrame
    data: DataFrame


class _ChunkStart(NamedTuple):
    """Line numbers of a chunk's ``first`` line, the start of any record it ``continues``, and any file ``header`` in it."""

    first: int
    continues: int | None
    header: int | None


def read_records(
    spark: SparkSession, paths: str | Sequence[str], allow_cut_off: bool = False
) -> CsvRecords:
    """Read raw CSV records terminated by LF or CRLF, skipping empty lines.

    Raises ``ValueError`` if a file ends inside a quoted field, unless ``allow_cut_off`` is set, in which case
    its header row is flagged with ``is_cut_off``.
    """
    max_bytes = min(_SMALL_FILE_BYTES, spark._jconf.filesMaxPartitionBytes())
    is_small = (F.col("_metadata.file_size") <= max_bytes) & ~F.col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_FILE_PATTERN)
    headers_df, data_df = _read_whole_files(
        spark.read.text(paths, wholetext=True).filter(is_small)
    )
    if (
        lines_df := _number_lines(
            spark.read.text(paths, lineSep="\n").filter(~is_small)
        )
    ) is not None:
        headers_df, data_df = map(
            DataFrame.union, (headers_df, data_df), _read_in_splits(lines_df)
        )
    first_truncated_file = F.min(F.when(F.col("is_cut_off"), F.col("position.file")))
    headers_df, metrics = materialize_with_counts(
        headers_df, "csv-headers", cut_off=first_truncated_file
    )
    if metrics["cut_off"] and not allow_cut_off:
        raise ValueError(f"{metrics['cut_off']} ends inside a quoted field")
    return CsvRecords(headers_df, data_df)


def _read_whole_files(files_df: DataFrame) -> CsvRecords:
    def build_position(index: Column) -> Column:
        return (
            F.struct("file", F.lit(0), index).cast(_POSITION_SCHEMA).alias("position")
        )

    bodies_df = files_df.select(
        F.col("_metadata.file_path").alias("file"),
        _record(F.col("value")).alias("body"),
    )
    headers_df = bodies_df.select(
        build_position(F.lit(0)), extract_header("body"), is_truncated("body")
    )
    records_df = bodies_df.select(
        "file", F.posexplode(split_records("body")).alias("place", "record")
    )
    return CsvRecords(
        headers_df.toDF("position", "record", "is_cut_off").dropna(subset="record"),
        records_df.filter(F.col("place") > 0).select(
            build_position(F.col("place")), "record"
        ),
    )


def _read_in_splits(lines_df: DataFrame) -> CsvRecords:
    spark = lines_df.sparkSession
    position = F.struct("file", "block", "line").alias("position")
    field_counts = [
        count
        for (count,) in lines_df.select(F.array_size(split_raw_fields("value"))).take(
            _SAMPLE_LINES
        )
    ]
    is_well_formed = is_well_formed_record("value", mode(field_counts or [1]))
    first_pass_df = materialize(
        _summarize_chunks(lines_df, is_well_formed), "csv-parts"
    )
    chunks_df = first_pass_df.filter(F.isnotnull("part")).select(
        *lines_df.columns, "part.*"
    )
    irregular_df = first_pass_df.filter(F.isnull("part")).drop("part")
    chunk_starts, truncated_files, has_embedded_well_formed_line = (
        _resolve_quote_states(chunks_df)
    )

    chunk_starts_df = small_table(
        spark, chunk_starts, "first bigint, continues bigint, header bigint"
    )
    line_mapping_df = _map_lines_to_records(chunks_df.join(chunk_starts_df, "first"))
    if has_embedded_well_formed_line:
        # Materialize the line numbers so that Spark has accurate size statistics when choosing a broadcast join.
        extra_line_ids_df = materialize(
            line_mapping_df.select("line").join(irregular_df, "line", "left_anti"),
            "csv-lines",
        )
        source_df = lines_df
    else:
        extra_line_ids_df = chunk_starts_df.select(F.col("header").alias("line"))
        source_df = chunks_df.select(*lines_df.columns)
    record_text = F.array_join(
        F.sort_array(F.collect_set(F.struct(position, "value")))["value"], "\n"
    )
    reassembled_df = (
        irregular_df.unionByName(source_df.join(extra_line_ids_df, "line", "left_semi"))
        .join(line_mapping_df.hint("shuffle_merge"), "line", "left")
        .groupBy(F.coalesce("owner", "line").alias("owner"))
        .agg(
            F.min(position).alias("position"),
            _record(record_text).alias("record"),
            F.count_if("is_header").alias("heads"),
        )
    )
    reassembled_df = materialize(
        reassembled_df.filter(F.col("record") != ""), "csv-records"
    )
    is_cut_off = F.col("position.file").isin(truncated_files).alias("is_cut_off")
    well_formed_df = (
        lines_df.filter(is_well_formed)
        .join(extra_line_ids_df, "line", "left_anti")
        .select(position, _record(F.col("value")))
    )
    headers_df, data_df = (
        reassembled_df.filter(condition).select("position", "record")
        for condition in ("heads > 0", "heads = 0")
    )
    return CsvRecords(headers_df.select("*", is_cut_off), data_df.union(well_formed_df))


def _number_lines(lines_df: DataFrame) -> DataFrame | None:
    """Add each line's ``file``, split byte offset (``block``) and line number. Return None if there are no splits.

    Line numbers must be identical in every pass, even if the configuration or executor count changes. The scan
    is therefore planned once, and its splits are pinned by a round trip through its RDD, which stays in the JVM.
    """
    position_columns = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    spark = lines_df.sparkSession
    scan_jdf = (
        lines_df.select(*position_columns, "value")
        .toDF("file", "block", "line", "value")
        ._jdf
    )
    if not scan_jdf.rdd().getNumPartitions():
        return None
    return DataFrame(
        spark._jsparkSession.createDataFrame(scan_jdf.rdd(), scan_jdf.schema()), spark
    )


def _summarize_chunks(lines_df: DataFrame, is_well_formed: Column) -> DataFrame:
    """Return the irregular lines, plus each chunk's first non-empty line with a summary struct in ``part``.

    The summary holds the chunk's ``first`` and ``last`` line and, for each initial quote state, its multi-line
    ``records`` and whether they contain a well-formed line (``regular_inside``). Index 0 assumes the chunk starts
    outside quotes and index 1 inside. A record's ``end`` is null if it continues past the chunk.
    """
    opens_quote, stays_in_quotes = (
        ends_inside_quotes("value", starts_in_quotes)
        for starts_in_quotes in (False, True)
    )
    transition_code = F.get(
        F.lit(["C", None, "S", "O"]),
        2 * opens_quote.cast("int") + stays_in_quotes.cast("int"),
    )
    transition_token = F.concat(
        F.lit(" "), F.lpad(F.col("line").cast("string"), 19, "0"), transition_code
    )
    chunks_df = lines_df.groupBy(
        "file", "block", F.floor(F.col("line") / _LINES_PER_CHUNK)
    ).agg(
        F.min("line").alias("first"),
        F.min(F.when(~_is_empty_line(), F.struct("line", "value"))).alias("filled"),
        F.max("line").alias("last"),
        F.array_join(F.sort_array(F.collect_list(transition_token)), "").alias(
            "quoting"
        ),
        F.collect_list(F.when(~is_well_formed, F.struct("line", "value"))).alias("odd"),
    )

    def extract_record_bounds(transitions: Column) -> Column:
        bounds = [
            F.regexp_extract_all(transitions, F.lit(_MULTILINE_RECORD_PATTERN), group)
            for group in (1, 2)
        ]
        return F.arrays_zip(*bounds).try_cast(
            "array<struct<start: bigint, end: bigint>>"
        )

    def has_well_formed_line(records: Column) -> Column:
        line_ranges = F.transform(
            records,
            lambda record: F.sequence(
                record["start"], F.coalesce(record["end"], "last")
            ),
        )
        return F.array_size(F.array_except(F.flatten(line_ranges), "odd.line")) > 0

    records_by_state = F.array(
        extract_record_bounds(F.col("quoting")),
        extract_record_bounds(F.format_string(" %dO%s", "first", "quoting")),
    )
    chunk_summary = F.struct(
        "first",
        "last",
        "records",
        F.transform("records", has_well_formed_line).alias("regular_inside"),
    )
    summary_row = F.array(
        F.struct("filled.line", "filled.value", chunk_summary.alias("part"))
    )
    output_rows = F.concat(
        summary_row,
        F.transform("odd", lambda line: line.withField("part", F.lit(None))),
    )
    return chunks_df.withColumn("records", records_by_state).select(
        "file", "block", F.inline(output_rows)
    )


def _resolve_quote_states(
    chunks_df: DataFrame,
) -> tuple[list[_ChunkStart], list[str], bool]:
    """Return chunk start states, files ending inside quotes, and whether any multi-line record has a well-formed line."""
    last_records = F.transform(
        "records", lambda records: F.try_element_at(records, F.lit(-1))
    ).alias("endings")
    summaries = sorted(
        chunks_df.select(
            "file", "block", "first", "line", "regular_inside", last_records
        ).collect()
    )
    chunk_starts = []
    truncated_files = []
    has_embedded_well_formed_line = False
    for file, file_chunks in groupby(summaries, key=lambda chunk: chunk.file):
        open_record_start, has_header = None, False
        for chunk in file_chunks:
            chunk_starts.append(
                _ChunkStart(
                    chunk.first, open_record_start, None if has_header else chunk.line
                )
            )
            has_header |= chunk.line is not None
            has_embedded_well_formed_line |= chunk.regular_inside[
                open_record_start is not None
            ]
            last_record = chunk.endings[open_record_start is not None]
            if last_record is None or last_record.end is not None:
                open_record_start = None
            elif open_record_start is None or last_record.start > chunk.first:
                open_record_start = last_record.start
        if open_record_start is not None:
            truncated_files.append(file)
    return chunk_starts, truncated_files, has_embedded_well_formed_line


def _map_lines_to_records(chunks_df: DataFrame) -> DataFrame:
    """Map each ``line`` of a header or multi-line record to that record's first line number (``owner``)."""
    span_schema = (
        "struct<owner: bigint, start: bigint, end: bigint, is_header: boolean>"
    )

    def build_span(record: Column, index: Column) -> Column:
        record_id = F.coalesce(F.when(index == 0, F.col("continues")), record["start"])
        return F.struct(
            record_id, record["start"], F.coalesce(record["end"], "last"), F.lit(False)
        ).cast(span_schema)

    record_spans = F.transform(
        F.col("records")[F.isnotnull("continues").cast("int")], build_span
    )
    header_span = F.struct("header", "header", "header", F.lit(True)).cast(span_schema)
    spans_df = chunks_df.select(F.inline(F.array_append(record_spans, header_span)))
    return spans_df.select(
        "owner", "is_header", F.explode(F.sequence("start", "end")).alias("line")
    )


def _is_empty_line() -> Column:
    return F.col("value").isin("", "\r")


def _record(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
