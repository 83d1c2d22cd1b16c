"""WARC 1.1 archives compressed with a Zstandard dictionary (``.warc.zst``).

Each record is compressed as a separate frame to allow random access by offset. Small frames compress poorly, so
each archive begins with a skippable frame that holds a dictionary trained on the archive's first records.
"""

from __future__ import annotations

import hashlib
import string
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.llm import files
from trialmill.llm.documents import sanitize_text
from trialmill.llm.tasks import BATCH_BYTES, Columns, map_partitions, store
from trialmill.sources.files import Folder

# Constants defined by the WARC standard and its Zstandard extension.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_SKIPPABLE_HEADER = struct.Struct("<II")
_PLACEHOLDER_URL = "about:invalid"
_SAMPLE_BYTES = 16 << 10
_MIN_SAMPLES = 8
_READ_BYTES = 32 << 10


@dataclass(frozen=True)
class CompressionConfig:
    """Archives roll over at ``archive_bytes``. Each trains its dictionary on its first ``training_bytes``."""

    level: int = 3
    dictionary_bytes: int = 110 << 10
    training_bytes: int = 4 << 20
    archive_bytes: int = 1 << 30


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload``, but carries the size and digest of the original."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None
    offset: int


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    compression: CompressionConfig = CompressionConfig(),
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder`` and return the manifest.

    The payload is the full HTML in UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the lowest id (nulls last), then URL, becomes the response, and the rest become
    revisits, including exact duplicates of that row. Characters not allowed in a URI are percent-encoded. Empty
    input produces no archives, and extra columns are ignored. ``captured_at`` defaults to now.
    """
    folder = files.require_empty_folder(pages_df.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        records = (
            _format_record(row, copy_index, warc_date)
            for row in rows
            for copy_index in range(row["copies"])
        )
        for file_index, first_record in enumerate(records):
            name = files.task_file_name("pages", file_index) + ".warc.zst"
            n_records, n_bytes = _write_warc_file(
                f"{folder}/{name}", chain([first_record], records), compression
            )
            yield [name], [n_records], [n_bytes]

    schema = "archive string, n_records bigint, n_bytes bigint"
    return files.write_manifest(
        map_partitions(
            _plan_records(pages_df, min_revisit_bytes), write_partition, schema
        ),
        folder,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in a folder, returning the ``WarcRecord`` fields and the source ``archive`` name."""
    folder = Folder(spark, folder).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            buffer, buffered_bytes = [], 0
            for record in read_records(f"{folder}/{name}"):
                if buffered_bytes >= BATCH_BYTES:
                    yield list(zip(*buffer))
                    buffer, buffered_bytes = [], 0
                buffer.append((*record, name))
                buffered_bytes += len(record.payload or b"") + len(
                    record.payload_digest
                )
            yield list(zip(*buffer))

    manifest_df = files.read_manifest(spark, folder)
    return map_partitions(
        manifest_df.repartitionByRange(max(manifest_df.count(), 1), "archive"),
        read_partition,
        "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
        "payload_digest string, payload binary, offset bigint, archive string",
    )


def read_records(path: str, offset: int | None = None) -> Iterator[WarcRecord]:
    """Yield an archive's records, starting from the frame at ``offset``. Raise an error on corrupt data."""
    with files.open_file(path) as stream:
        magic, size = _SKIPPABLE_HEADER.unpack(stream.read(_SKIPPABLE_HEADER.size))
        if magic != _DICTIONARY_FRAME_MAGIC:
            raise ValueError(f"{path} does not begin with a dictionary")
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(stream.read(size))
        )
        decompressor, buffer = zstandard.ZstdDecompressor(dictionary), b""
        stream.seek(offset or stream.tell())
        while buffer := buffer or stream.read(_READ_BYTES):
            offset, frame = stream.tell() - len(buffer), decompressor.decompressobj()
            chunks = [frame.decompress(buffer)]
            while not frame.eof:
                if not (buffer := stream.read(_READ_BYTES)):
                    raise ValueError(f"{path} ends inside a record")
                chunks.append(frame.decompress(buffer))
            buffer = frame.unused_data
            yield _parse_record(b"".join(chunks), offset)


def _plan_records(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build rows that each expand to ``copies`` records, deduplicating payloads per task before the shuffle."""
    page_id = F.col("page_id").cast("bigint")
    payload = sanitize_text("html").cast("binary")
    hashed_df = pages_df.select(
        F.struct(
            page_id.isNull().alias("last"),
            page_id.alias("id"),
            sanitize_text("url").alias("url"),
        ).alias("page"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    can_deduplicate = F.col("size") >= min_revisit_bytes
    responses_df = hashed_df.groupBy(
        "digest", "size", F.when(~can_deduplicate, F.col("page")).alias("alone")
    ).agg(
        F.min("page").alias("page"),
        F.first("payload").alias("payload"),
        F.when(can_deduplicate, 1).otherwise(F.count("*")).alias("copies"),
    )
    visits_df = store(
        hashed_df.filter(can_deduplicate).groupBy("digest", "size", "page").count(),
        "visits",
    )
    digests_df = visits_df.groupBy("digest").agg(
        F.min("page").alias("original"), F.sum("count").alias("visits")
    )
    revisits_df = visits_df.join(
        store(digests_df.filter(F.col("visits") > 1), "originals"), "digest"
    ).select(
        "digest",
        "size",
        "page",
        "original",
        (F.col("count") - (F.col("page") == F.col("original")).cast("int")).alias(
            "copies"
        ),
    )
    # Sort deterministically so that a retried task writes identical archives.
    records_df = responses_df.drop("alone").unionByName(
        revisits_df, allowMissingColumns=True
    )
    return records_df.sortWithinPartitions("digest", "page")


def _write_warc_file(
    path: str, records: Iterator[bytes], compression: CompressionConfig
) -> tuple[int, int]:
    """Write records until the archive reaches its size limit, and return the record and byte counts."""
    training_records, size = [], 0
    while size < compression.training_bytes and (record := next(records, None)):
        training_records.append(record)
        size += len(record)
    dictionary = _train_zstd_dictionary(
        training_records,
        min(compression.dictionary_bytes, max(size // 16, 1 << 10)),
        compression.level,
    )
    compressor = zstandard.ZstdCompressor(
        compression.level, dictionary, write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    with files.create_file(path) as stream:
        n_bytes = stream.write(
            _SKIPPABLE_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            + compressed_dict
        )
        for n_records, record in enumerate(chain(training_records, records), start=1):
            n_bytes += stream.write(compressor.compress(record))
            if n_bytes >= compression.archive_bytes and n_records >= len(
                training_records
            ):
                break
    return n_records, n_bytes


def _train_zstd_dictionary(
    records: Iterable[bytes], size: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary, repeating samples if needed to meet the trainer's minimum sample count."""
    samples = [
        record[i : i + _SAMPLE_BYTES]
        for record in records
        for i in range(0, len(record), _SAMPLE_BYTES)
    ]
    return zstandard.train_dictionary(
        size, samples * -(-_MIN_SAMPLES // len(samples)), k=256, d=8, level=level
    )


def _format_record(row: Mapping, copy_index: int, warc_date: str) -> bytes:
    page, original = row["page"], row["original"]
    record_type = "revisit" if original else "response"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": row["size"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (row["payload"] or b"")
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(record_type, page, row["digest"], copy_index),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": page["id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id("response", original, row["digest"], 0),
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes, offset: int) -> WarcRecord:
    fields, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: int(fields["Content-Length"])])
    record_type = fields["WARC-Type"]
    url = fields["WARC-Target-URI"]
    size = int(http_headers["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if record_type == "revisit":
        payload = None
    elif (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its header"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return WarcRecord(
        page_id,
        None if url == _PLACEHOLDER_URL else url,
        record_type,
        refers_to,
        size,
        digest,
        payload,
        offset,
    )


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _get_target_uri(page: Mapping) -> str:
    return quote(page["url"], safe=string.punctuation) or _PLACEHOLDER_URL


def _make_record_id(
    record_type: str, page: Mapping, digest: str, copy_index: int
) -> str:
    """Derive a deterministic id from the content, so a revisit can reference its response without a lookup."""
    name = f"{record_type} {page['id']} {digest} {copy_index} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
