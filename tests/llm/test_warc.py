"""Tests for WARC archives, read by the library and directly by Zstandard. Pages and forged headers are synthetic."""

from __future__ import annotations

import hashlib
import re
import struct
from pathlib import Path
from random import Random

import pytest
import zstandard

from tests.llm.corpus import LONG_TEXT, generate_prose
from tests.support import assert_rows, rows_of
from trialmill.llm.warc import (
    CompressionConfig,
    read_archives,
    read_records,
    write_archives,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_rows_round_trip_as_response_or_revisit_records(spark, docs, target):
    large_html = "\xe9" * 50
    small_html = "x" * 99
    forged_header = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    cases = [
        ((5, "http://a/5", large_html), "response", None),
        ((5, "http://a/5", large_html), "revisit", 5),
        ((9, "http://a/9", large_html), "revisit", 5),
        ((None, None, large_html), "revisit", 5),
        *[((1, "http://a/1", small_html), "response", None)] * 2,
        ((2, "http://a/2", small_html), "response", None),
        ((3, "", None), "response", None),
        ((4, "http://a/4", ""), "response", None),
        ((6, "http://a/ \xe9\r\nWARC-Type: forged", forged_header), "response", None),
        ((7, "http://a/7", LONG_TEXT), "response", None),
    ]
    write_archives(docs([row for row, _, _ in cases], PAGES_SCHEMA), target)
    records_df = read_archives(spark, target)
    expected = []
    for (page_id, _, html), record_type, original_id in cases:
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                len(payload),
                digest,
                payload if record_type == "response" else None,
            )
        )
    assert_rows(records_df.drop("url", "offset", "archive"), expected)
    urls = dict(rows_of(records_df.select("page_id", "url")))
    assert (urls[9], urls[None], urls[6]) == (
        "http://a/9",
        None,
        "http://a/%20%C3%A9%0D%0AWARC-Type:%20forged",
    )


def test_deduplication_of_skewed_payloads_matches_reference(spark, docs, target):
    rng = Random(7)
    first_id_by_payload = {}
    expected = []
    payloads = [
        "".join(rng.choices("a\xe9\r\n", k=rng.randrange(60, 110))) for _ in range(150)
    ]
    pages = [
        rng.choice([payloads[0] * 9, *rng.sample(payloads, 2)]) for _ in range(900)
    ]
    for page_id, payload in enumerate(map(str.encode, pages)):
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_type, refers_to, stored_payload = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                stored_payload,
            )
        )
    write_archives(
        docs(
            [(page_id, "http://a", page) for page_id, page in enumerate(pages)],
            PAGES_SCHEMA,
        ),
        target,
    )
    assert_rows(read_archives(spark, target).drop("url", "offset", "archive"), expected)


def test_archive_contains_dictionary_and_one_frame_per_record(spark, docs, target):
    rng = Random(6)
    template = generate_prose(rng, 20)
    rows = [
        (page_id, f"http://a/{page_id}", template + generate_prose(rng, 2))
        for page_id in range(400)
    ]
    (name, n_records, n_bytes), _ = sorted(
        rows_of(
            write_archives(
                docs([*rows, (400, "http://b", rows[0][2])], PAGES_SCHEMA), target
            )
        ),
        key=lambda row: -row[1],
    )
    data = Path(target, name).read_bytes()
    records = {}
    for path in Path(target).glob("*.warc.zst"):
        content = path.read_bytes()
        magic_number, size = struct.unpack_from("<II", content)
        assert magic_number == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        for record in read_records(f"file:{path}"):
            assert (
                zstandard.get_frame_parameters(content[record.offset :]).dict_id
                == dictionary.dict_id()
                != 0
            )
            records[record.page_id] = zstandard.ZstdDecompressor(dictionary).decompress(
                content[record.offset :]
            )
    assert (n_records, n_bytes, len(records)) == (400, len(data), 401)
    assert all(
        records[page_id].endswith(html.encode() + b"\r\n\r\n")
        for page_id, _, html in rows
    )
    assert (
        re.search(rb"WARC-Refers-To: (\S+)", records[400])[1]
        == re.search(rb"Record-ID: (\S+)", records[0])[1]
    )
    assert (
        n_bytes
        < sum(len(zstandard.compress(record)) for record in records.values()) / 2
    )

    *_, last_record = read_records(f"file:{target}/{name}")
    assert list(read_records(f"file:{target}/{name}", last_record.offset)) == [
        last_record
    ]
    Path(target, "cut.warc.zst").write_bytes(data[:-3])
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(f"file:{target}/cut.warc.zst"))


def test_archive_rollover_preserves_all_records(spark, docs, target):
    rng = Random(7)
    rows = [(page_id, None, generate_prose(rng, 3)) for page_id in range(60)]
    small_archive_config = CompressionConfig(training_bytes=3000, archive_bytes=100)
    assert (
        write_archives(
            docs(rows, PAGES_SCHEMA), target, compression=small_archive_config
        ).count()
        > 8
    )
    assert_rows(
        read_archives(spark, target).select("page_id", "payload"),
        [(n, html.encode()) for n, _, html in rows],
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_empty_or_all_null_input(spark, docs, target, rows):
    write_archives(docs(rows, PAGES_SCHEMA), target)
    assert read_archives(spark, target).count() == len(rows)
