"""Tests for publishing, scratch storage, and the file and database connectors."""

from __future__ import annotations

import csv
import gzip
import json
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows_of
from trialmill.functions.csv_text import split_records
from trialmill.sources import csv_io, scratch
from trialmill.sources.catalog import publish_named_table
from trialmill.sources.csv_records import read_records
from trialmill.sources.deliveries import read_deliveries
from trialmill.sources.json_io import read_json_records
from trialmill.sources.store import open_store, publish, find_unreferenced_folders


def test_failed_write_publishes_no_tables(spark, target):
    publish(target, {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="disk on fire"):
        publish(
            target,
            {
                "a": spark.range(5),
                "b": spark.range(5).filter(F.raise_error("disk on fire").isNull()),
            },
        )
    current = open_store(spark, target)
    assert (
        current.version,
        current.table("a").count(),
        current.table("b").count(),
    ) == (1, 1, 1)


def test_snapshots_are_isolated_and_unchanged_tables_carry_over(spark, target):
    first = publish(target, {"a": spark.range(1), "b": spark.range(2)}, author="first")
    second = publish(target, {"a": spark.range(3)})
    assert [
        snapshot.table("a").count()
        for snapshot in (first, second, open_store(spark, target, 1))
    ] == [1, 3, 1]
    assert second.folders("b") == first.folders("b") and second.notes == {
        "author": "first"
    }
    assert find_unreferenced_folders(spark, target, keep_versions=1) == first.folders(
        "a"
    )
    assert find_unreferenced_folders(spark, target, keep_versions=2) == []


@pytest.mark.parametrize("expired", [[1], range(2, 8)])
def test_finds_latest_version_after_old_manifests_expire(spark, target, expired):
    for version in range(1, 11):
        assert open_store(spark, target).edit().commit().version == version
    for version in expired:
        Path(target, f"versions/{version:010d}.json").unlink()
    assert (
        open_store(spark, target).version == 10
        and find_unreferenced_folders(spark, target, keep_versions=5) == []
    )


def test_csv_export_logs_current_folder(spark, target, caplog):
    caplog.set_level("INFO", "trialmill")
    _, second = (publish(target, {"t": spark.range(1)}, as_csv=True) for _ in range(2))
    assert second.folders("t")[0] in caplog.messages[-1]


def test_rejects_conflicting_concurrent_commit(spark, target):
    slow_txn = open_store(spark, target).edit()
    fast_txn = open_store(spark, target).edit()
    fast_txn.commit(winner="faster")
    with pytest.raises(FileExistsError):
        slow_txn.commit(winner="slower")
    assert open_store(spark, target).notes == {"winner": "faster"}


def test_append_matches_columns_by_name(table, target):
    txn = publish(
        target, {"t": table([(1, "a", "b")], "id int, x string, y string")}
    ).edit()
    txn.append("t", table([("c", 2)], "y string, id int"))
    assert_rows(txn.commit().table("t"), [(1, "a", "b"), (2, None, "c")])
    with pytest.raises(ValueError, match="stray"):
        txn.append("t", table([], "stray int"))
    with pytest.raises(LookupError):
        txn.table("absent")


def test_republishing_replaces_named_table(spark, tmp_path):
    target = str(tmp_path / "it's here")
    for row_count in 3, 5, 5:
        publish_named_table(spark.range(row_count), "default.refreshed", target)
        assert spark.sql("SELECT * FROM refreshed").count() == row_count
    with pytest.raises(ValueError, match="other columns"):
        publish_named_table(spark.range(1).toDF("renamed"), "refreshed", target)


def test_materialize_writes_to_shared_scratch_folder(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1), "probe").inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in file


def test_csv_round_trip_is_lossless(table, target):
    values = [
        None,
        "",
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        '"',
        '""',
        "\\",
        'a\\"b',
        "#x",
        "\0",
        "\ufeffa",
        "NA",
        ",",
        "x" * 10**5,
    ]
    rows = [(value, i, value) for i, value in enumerate(values)]
    snapshot = publish(
        target,
        {"t": table(rows, "a string, n int, b string").repartition(3)},
        as_csv=True,
    )
    assert_rows(snapshot.table("t"), rows)
    files = list(Path(target).glob("data/*/*.csv"))
    assert len(files) == 3 and all(
        file.read_bytes().startswith(b"a,n,b\n") for file in files
    )


def test_src_row_orders_by_file_name_and_position(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    for name, numbers in {
        "a.csv": range(10),
        "b.csv": range(10, 3000),
        "c.csv": range(3000, 3500),
    }.items():
        (tmp_path / name).write_text("\n".join(["N", *map(str, numbers)]))
    ordered_df = csv_io.read_export(spark, str(tmp_path)).orderBy("src_row")
    assert rows_of(ordered_df.select("n")) == [(str(i),) for i in range(3500)]


def test_read_export_parses_csv_dialect(spark, tmp_path):
    lines = [
        "\ufeff,Brief Title,a.b",
        '0,"x, ""y""\r\nz",\\',
        "",
        "1,short",
        "2,too,many,fields",
        '3,"",#',
    ]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    export_df = csv_io.read_export(spark, str(tmp_path / "export.csv"))
    assert export_df.columns == ["src_row", "", "brief_title", "a_b", "src_overlong"]
    expected = [
        ("0", 'x, "y"\r\nz', "\\", False),
        ("1", "short", None, False),
        ("2", "too", "many", True),
    ]
    assert rows_of(export_df.orderBy("src_row").drop("src_row")) == [
        *expected,
        ("3", "", "#", False),
    ]


@pytest.mark.parametrize("split_bytes", [300, 10**8])
def test_reads_mixed_line_endings_and_unescaped_quotes_at_any_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    (tmp_path / "a.csv").write_bytes(b"x,Date\r\n" + b"a,2020-01-02\n" * 100)
    (tmp_path / "b.csv").write_bytes(b"\r\n\nX,date\n" + b"b,2020-01-02\r\n" * 100)
    (tmp_path / "c.csv").write_bytes(
        b'x,date\n5" tall,"1\n"\nx,date\n' + b'c,"2020"\n' * 100
    )
    export_df = csv_io.read_export(spark, str(tmp_path))
    expected = [("a", "2020-01-02")] * 100 + [("b", "2020-01-02")] * 100
    expected += [('5" tall', "1\n"), ("x", "date")] + [("c", "2020")] * 100
    assert rows_of(export_df.orderBy("src_row").select("x", "date")) == expected
    assert (
        export_df.filter("x = 'a'").select(F.spark_partition_id()).distinct().count()
        >= 1300 / split_bytes
    )


def test_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n2,1\n")
    with pytest.raises(ValueError, match="different headers"):
        csv_io.read_export(spark, str(tmp_path))


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_quoted_fields_across_split_boundaries(
    spark, tmp_path, configure, ending
):
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    rng = Random(8)

    def make_random_field():
        return "".join(
            rng.choices(["a", "\xe9", ",", '"', "\n", "\n", "\r\n"], k=rng.randrange(9))
        )

    records = [
        [str(i), *[make_random_field() for _ in range(rng.choice([1, 2, 2, 3]))]]
        for i in range(600)
    ]
    records[300][1] = "a field longer than several splits\n" * 60
    for name, part in {"a.csv": records[:100], "b.csv": records[100:]}.items():
        with open(tmp_path / name, "w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file, lineterminator=ending).writerows(
                [["N", "A", "B"], *part[:50], [], *part[50:]]
            )
    export_df = csv_io.read_export(spark, str(tmp_path))
    assert export_df.select("src_row.block").distinct().count() > 10
    expected = [
        (*[field or None for field in [*fields, ""][:3]], len(fields) > 3)
        for fields in records
    ]
    assert rows_of(export_df.orderBy("src_row").drop("src_row")) == expected


@pytest.mark.parametrize("split_bytes", [9, 70, 10**6])
def test_split_read_matches_whole_file_read_with_random_quoting(
    spark, table, tmp_path, configure, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    # Random input; the last line closes any unterminated quoted field.
    body = (
        '"a\nheader"\n'
        + "".join(Random(9).choices(['"', '"', ",", "\n", "\r\n", "x"], k=900))
        + '\nx"'
    )
    (tmp_path / "a.csv").write_bytes(body.encode())
    ((expected,),) = rows_of(
        table([[body]], "body string").select(split_records("body"))
    )
    headers_df, data_df = read_records(spark, str(tmp_path))
    assert rows_of(headers_df.select("record")) + rows_of(
        data_df.orderBy("position").select("record")
    ) == [*zip(expected)]


@pytest.mark.parametrize("records_after", [3, 300])
def test_unterminated_quoted_field_raises(spark, tmp_path, configure, records_after):
    configure({"spark.sql.files.maxPartitionBytes": "400"})
    (tmp_path / "a.csv").write_text('x,y\n"cut off,1\n' + "a,b\n" * records_after)
    with pytest.raises(Exception, match="ends inside a quoted field"):
        csv_io.read_export(spark, str(tmp_path)).collect()


def test_changing_split_size_after_read_export_preserves_rows(
    spark, tmp_path, configure
):
    records = [(str(i), "two\nlines" if i % 3 else "one line") for i in range(900)]
    with open(tmp_path / "a.csv", "w", newline="") as file:
        csv.writer(file).writerows([("n", "text"), *records])
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    export_df = csv_io.read_export(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    assert rows_of(export_df.orderBy("src_row").select("n", "text")) == records
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_text_after_closing_quote_matches_python_csv_reader(spark, tmp_path):
    lines = ["x,y", '"A, B" study,"a" b "c"', '"say ""hi"""!,""x']
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert_rows(
        csv_io.read_export(spark, str(tmp_path)).select("x", "y"),
        map(tuple, csv.reader(lines[1:])),
    )


def test_header_only_file_returns_no_rows_and_empty_file_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y")
    assert csv_io.read_export(spark, str(tmp_path)).collect() == []
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(ValueError, match="no header"):
        csv_io.read_export(spark, str(tmp_path))


def test_reads_gzip_compressed_csv(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'x,y\n5" tall,1\nshort,2\n'))
    assert rows_of(csv_io.read_export(spark, str(tmp_path)).select("x")) == [
        ('5" tall',),
        ("short",),
    ]


def test_read_export_uses_existing_src_row_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Name,Src Row\nlast,10\nfirst,9\n")
    assert rows_of(csv_io.read_export(spark, str(tmp_path))) == [
        ("last", 10, False),
        ("first", 9, False),
    ]


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Count,Dose Mg,Note,\n1,2.5,"a\n""b""",\nNA,3,7,N/A\n+002,null,,\n'
    )
    typed_df = (
        csv_io.read_inferred(spark, str(tmp_path))
        .orderBy("src_row")
        .drop("src_row", "src_overlong")
    )
    assert typed_df.dtypes == [
        ("count", "bigint"),
        ("dose_mg", "double"),
        ("note", "string"),
        ("", "string"),
    ]
    assert rows_of(typed_df) == [
        (1, 2.5, 'a\n"b"', None),
        (None, 3.0, "7", None),
        (2, None, None, None),
    ]


def test_json_records_are_flattened(spark, tmp_path):
    page = {
        "studies": [
            {"id": {"code": "A", "org": {"full.name": "X"}}, "tags": ["t"]},
            {"id": None},
        ]
    }
    (tmp_path / "page.json").write_text(json.dumps(page, indent=2))
    records_df = read_json_records(spark, str(tmp_path), "studies")
    assert records_df.columns == ["id_code", "id_org_full.name", "tags"]
    assert rows_of(records_df) == [("A", "X", ["t"]), (None, None, None)]


def test_read_deliveries_returns_one_row_per_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.xml").write_text(f"<{name}>\xe9</{name}>", "utf-8")
    files_df = read_deliveries(spark, str(tmp_path), "xml_files")
    assert files_df.dtypes == [
        ("file_id", "bigint"),
        ("received_at", "timestamp_ntz"),
        ("body", "string"),
    ]
    assert_rows(files_df.select("body"), [("<a>\xe9</a>",), ("<b>\xe9</b>",)])
