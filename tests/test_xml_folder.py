"""Tests that compare split XML reads with ElementTree's parse of the whole file. All files are synthetic."""

from __future__ import annotations

import gzip
from xml.etree import ElementTree

from pyspark.sql import functions as F

from tests.support import assert_rows
from trialmill.ingest import xml_folder


def make_trial_xml(trial_number: int, extra_xml: str = "") -> str:
    return f'\n<trial id="R{trial_number}"><brief_title>T &amp; <![CDATA[<{trial_number}\xe9>]]></brief_title>{extra_xml}</trial>'


def assert_matches_whole_file_read(
    spark, folder, files: dict[str, bytes], own_entities=()
):
    expected_trials = []
    expected_rejections = [(name, "declares_own_entities") for name in own_entities]
    for name, body in files.items():
        (folder / name).write_bytes(
            gzip.compress(body) if name.endswith(".gz") else body
        )
        try:
            root = None if name in own_entities else ElementTree.fromstring(body)
        except ElementTree.ParseError:
            root = ElementTree.Element("broken")
        if root is not None and root.tag == "trials":
            numbered_trials = enumerate(root.findall("trial"), start=1)
            expected_trials += [
                (name, trial_no, trial.get("id"), trial.findtext("brief_title"))
                for trial_no, trial in numbered_trials
            ]
        elif root is not None:
            expected_rejections.append((name, "not_a_well_formed_download"))
    downloads = xml_folder.read_downloads(spark, str(folder))
    position_columns = F.substring_index("src_row.file", "/", -1), "src_row.trial_no"
    assert_rows(
        downloads.trials.select(*position_columns, "registry_id", "brief_title"),
        expected_trials,
    )
    assert_rows(
        downloads.refused.select(
            F.url_decode(F.substring_index("file", "/", -1)), "reason"
        ),
        expected_rejections,
    )


def test_splits_large_files_and_rejects_whole_file_on_trailing_parse_error(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "30011"})
    monkeypatch.delattr(xml_folder, "_read_in_order")
    trials_xml = "".join(
        make_trial_xml(i) + "<trial/>" * (i % 50 == 0) for i in range(3000)
    )
    files = {
        "large.xml": f'\ufeff<?xml version="1.0"?>\n<trials xmlns:x="urn:x">{trials_xml}{make_trial_xml(1, "<x:y/>")}</trials>\n',
        "cut off.xml": f"<trials>{trials_xml}<trial><brief",
        "cut after a trial.xml": f"<trials>{make_trial_xml(1)}",
        "packed.xml.gz": f"<trials>{make_trial_xml(1)}{make_trial_xml(2)}</trials>",
        "stray text.xml": f"<trials>{make_trial_xml(1)}</trials>stray",
        "stray end.xml": f"<trials>{make_trial_xml(1)}</trials></trial>",
        "second root.xml": f"<trials>{make_trial_xml(1)}</trials><trials/>",
        "empty.xml": "<trials/>",
    }
    assert_matches_whole_file_read(
        spark, tmp_path, {name: body.encode() for name, body in files.items()}
    )


def test_handles_end_tags_that_are_not_record_boundaries(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    fragments = {
        "comment": f"<!-- {make_trial_xml(7)}{make_trial_xml(8)}{make_trial_xml(9)} -->",
        "cdata": "<trial><brief_title><![CDATA[a </trial> b </trials>]]>&#13;c</brief_title></trial>",
        "instruction": "<?note </trial> ?>",
        "nested": make_trial_xml(
            7, f"<related>{make_trial_xml(8)}{make_trial_xml(9)}</related>"
        ),
        "grouped": f"<group>{make_trial_xml(7)}{make_trial_xml(8)}{make_trial_xml(9)}</group>",
        "undefined entity": make_trial_xml(7, "&nbsp;"),
        "crossed": "<trial><a></trial></a>",
        "two roots": "</trials><trials>",
    }
    files = {
        name: f"<trials>{make_trial_xml(1)}{fragment}{make_trial_xml(2)}</trials>".encode()
        for name, fragment in fragments.items()
    }
    files["other root"] = (
        f"<studies>{make_trial_xml(1)}{make_trial_xml(2)}</studies>".encode()
    )
    files["not utf-8"] = (
        f"<trials>{make_trial_xml(1)}{make_trial_xml(2)}</trials>".encode("latin-1")
    )
    files["entities"] = (
        f'<!DOCTYPE trials [<!ENTITY e "x">]><trials>{make_trial_xml(1)}{make_trial_xml(2, "&e;")}</trials>'.encode()
    )
    assert_matches_whole_file_read(spark, tmp_path, files, own_entities=["entities"])


def test_coalesces_small_files_into_few_intermediate_files(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    parallelism = spark.sparkContext.defaultParallelism
    original_materialize = xml_folder.materialize
    materialized = {}
    monkeypatch.setattr(
        xml_folder,
        "materialize",
        lambda df, name: materialized.setdefault(name, original_materialize(df, name)),
    )
    files = {
        f"{i}.xml": f"<trials>{make_trial_xml(i)}{make_trial_xml(0)}</trials>".encode()
        for i in range(5 * parallelism)
    }
    assert_matches_whole_file_read(spark, tmp_path, files)
    assert len(materialized["xml-pieces"].inputFiles()) <= parallelism
