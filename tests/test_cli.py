"""End-to-end CLI tests, from input files to printed output."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.support import assert_rows, rows_of
from tests.worked_export import RECORDS, UNKNOWN_STATUS_RECORD, write_export
from trialmill.cli import main
from trialmill.sources.store import open_store


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command, asserts its exit status and returns its stdout."""

    def run(*args, status=0):
        assert main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run


def test_ingest_load_check_report_and_query(command, tmp_path):
    source = write_export(tmp_path / "export.csv", [*RECORDS, UNKNOWN_STATUS_RECORD])
    warehouse = tmp_path / "warehouse"
    command("load", source, warehouse, "--max-rejected", 0, status=1)
    command("ingest", source, tmp_path / "staged", "--format", "csv")
    command("load", tmp_path / "staged", warehouse, "--staged", "delivered_records")
    assert "FAIL" in command(
        "check", warehouse, tmp_path / "quality", "--gate", status=1
    )
    assert (
        len(
            command(
                "report", warehouse, tmp_path / "reports", "--as-of", "2026-02-19"
            ).splitlines()
        )
        == 9
    )
    assert "gout" in command("query", "top_conditions", warehouse)
    output = command(
        "search",
        warehouse,
        "--condition",
        "gout",
        "--status",
        "COMPLETED",
        "--started-from",
        "2019-01-01",
    )
    assert output.count("Alpha") == 1 and "anemia | gout" in output
    statement = "SELECT conditions_list FROM v_studies_with_conditions WHERE brief_title = 'Beta'"
    command("sql", warehouse, statement, "--csv", tmp_path / "answer")
    assert "b-cell | lymphoma" in "".join(
        file.read_text() for file in (tmp_path / "answer").glob("data/*/*.csv")
    )


def test_typed_and_inbox_loads_and_repair(spark, command, tmp_path, target):
    (tmp_path / "doses.csv").write_text("Dose\n1\nNA\n2\n")
    (tmp_path / "doses.json").write_text('{"rows": [{"dose": {"mg": 1.5}}]}')
    assert "dose: long" in command(
        "load-typed", tmp_path / "doses.csv", tmp_path / "typed"
    )
    assert "dose_mg: double" in command(
        "load-typed", tmp_path / "doses.json", tmp_path / "typed", "--json", "rows"
    )
    assert "absent_columns" in command(
        "load-inbox", write_export(tmp_path / "export.csv"), target
    )
    for _ in range(2):
        command("repair", target, target)
    loaded, repaired, repaired_twice = (
        open_store(spark, target, version) for version in (1, 2, 3)
    )
    assert (loaded.table("studies").count(), repaired.table("studies").count()) == (
        7,
        6,
    )
    for name in "studies", "conditions", "study_conditions":
        assert_rows(repaired_twice.table(name), rows_of(repaired.table(name)))


def test_xml_load_maintenance_summary_refresh_and_anonymization(
    spark, command, folder, tmp_path, target
):
    # The XML download is synthetic.
    fields = {
        "brief_title": "T",
        "organization_full_name": "O",
        "overall_status": "COMPLETED",
        "study_type": "X",
    }
    fields |= {
        "start_date": "3/15/2020",
        "conditions": "<condition>Lymphoma,B-Cell</condition>",
    }
    trial = "".join(f"<{name}>{value}</{name}>" for name, value in fields.items())
    dataset_dir = Path(folder("awkward"))
    xml_path = tmp_path / "download.xml"
    xml_path.write_text(f"<trials><trial>{trial}</trial></trials>")
    command("ingest", xml_path, tmp_path / "staged", "--format", "xml")
    assert open_store(spark, str(tmp_path / "staged")).table("xml_trials").count() == 1
    command(
        "load-xml",
        xml_path,
        target,
        "--date-form",
        "M/d/yyyy",
        "--dictionary",
        dataset_dir / "condition_terms.parquet",
    )
    assert "2020-03-15" in command("reorganize", target)
    assert "files_removed" in command("compact", target)
    assert "COMPLETED" in command("search", target, "--condition", "lymphoma, b-cell")
    assert "files_removed" in command(
        "maintain", dataset_dir / "removal_requests.parquet", target
    )
    command(
        "refresh-summary",
        dataset_dir / "study_changes.parquet",
        tmp_path / "summary",
        "--warehouse",
        target,
    )
    assert (
        open_store(spark, str(tmp_path / "summary")).table("condition_summary").count()
        > 1
    )
    command(
        "anonymize",
        dataset_dir / "registry_trials.parquet",
        tmp_path / "copy",
        "--min-class-size",
        30,
    )
    assert (
        open_store(spark, str(tmp_path / "copy")).notes["anonymity"]["smallest_class"]
        == 30
    )


def test_stream_and_named_query(spark, command, folder, tmp_path, target):
    (tmp_path / "inbox").mkdir()
    shutil.copy(Path(folder("awkward")) / "study_changes.parquet", tmp_path / "inbox")
    command("stream", tmp_path / "inbox", target, "--job", "outages")
    assert open_store(spark, target).table("outages").count() > 0
    assert "Total Studies" in command("query", "executive_summary", folder("awkward"))
