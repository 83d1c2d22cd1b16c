"""Tests that ingest jobs quarantine bad input and stage data the main load accepts. Bad payloads are synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.support import assert_rows, rows_of
from trialmill.ingest import api, csv_files, inbox, xml_files
from trialmill.ingest.consolidation import consolidate
from trialmill.loading.warehouse import load_export
from trialmill.model import SCHEMAS, Warehouse
from trialmill.operators.columns import conform_to_schema
from trialmill.sources.deliveries import read_split_deliveries

NOON = datetime(2026, 1, 1, 12)
TRIAL_XML = (
    "<trial><brief_title>T</brief_title><organization_full_name>O</organization_full_name>"
    "<overall_status>WITHHELD</overall_status><study_type>X</study_type>"
    "<conditions><condition>Gout</condition></conditions></trial>"
)


def make_files_df(table, *bodies):
    return table(
        [(file_id, NOON, body) for file_id, body in enumerate(bodies)],
        "file_id bigint, received_at timestamp_ntz, body string",
    )


def make_responses_df(table, *bodies):
    return make_files_df(table, *bodies).toDF("response_id", "fetched_at", "body")


def assert_loads_one_study(staged, target):
    warehouse = Warehouse.read(load_export(staged, f"{target}-warehouse").table)
    studies = warehouse.studies.join(warehouse.named_links(), "study_key")
    assert_rows(
        studies.select("brief_title", "org_name", "overall_status", "condition_name"),
        [("T", "O", "UNKNOWN", "gout")],
    )


def test_csv_ingest_stages_valid_records_and_quarantines_invalid_input(table, target):
    body = "Conditions,Study Type,Overall Status,Organization Full Name,Brief Title\n1,2,3,4,5,6\nGout,X,WITHHELD,O,T"
    staged = csv_files.load_deliveries(
        make_files_df(table, body, "", "Phase,Phases\n1,2"), target
    )
    expected_quarantine = [
        (0, 1, "too_many_fields", "1,2,3,4,5,6"),
        (1, None, "no_header", ""),
        (2, None, "name_clash", "Phase,Phases\n1,2"),
    ]
    assert_rows(staged.table("quarantine"), expected_quarantine)
    assert_loads_one_study(staged.table(csv_files.STAGING_TABLE), target)


def test_parses_large_multiline_csv_field_with_escaped_quotes(table):
    title = 'a "b",\r\n' * 100_000
    body = 'Brief Title,Phase\r\n"' + title.replace('"', '""') + '",5" tall\r\n'
    records = csv_files.parse_deliveries(make_files_df(table, body))
    assert rows_of(records.select("brief_title", "phase")) == [(title, '5" tall')]


def test_xml_ingest_stages_valid_records_and_quarantines_malformed_files(table, target):
    truncated = f"<trials>{TRIAL_XML}<tri"
    staged = xml_files.load_downloads(
        make_files_df(table, f"<trials>{TRIAL_XML}</trials>", truncated, "<trials/>"),
        target,
    )
    assert_rows(
        staged.table("quarantine"), [(1, "not_a_well_formed_download", truncated)]
    )
    assert_loads_one_study(staged.table(xml_files.STAGING_TABLE), target)


def test_xml_with_custom_entities_is_quarantined_with_specific_reason(table, target):
    body = '<!DOCTYPE trials [<!ENTITY org "O">]><trials><trial><brief_title>&org;</brief_title></trial></trials>'
    staged = xml_files.load_downloads(make_files_df(table, body), target)
    assert_rows(staged.table("quarantine"), [(0, "declares_own_entities", body)])


def test_inbox_load_writes_one_receipt_per_file(spark, tmp_path, configure, caplog):
    configure({"spark.sql.files.maxPartitionBytes": "60"})
    header = "Brief Title,Organization Full Name,Overall Status,Study Type"
    inbox_dir = tmp_path / "in box"
    first = f'{header},Conditions\r\nT,O,WITHHELD,X,"Gout,\r\nAcne"\nT,O,COMPLETED,X,Flu\nU,O,FOO,X,Flu\n1,2,3,4,5,6\n'
    third = f"{header}\nV,O,COMPLETED,X"
    truncated = f'{header}\nW,O,COMPLETED,X\n"Cut o'
    inbox_dir.mkdir()
    for i, body in enumerate(
        [first, first, third, "Phase,Phases\n1,2", "\n", truncated]
    ):
        (inbox_dir / f"{i}.csv").write_bytes(body.encode())
    loaded = inbox.load_inbox(spark, str(inbox_dir), str(tmp_path / "warehouse"))
    receipts = (
        loaded.table(inbox.RECEIPTS_TABLE)
        .orderBy("file_id")
        .drop("file_id", "absent_columns", "lowest_key")
    )
    assert rows_of(receipts) == [
        (1, 1, 1, 2, 2),
        (3, 0, 0, 0, 0),
        (0, 0, 1, 0, 0),
        *[(0,) * 5] * 3,
    ]
    reasons = (
        "too_many_fields",
        "too_many_fields",
        "name_clash",
        "no_header",
        "ends_inside_quotes",
    )
    assert_rows(loaded.table("quarantine").select("reason"), zip(reasons))
    assert "2.csv lacks conditions,full_title" in caplog.text


def test_api_ingest_quarantines_invalid_responses_and_nulls_mistyped_fields(
    table, target
):
    reasons = {
        None: "no_body",
        '{"studies": [': "not_a_json_object",
        '{"error": {}}': "error_response",
        "{}": "no_studies_array",
        '{"studies": [{}]}, "nextPageToken": "x"': "not_a_json_object",
        '{"studies": [{}]}, "read_to_end": true} and more': "not_a_json_object",
    }
    mistyped = '{"studies": [{"identification": {"registryId": "A"}, "design": {"enrollment": "many"}}]}'
    staged = api.load_responses(
        make_responses_df(table, *reasons, '{"studies": []}', mistyped), target
    )
    assert_rows(staged.table("quarantine").select("body", "reason"), reasons.items())
    assert_rows(
        staged.table(api.STAGING_TABLE).select("registry_id", "enrollment"),
        [("A", None)],
    )


def test_consolidation_quarantines_malformed_payloads_and_records_without_registry_id(
    table, target
):
    records = conform_to_schema(
        table([(5, " ")], "record_id bigint, registry_id string"),
        SCHEMAS["registry_trials"],
    )
    merged = consolidate(
        make_responses_df(table, "{"),
        make_files_df(table, f"<trials>{TRIAL_XML}</trials>"),
        records,
        target,
    )
    expected = [
        ("api", 0, "not_a_json_object"),
        ("xml", 0, "no_registry_id"),
        ("database", 5, "no_registry_id"),
    ]
    assert_rows(
        merged.table("quarantine").select("source", "source_id", "reason"), expected
    )


def test_split_and_whole_file_reads_produce_same_types_and_values(
    spark, table, tmp_path, target, configure
):
    large_csv = (
        "Size,Note\n"
        + "".join(f'{i},"line\nbreak, {i}"\n' for i in range(400))
        + "NA,x\n1,2,3\n"
    )
    bodies = [large_csv, "note,Share\nplain,0.5", "Unused", "a,A\n1,2", ""]
    (tmp_path / "files").mkdir()
    for i, body in enumerate(bodies):
        (tmp_path / "files" / f"{i}.csv").write_text(body)
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    headers, records = read_split_deliveries(spark, str(tmp_path / "files"))
    split = csv_files.load_typed(headers, target, records)
    unsplit = csv_files.load_typed(make_files_df(table, *bodies), target)
    assert split.table(csv_files.TYPED_TABLE).count() == 402
    for name in csv_files.COLUMN_TYPES, csv_files.TYPED_TABLE:
        lineage_columns = csv_files.SOURCE_FILE, csv_files.SOURCE_RECORD
        assert_rows(
            split.table(name).drop(*lineage_columns),
            rows_of(unsplit.table(name).drop(*lineage_columns)),
        )
