"""Tests for databases, storage layouts, exports and masking."""

from __future__ import annotations

import hmac
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows_of, fetch_sql_rows
from trialmill.analytics import estimates, reports
from trialmill.delivery import by_year, masking
from trialmill.model import REPORT_DATE
from trialmill.sources.tables import read_table, read_warehouse, store_result

LINKS_SCHEMA = "study_key string, condition_id bigint"


def test_year_partitions_are_sorted_pruned_and_overwritten_independently(
    spark, folder, target
):
    studies = read_table(spark, folder("awkward"), "studies")
    written = by_year.write_by_year(studies, target)
    for file in Path(target).glob("data/*/start_year=*/*.parquet"):
        rows = pq.ParquetFile(file).read(by_year.SORT_COLUMNS)
        assert rows_of(rows) == sorted(
            rows_of(rows), key=lambda row: [(value is not None, value) for value in row]
        )
    pruned = by_year.read_years(spark, target, [2025, None])
    assert len({Path(file).parent for file in pruned.inputFiles()}) == 2
    assert (
        pruned.count()
        == studies.filter("year(start_date) = 2025 OR start_date IS NULL").count()
    )

    rewritten = by_year.rewrite_years(
        studies.withColumn("enrollment", F.lit(7)), target, [2025]
    )
    (replaced_partition,) = set(written.folders(by_year.TABLE)) - set(
        rewritten.folders(by_year.TABLE)
    )
    assert replaced_partition.endswith("start_year=2025")
    expected = studies.withColumn(
        "enrollment",
        F.when(F.year("start_date") == 2025, 7).otherwise(F.col("enrollment")),
    )
    assert_rows(rewritten.table(by_year.TABLE), rows_of(expected))
    by_year.rewrite_years(studies.limit(0), target, [None])
    assert (
        by_year.read_years(spark, target).count()
        == studies.dropna(subset="start_date").count()
    )
    assert_rows(
        by_year.rewrite_years(studies, target, [None, 2025]).table(by_year.TABLE),
        rows_of(studies),
    )


def test_report_export_preserves_row_order_and_overwrites_previous_export(
    spark, folder, target
):
    warehouse = read_warehouse(spark, folder("awkward"))
    reports.export_reports(
        read_warehouse(spark, folder("sf0.001")), REPORT_DATE, target
    )
    export = reports.export_reports(warehouse, REPORT_DATE, target)
    for name, report in reports.standard_reports(warehouse, REPORT_DATE).items():
        assert rows_of(export.table(name)) == rows_of(report)
    counts = (
        export.table("studies_by_type_and_phase")
        .toArrow()["number_of_studies"]
        .to_pylist()
    )
    assert (
        counts == sorted(counts, reverse=True)
        and sum(counts) == spark.sql("FROM studies").count()
    )


def test_stored_sketches_estimate_distinct_counts_for_any_year_range(spark, folder):
    sketches = store_result(
        estimates.yearly_sketches(read_warehouse(spark, folder("sf0.1"))), "sketches"
    )
    (exact_counts,) = fetch_sql_rows(
        folder("sf0.1"),
        """SELECT count(DISTINCT study_key), count(DISTINCT org_name), count(DISTINCT condition_id)
        FROM studies LEFT JOIN study_conditions USING (study_key) WHERE year(start_date) BETWEEN 2010 AND 2022""",
    )
    assert rows_of(estimates.distinct_counts_between(sketches, 2010, 2022)) == [
        pytest.approx(exact_counts, rel=0.05)
    ]
    assert rows_of(estimates.distinct_counts_between(sketches, 1500, 1600)) == [
        (0, 0, 0)
    ]


# The secrets and the email address are dummy test values.
@pytest.mark.parametrize(
    "secret", ["not a real secret", "longer than one hash block " * 3]
)
def test_pseudonyms_match_standard_hmac_and_query_plan_does_not_leak_secret(
    table, capsys, secret
):
    emails = table([[" Ada@Example.Invalid\xa0"], [" "], [None]], "email string")
    masked = masking.pseudonymize(emails, {"email": "pseudonym"}, secret)
    expected = hmac.new(secret.encode(), b"ada@example.invalid", "sha256").hexdigest()
    assert rows_of(masked) == [(expected,), (None,), (None,)]
    masked.explain("extended")
    plan = capsys.readouterr().out
    assert secret not in plan and "0x" not in plan


def test_secret_precedence_is_session_then_environment_then_random(
    spark, configure, caplog, monkeypatch
):
    monkeypatch.delenv(masking.SECRET_VARIABLE, raising=False)
    assert (
        len(masking.get_masking_secret(spark)) == 64 and "will not match" in caplog.text
    )
    # Both secrets are dummy test values.
    monkeypatch.setenv(masking.SECRET_VARIABLE, "from the environment")
    assert masking.get_masking_secret(spark) == "from the environment"
    configure({masking.SECRET_SETTING: "from the session"})
    assert masking.get_masking_secret(spark) == "from the session"
