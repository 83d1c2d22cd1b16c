"""Tests for the curation jobs, using small synthetic datasets with known results."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows_of, fetch_sql_rows
from trialmill.curation import areas, duplicates
from trialmill.curation.organizations import (
    match_reports_to_sponsors,
    resolve_organizations,
)
from trialmill.curation.spelling import resolve_misspellings, find_similar_spellings
from trialmill.curation.start_dates import recover_start_dates
from trialmill.loading.export import LoadRules, clean_rows, build_keyed_rows
from trialmill.model import Warehouse
from trialmill.sources.tables import read_table, read_warehouse


@pytest.mark.parametrize("rule", duplicates.SURVIVOR_RULES)
def test_deduplication_preserves_survivors_and_unique_studies(spark, folder, rule):
    query = """
        SELECT * FROM studies QUALIFY count(*) OVER (PARTITION BY brief_title, org_name) = 1
        OR study_key IN (SELECT study_key FROM {{pick_survivors}} WHERE rule = '%s')
    """
    deduplicated = duplicates.deduplicate(
        read_table(spark, folder("awkward"), "studies"), rule
    )
    assert_rows(deduplicated, fetch_sql_rows(folder("awkward"), query % rule))


def test_resolves_sponsor_name_variants_without_merging_distinct_sponsors(table):
    variants = {
        "University of Westmoor": [
            "The Univ. of Westmoor",
            "UNIVERSITY OF WESTMOOR ",
            "University of Westmoor (UOW)",
        ],
        "Brill & Sons Pharma Ltd.": [
            "Brill and Sons Pharmaceuticals",
            "Brill & Sons Pharma Co., Ltd",
            "Brill & Sons Pharma A/S",
        ],
        "H\xf4pital Saint-Luc": ["Hopital St. Luc"],
        "Children's Clinic 1": ["Childrens Clinic 1"],
        "University of Eastmoor": [],
        "Acme": ["Acme, Inc."],
    }
    misspellings = ["Univeristy of Westmoor", "University of Westmor"]
    rare_distinct_names = [
        "Children's Clinic 2",
        "Acne",
        "Westmoor University",
        "The",
        "",
    ]
    raw_names = [
        *list(variants) * 10,
        *sum(variants.values(), []),
        *rare_distinct_names,
    ]
    resolved = resolve_organizations(
        table(zip(raw_names), "org_name string"),
        table(zip([*misspellings, None]), "org_name string"),
    )
    expected = [(name, name, "standard") for name in (*variants, *rare_distinct_names)]
    expected += [
        (name, standard, "variant")
        for standard, names in variants.items()
        for name in names
    ]
    expected += [
        (name, "University of Westmoor", "misspelling") for name in misspellings
    ]
    assert_rows(resolved.select("org_name", "standard_name", "match"), expected)


def test_title_match_corrects_names_of_any_length_and_preserves_real_sponsors(table):
    studies = [
        ("Acme", "T1"),
        ("IBX", "T2"),
        ("Nome Clinic", "T3"),
        ("Rome Clinic", "T4"),
    ]
    typos = {
        ("Acne", "t1 "): "Acme",
        ("IXB", "T2"): "IBX",
        ("Nome Clinc", "T3"): "Nome Clinic",
    }
    unchanged = [
        ("Acmi", "T9"),
        ("Rome Clinic", "T3"),
        ("Acmo", "T1"),
        ("Acmo", "T7"),
        ("Acmo", "T8"),
        ("Acmu", None),
    ]
    reports = table(
        [
            (report_id, *report)
            for report_id, report in enumerate([*typos, *unchanged, *studies[:1] * 4])
        ],
        "report_id bigint, org_name string, brief_title string",
    )
    matched = match_reports_to_sponsors(
        table(studies, "org_name string, brief_title string"), reports
    )
    expected = [*typos.values(), *[name for name, _ in unchanged], *["Acme"] * 4]
    assert_rows(matched.select("report_id", "standard_name"), enumerate(expected))


def test_start_date_recovery_backfills_once_and_preserves_other_values(
    spark, table, target
):
    raw_dates = ["2020-03", "3/15/2020", "soon", "N/A", "1999"]
    rows = [(i, f"T{i}", raw_date) for i, raw_date in enumerate(raw_dates)]
    export = table(rows, "src_row int, brief_title string, start_date string")
    existing_date = F.when(F.col("src_row") == 4, F.lit(date(2001, 1, 1))).alias(
        "start_date"
    )
    studies = build_keyed_rows(export).select("study_key", "brief_title", existing_date)
    first = recover_start_dates(studies, export, target)
    assert first.notes["causes"] == {
        "lost_in_load": 1,
        "unreadable": 2,
        "missing_in_source": 1,
    }
    second = recover_start_dates(first.table("studies"), export, target, ["M/d/yyyy"])
    assert second.notes["causes"] == {
        "lost_in_load": 1,
        "unreadable": 1,
        "missing_in_source": 1,
    }
    dates = [
        (date(2020, 3, 1), "month"),
        (date(2020, 3, 15), "day"),
        *[(None, None)] * 2,
        (date(2001, 1, 1), None),
    ]
    assert_rows(
        second.table("studies").drop("study_key"),
        [(f"T{i}", *values) for i, values in enumerate(dates)],
    )
    loaded = clean_rows(export, LoadRules(date_forms=["M/d/yyyy"])).filter(
        "src_row = 1"
    )
    assert_rows(loaded.select("start_date"), [(date(2020, 3, 15),)])


@pytest.mark.parametrize("rare, common", [(10, 10), (2, 50), (1, 400)])
def test_similar_but_distinct_names_are_not_merged_at_any_frequency(
    table, rare, common
):
    pairs = {
        "kure university": "kobe university",
        "rome university": "nome university",
        "university eastmoor": "university westmoor",
        "hypotension": "hypertension",
        "keratitis": "hepatitis",
        "neuritis": "nephritis",
        "bolton clinic": "boston clinic",
    }
    distinct = {
        **dict.fromkeys(pairs, rare),
        **dict.fromkeys(pairs.values(), common),
        "bolton hospital": 3,
    }
    typos = dict.fromkeys(
        ["univeristy westmoor", "university westmor", "university west moor"],
        "university westmoor",
    )
    spellings = table(
        [*distinct.items(), *[(text, 1) for text in typos]], "text string, uses bigint"
    )
    assert_rows(
        resolve_misspellings(spellings, find_similar_spellings(spellings), 5),
        [*zip(distinct, distinct), *typos.items()],
    )


def test_area_names_exclude_standalone_qualifiers(spark, folder):
    result = areas.research_areas(
        read_warehouse(spark, folder("sf0.01")), max_areas=12, min_area_mass=1
    )
    labels = {label for (label,) in rows_of(result.select("area_name"))} - {
        areas.UNGROUPED
    }
    top_topics = {topic for label in labels for topic in label.split(" / ")}
    assert 1 < len(labels) <= 12 and not top_topics & {
        "type 2",
        "stage iii",
        "non seasonal",
        "late onset",
        "recurrent",
    }


def test_areas_cluster_by_cooccurrence_words_suffixes_and_typos_in_any_row_order(table):
    condition_lists = (
        [["breast cancer"]] * 60 + [["asthma"]] * 55 + [["asthma", "bronchitis"]] * 5
    )
    condition_lists += [["breast cancer", "asthma"]]
    condition_lists += [
        ["Breast-Cancer"],
        ["braest cancer"],
        ["lung cancer"],
        ["sinusitis"],
        ["hiccups"],
    ]
    names = sorted(
        {name for conditions in condition_lists for name in conditions}
        | {"severe asthma"}
    )
    tables = [
        table(zip(map(str, range(len(condition_lists)))), "study_key string"),
        table(enumerate(names), "id bigint, condition_name string"),
        table(
            [
                (str(key), names.index(name))
                for key, conditions in enumerate(condition_lists)
                for name in conditions
            ],
            "study_key string, condition_id bigint",
        ),
    ]
    result = areas.research_areas(Warehouse(*tables)).toArrow()
    conditions_by_area = defaultdict(set)
    for row in result.to_pylist():
        conditions_by_area[row["area_id"], row["area_name"], row["area_studies"]].add(
            row["condition_name"]
        )
    assert conditions_by_area == {
        (1, "breast cancer / lung cancer", 64): {
            "breast cancer",
            "Breast-Cancer",
            "braest cancer",
            "lung cancer",
        },
        (2, "asthma / bronchitis / sinusitis", 62): {
            "asthma",
            "bronchitis",
            "sinusitis",
            "severe asthma",
        },
        (3, areas.UNGROUPED, 1): {"hiccups"},
    }
    assert_rows(
        areas.research_areas(Warehouse(*[df.repartition(3) for df in tables])),
        rows_of(result),
    )
