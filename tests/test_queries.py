"""Tests for every named query on sample, edge-case and empty datasets, against SQL, brute force or error bounds."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from tests import brute_force
from tests.support import (
    assert_rows,
    precision_and_recall,
    rows_of,
    prefetch_queries,
    fetch_sql_rows,
)
from trialmill.delivery.anonymity import QUASI_IDENTIFIER_COLUMNS
from trialmill.queries import get_named_queries
from trialmill.statements import load_duckdb_statements

STATEMENTS = load_duckdb_statements()
BRUTE_FORCE_QUERIES = [
    name for name in get_named_queries() if hasattr(brute_force, name)
]
CHECKED_QUERIES = set()

# Minimum number of held-out rows required to evaluate a model.
MIN_TEST_ROWS = 300


def parametrize_queries(*names):
    """Parametrize a test over the given queries and every dataset, and register the queries as checked."""
    CHECKED_QUERIES.update(names)
    return pytest.mark.parametrize(
        "name, data",
        [(name, data) for data in ("awkward", "sf0.01", "empty") for name in names],
    )


@pytest.fixture(scope="module")
def results(request):
    yield from prefetch_queries(request, get_named_queries())


@pytest.fixture
def result(results, name, data):
    return results[name, data].result()


@pytest.fixture
def sql(folder, data):
    return lambda statement: fetch_sql_rows(folder(data), statement)


@parametrize_queries(*BRUTE_FORCE_QUERIES)
def test_parser_agrees_with_brute_force(result, folder, name, data):
    assert_rows(result, getattr(brute_force, name)(folder(data)))


@parametrize_queries("mask_registry_contacts")
def test_pseudonyms_map_one_to_one_to_normalized_contacts(result, folder, data):
    records = {
        record["record_id"]: record
        for record in brute_force.read_table_rows(folder(data), "registry_trials")
    }
    masked_rows = result.to_pylist()
    unmasked_columns = ["record_id", "registry_id", "org_name", "overall_status"]
    assert_rows(
        result.select(unmasked_columns),
        [tuple(map(record.get, unmasked_columns)) for record in records.values()],
    )
    for field in "name", "email", "phone":
        pairs = {
            (
                (records[row["record_id"]][f"contact_{field}"] or "").strip().lower(),
                row[f"{field}_pseudonym"],
            )
            for row in masked_rows
        }
        assert (
            len(pairs) == len(dict(pairs)) == len({pseudonym for _, pseudonym in pairs})
        )
        assert all(
            re.fullmatch("[0-9a-f]{64}", pseudonym) if value else pseudonym is None
            for value, pseudonym in pairs
        )
    email_counts = Counter(filter(None, result["email_pseudonym"].to_pylist()))
    assert all(
        row["records_of_contact"] == email_counts[row["email_pseudonym"]]
        for row in masked_rows
    )


@parametrize_queries("anonymize_registry", "anonymize_registry_diverse")
def test_equivalence_classes_are_k_anonymous_with_tight_bounds_and_low_information_loss(
    result, folder, name, data
):
    records = {
        record["record_id"]: record
        for record in brute_force.read_table_rows(folder(data), "registry_trials")
    }
    assert_rows(
        result.select(["record_id", "overall_status"]),
        [(k, r["overall_status"]) for k, r in records.items()],
    )

    def get_sorted_values(column, keys):
        return sorted(
            (records[key][column] is not None, records[key][column]) for key in keys
        )

    classes = defaultdict(list)
    values_by_column = {
        name: get_sorted_values(name, records) for name in QUASI_IDENTIFIER_COLUMNS
    }
    for row in rows_of(result):
        classes[row[1:9]].append(row)
    for bounds, rows in classes.items():
        member_values = [
            get_sorted_values(name, [row[0] for row in rows])
            for name in values_by_column
        ]
        assert len(rows) >= 5 and bounds == tuple(
            values[end][1] for values in member_values for end in (0, -1)
        )
        value_pairs = zip(member_values, values_by_column.values())
        in_range_counts = [
            bisect_right(all_values, class_values[-1])
            - bisect_left(all_values, class_values[0])
            for class_values, all_values in value_pairs
        ]
        assert [row[-2:] for row in rows] == [
            (len(rows), pytest.approx(mean(in_range_counts) / len(records)))
        ] * len(rows)
    if is_diverse := name.endswith("diverse"):
        assert all(
            len({row[9] for row in rows} - {None}) >= 2 for rows in classes.values()
        )
    if data == "sf0.01":
        assert (
            mean(result["loss"].to_pylist())
            <= (0.8 if is_diverse else 0.7) * (5 / len(records)) ** 0.25
        )


@parametrize_queries("link_source_records")
def test_record_linkage_assigns_minimum_reference_per_study(result, folder, data):
    versions = brute_force.read_source_versions(folder(data))
    records = [
        (source, *sort_key[1:], (text_fields[0] or "").strip() or None)
        for source, sort_key, text_fields, _ in versions
    ]
    assert_rows(result.drop_columns("study_ref"), records)
    references_by_study = defaultdict(list)
    for *key, _, study_ref in rows_of(result):
        references_by_study[study_ref].append(":".join(map(str, key)))
    assert all(
        study_ref == min(references)
        for study_ref, references in references_by_study.items()
    )
    if data == "sf0.01":
        assert (
            min(
                precision_and_recall(
                    rows_of(result.select(["study_ref", "registry_id"]))
                )
            )
            >= 0.98
        )


@parametrize_queries("merge_linked_records")
def test_master_records_account_for_every_record_and_nearly_every_registry_id(
    result, folder, data
):
    source_ids = [
        (text_fields[0] or "").strip() or None
        for _, _, text_fields, _ in brute_force.read_source_versions(folder(data))
    ]
    assert sum(result["records"].to_pylist()) == len(source_ids)
    assert len(set(result["study_ref"].to_pylist())) == result.num_rows
    master_ids = result["registry_id"].drop_null().to_pylist()
    assert set(master_ids) <= set(source_ids)
    if data == "sf0.01":
        assert len(set(master_ids)) >= 0.98 * max(len(set(source_ids)), len(master_ids))


@parametrize_queries("approx_distinct_counts")
def test_distinct_counts_are_within_five_percent(result, sql):
    exact_counts = sql("""
        SELECT period, count(DISTINCT study_key), count(DISTINCT org_name), count(DISTINCT condition_id)
        FROM (SELECT *, unnest([coalesce(year(start_date)::VARCHAR, 'undated'), 'all']) AS period FROM studies)
        LEFT JOIN study_conditions USING (study_key) GROUP BY 1
    """)
    for actual, expected in zip(
        sorted(rows_of(result)), sorted(exact_counts), strict=True
    ):
        assert actual[:2] == expected[:2]
        for estimate, count in zip(actual[2:], expected[2:]):
            assert abs(estimate - count) <= count * 0.05


@parametrize_queries("approx_study_age_quantiles")
def test_quantile_rank_error_is_within_one_percent(result, sql):
    statement = """
        SELECT overall_status, list_sort(list({{report_date}} - start_date))
        FROM studies WHERE start_date IS NOT NULL GROUP BY 1
    """
    ages = dict(sql(statement))
    assert_rows(
        result.drop_columns("age_days"),
        [(s, p, len(ages[s])) for s in ages for p in (10, 25, 50, 75, 90)],
    )
    for status, percentile, count, age in rows_of(result):
        assert age in ages[status]
        assert bisect_left(ages[status], age) <= (percentile + 1) / 100 * count + 1
        assert bisect_right(ages[status], age) >= (percentile - 1) / 100 * count - 1


@parametrize_queries("approx_frequent_conditions")
def test_finds_all_frequent_conditions_with_bounded_count_error(result, sql):
    mentions = dict(sql("SELECT term, mentions FROM {{draft_term_dictionary}}"))
    total = sum(mentions.values())
    assert {term for term, count in mentions.items() if count >= 0.005 * total} <= set(
        result[0].to_pylist()
    )
    for term, estimate, reported_total in rows_of(result):
        assert reported_total == total and mentions[term] >= 0.004 * total
        assert abs(estimate - mentions[term]) <= 0.001 * total


def held_out(result, sql, label_expr, predicate="true"):
    """Validate a model's keys, splits and labels, and return the training labels and test (label, prediction) pairs."""
    split_expr = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN study_key[1] < '4' THEN 'test' ELSE 'train' END"
    assert_rows(
        result.select([0, 1, 2]),
        sql(
            f"SELECT study_key, {split_expr}, label FROM (SELECT *, {label_expr} AS label FROM studies) WHERE {predicate}"
        ),
    )
    rows = rows_of(result)
    return [row[2] for row in rows if row[1] == "train"], [
        row[2:] for row in rows if row[1] == "test"
    ]


@parametrize_queries("predict_completion")
def test_completion_model_meets_auc_and_calibration_thresholds(result, sql, data):
    label = "CASE overall_status WHEN 'COMPLETED' THEN 1 WHEN 'TERMINATED' THEN 0 WHEN 'WITHDRAWN' THEN 0 END"
    _, test_pairs = held_out(result, sql, label)
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )
    if data == "sf0.01":
        positive_scores, negative_scores = (
            [probability for label, probability in test_pairs if label == class_label]
            for class_label in (1, 0)
        )
        assert len(test_pairs) >= MIN_TEST_ROWS
        assert (
            mean(
                (pos > neg) + (pos == neg) / 2
                for pos in positive_scores
                for neg in negative_scores
            )
            >= 0.65
        )
        assert (
            abs(mean(probability - label for label, probability in test_pairs)) <= 0.06
        )


@parametrize_queries("impute_start_year")
def test_imputed_years_outperform_median_baseline(result, sql, data):
    train_labels, test_pairs = held_out(result, sql, "year(start_date)")
    assert all(
        min(train_labels) <= year <= max(train_labels)
        for year in result["estimated_year"].to_pylist()
    )
    if data == "sf0.01":
        assert len(test_pairs) >= MIN_TEST_ROWS
        baseline_mae = mean(abs(year - median(train_labels)) for year, _ in test_pairs)
        assert (
            mean(abs(year - estimate) for year, estimate in test_pairs)
            <= 0.9 * baseline_mae
        )


@parametrize_queries("impute_phase")
def test_imputed_phases_outperform_majority_class_baseline(result, sql, data):
    train_labels, test_pairs = held_out(
        result,
        sql,
        "nullif(nullif(phase, 'Unknown'), 'NOT_SPECIFIED')",
        "study_type = 'INTERVENTIONAL'",
    )
    assert set(result["suggested_phase"].to_pylist()) <= set(train_labels)
    if data == "sf0.01":
        ((majority_class, _),) = Counter(train_labels).most_common(1)
        assert len(test_pairs) >= MIN_TEST_ROWS
        baseline_accuracy = mean(phase == majority_class for phase, _ in test_pairs)
        assert (
            mean(phase == prediction for phase, prediction in test_pairs)
            >= baseline_accuracy + 0.1
        )


@parametrize_queries("resolve_organizations")
def test_sponsor_name_variants_resolve_to_one_standard_name(result, sql):
    assert_rows(
        result.select(["org_name", "studies", "registry_records"]),
        sql("""
            SELECT org_name, count(study_key), count(record_id)
            FROM (FROM studies UNION ALL BY NAME FROM registry_trials) WHERE org_name IS NOT NULL GROUP BY 1
        """),
    )
    standard_names = defaultdict(set)
    for row in result.to_pylist():
        normalized_name = (
            row["org_name"]
            .strip()
            .lower()
            .removeprefix("the ")
            .replace(",", "")
            .replace("univ.", "university")
        )
        standard_names[normalized_name].add(row["standard_name"])
    assert all(len(names) == 1 for names in standard_names.values())
    assert len(set(result["standard_name"].to_pylist())) == len(standard_names)


@parametrize_queries("attribute_sponsor_reports")
def test_reports_are_attributed_to_sponsor_of_referenced_study(result, sql, data):
    assert_rows(
        result.select(["report_id", "org_name"]),
        sql("SELECT report_id, org_name FROM sponsor_reports"),
    )
    if data == "sf0.01":
        expected_sponsors = sql("""
            SELECT report_id, min(s.org_name) FROM sponsor_reports r JOIN studies s USING (brief_title)
            GROUP BY report_id HAVING count(DISTINCT s.org_name) = 1
                AND damerau_levenshtein(lower(min(r.org_name)), lower(min(s.org_name))) = 1
        """)
        name_by_org, name_by_report = (
            dict(rows_of(result.select([key, "standard_name"])))
            for key in ("org_name", "report_id")
        )
        assert (
            mean(
                name_by_report[report_id] == name_by_org[sponsor]
                for report_id, sponsor in expected_sponsors
                if sponsor in name_by_org
            )
            >= 0.9
        )


@parametrize_queries("group_conditions_into_areas")
def test_areas_cover_all_conditions_and_cluster_related_terms(result, sql, data):
    counts = sql(
        "SELECT condition_name, number_of_studies FROM {{materialize_condition_summary}}"
    )
    assert_rows(result.select(["condition_name", "number_of_studies"]), counts)
    area_by_name = dict(rows_of(result.select(["condition_name", "area_id"])))
    area_sizes = Counter(area_by_name.values())
    assert sorted(area_sizes) == list(range(1, len(area_sizes) + 1))
    assert set(rows_of(result.select(["area_id", "area_conditions"]))) == set(
        area_sizes.items()
    )
    if data == "sf0.01":
        assert (
            10 <= len(area_sizes) <= len(area_by_name) / 5
            and max(area_sizes.values()) <= len(area_by_name) / 5
        )
        typo_pairs = sql(
            "SELECT term, replaced_by FROM condition_terms WHERE levenshtein(term, replaced_by) <= 2"
        )
        related_pairs = sql(
            "SELECT condition_a, condition_b FROM {{condition_pairs}} WHERE lift > 20"
        )
        assert (
            mean(
                area_by_name[a] == area_by_name[b]
                for a, b in typo_pairs
                if a in area_by_name and b in area_by_name
            )
            >= 0.95
        )
        assert mean(area_by_name[a] == area_by_name[b] for a, b in related_pairs) >= 0.4
