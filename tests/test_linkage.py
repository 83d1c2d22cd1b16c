"""Tests for record linkage: blocking against all pairs, model fit against known probabilities, and injected typos."""

from __future__ import annotations

from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, precision_and_recall, rows_of
from trialmill.curation import linking, master_records
from trialmill.ingest.consolidation import SOURCES
from trialmill.operators.columns import conform_to_schema
from trialmill.operators.linkage import (
    BlockingRule,
    FieldComparison,
    MatchModel,
    generate_candidate_pairs,
)
from trialmill.session import run_concurrently
from trialmill.sources.scratch import materialize
from trialmill.sources.store import publish
from trialmill.sources.tables import read_table


def test_candidates_include_all_pairs_sharing_selective_values(table):
    rng, block_size = Random(1), 4
    rows = [
        (node, rng.choice("aaab"), *[rng.choice([None, *range(n)]) for n in (2, 6, 20)])
        for node in range(200)
    ]
    records = table(rows, "node int, title string, x int, y int, z int")
    candidates = rows_of(
        generate_candidate_pairs(
            records,
            [BlockingRule(F.col("title"), ["title"])],
            records.columns[1:],
            block_size,
        )
    )

    def count_matching_rows(left, right):
        shared_indices = [i for i in range(1, 5) if left[i] == right[i] is not None]
        return sum(all(row[i] == left[i] for i in shared_indices) for row in rows)

    pairs = [
        (left, right) for left, right in combinations(rows, 2) if left[1] == right[1]
    ]
    required = {
        (left[0], right[0])
        for left, right in pairs
        if count_matching_rows(left, right) <= block_size
    }
    assert (
        required
        and required <= set(candidates)
        and len(set(candidates)) == len(candidates) < len(pairs) / 5
    )


def test_model_fit_recovers_true_probabilities():
    rng = np.random.default_rng(2)
    agree_probs = np.array([[0.9, 0.7, 0.8, 0.97, 0.6], [0.95, 0.1, 0.3, 0.05, 0.2]])
    non_match = rng.random(30_000) > 0.2
    levels = np.where(
        rng.random((30_000, 5)) < 0.1,
        -1,
        rng.random((30_000, 5)) > agree_probs[non_match.astype(int)],
    )
    initial_model = MatchModel.guess(
        [FieldComparison(name) for name in "abcde"], [BlockingRule(None, ["a"])]
    )
    model = initial_model.fit(*np.unique(levels, axis=0, return_counts=True))
    assert model.shares == pytest.approx([0.2, 0.8], abs=0.01)
    assert np.array(model.chances)[:, :, 0].T == pytest.approx(agree_probs, abs=0.02)
    assert model.weights(3) == pytest.approx(
        np.log2([0.97 / 0.05, 0.03 / 0.95]), abs=0.7
    )


def test_linkage_tolerates_sponsor_typos_and_ignores_registry_ids_and_row_order(
    spark, folder, target
):
    sources = [
        read_table(spark, folder("sf0.01"), name)
        for name in ("api_responses", "xml_files", "registry_trials")
    ]
    key_hash = F.abs(F.hash(*linking.RECORD_KEY).cast("bigint"))
    typo = F.overlay(
        "org_name",
        F.lit(""),
        (key_hash % F.greatest(F.length("org_name"), F.lit(1)) + 1).cast("int"),
        1,
    )
    noisy_org_name = F.when(F.floor(key_hash / 1000) % 4 == 0, typo).otherwise(
        F.col("org_name")
    )
    records = materialize(
        linking.source_records(*sources).withColumn("org_name", noisy_org_name),
        "records",
    )
    no_ids = records.withColumn("registry_id", F.lit(None).cast("string")).repartition(
        5
    )
    linked, linked_no_ids = run_concurrently(
        spark,
        lambda: linking.link_records(records, target),
        lambda: linking.link_records(no_ids, f"{target}-blind"),
    )
    members = linked.table(linking.MEMBERSHIP)
    accuracy = precision_and_recall(rows_of(members.select("study_ref", "registry_id")))
    assert min(accuracy) >= 0.98
    assert rows_of(linked.table(linking.ACCURACY).select("precision", "recall")) == [
        pytest.approx(accuracy)
    ]
    assert_rows(
        linked_no_ids.table(linking.MEMBERSHIP).drop("registry_id"),
        rows_of(members.drop("registry_id")),
    )
    assert_rows(
        linked_no_ids.table(linking.ACCURACY).select("precision", "recall"),
        [(None, None)],
    )


def test_many_versions_form_one_cluster_and_sparse_records_remain_singletons(
    table, target
):
    # The records are synthetic test data.
    versions = [
        ("api", i, "One Title", "Its Long Form", "Org A", "PHASE1", i)
        for i in range(100, 400)
    ]
    sparse = [("xml", i, " ", None, "Org A", None, None) for i in range(3)]
    schema = "source string, source_id bigint, brief_title string, full_title string, org_name string, phase string"
    records = conform_to_schema(
        table([*versions, *sparse], f"{schema}, enrollment int"),
        linking.SOURCE_RECORD_SCHEMA,
        item_no=F.lit(1),
    )
    cluster_sizes = (
        linking.link_records(records, target)
        .table(linking.MEMBERSHIP)
        .groupBy("study_ref")
        .count()
    )
    assert_rows(
        cluster_sizes, [("api:100:1", 300), *[(f"xml:{i}:1", 1) for i in range(3)]]
    )


def test_master_records_match_reference_voting_implementation(table, target):
    # The records are synthetic test data.
    rng = Random(3)
    fields = ["brief_title", "enrollment", "start_date"]
    start_dates = [None, date(1916, 1, 2), date(2020, 3, 1)]
    choices = (
        [None, " ", "A", " A\xa0", "B", "\U0001d6fc"],
        [None, -1, 9, 10],
        start_dates,
    )
    studies = [rng.choice(["hot", *[str(rng.randrange(60))] * 2]) for _ in range(400)]
    rows = [
        (study, rng.choice(SOURCES), *map(rng.choice, choices)) for study in studies
    ]
    rows.append(("silent", "xml", "", None, None))
    records = table(
        rows,
        "study_ref string, source string, brief_title string, enrollment int, start_date date",
    )
    records = records.unionByName(
        conform_to_schema(records.limit(0), linking.SOURCE_RECORD_SCHEMA),
        allowMissingColumns=True,
    )

    def rank_values(raw_votes: list[tuple]) -> list:
        votes = [
            (source, value.strip() or None if isinstance(value, str) else value)
            for source, value in raw_votes
        ]

        def sort_key(value):
            source_ranks = [
                SOURCES.index(source)
                for source, voted_value in votes
                if voted_value == value
            ]
            return (
                -len(set(source_ranks)),
                sorted(set(source_ranks)),
                -len(source_ranks),
                str(value),
            )

        return sorted({value for _, value in votes} - {None}, key=sort_key)

    expected, conflicts = [], []
    for study in {row[0] for row in rows}:
        group = [row[1:] for row in rows if row[0] == study]
        ranked = {
            name: rank_values([(row[0], row[i]) for row in group])
            for i, name in enumerate(fields, 1)
        }
        conflicting = [name for name in fields if len(ranked[name]) > 1]
        top_values = [next(iter(values), None) for values in ranked.values()]
        expected.append(
            (
                study,
                len(group),
                len({row[0] for row in group}),
                *top_values,
                ",".join(conflicting) or None,
            )
        )
        conflicts += [(study, name, len(ranked[name])) for name in conflicting]
    merged = master_records.merge_linked(
        publish(target, {linking.LINKED_RECORDS: records})
    )
    masters = merged.table(master_records.MASTER_RECORDS)
    assert_rows(
        masters.select(
            "study_ref", "records", "sources", *fields, "conflicting_fields"
        ),
        expected,
    )
    assert_rows(
        merged.table(master_records.CONFLICTS).select(
            "study_ref", "field", "candidates"
        ),
        conflicts,
    )
