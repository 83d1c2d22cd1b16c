"""Tests for Mondrian partitioning and the k-anonymity and l-diversity of published data. All records are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows_of
from trialmill.delivery import anonymity
from trialmill.operators import diversity
from trialmill.operators.constraints import ConstraintError
from trialmill.operators.diversity import diverse_groups
from trialmill.operators.mondrian import assign_mondrian_groups
from trialmill.operators.skew import HOT_KEY_ROWS_CONF, salted_join
from trialmill.sources.scratch import materialize
from trialmill.sources.store import open_store

RECORDS_SCHEMA = "record_id bigint, org_name string, enrollment int, overall_status string, contact_name string"
QUASI_IDENTIFIERS = ["org_name", "enrollment"]


def reference_groups(rows: list[tuple], min_size: int) -> list[tuple]:
    columns = [
        [(value is not None, value) for value in column]
        for column in list(zip(*rows))[1:]
    ]
    midranks = [
        [
            sum((other < value) + (other <= value) for other in column)
            for value in column
        ]
        for column in columns
    ]

    def split_group(members: list[int], offset: int) -> list[tuple]:
        if len(members) < 2 * min_size:
            return [(member, offset) for member in members]
        widest_dimension = max(
            midranks,
            key=lambda ranks: max(ranks[m] for m in members)
            - min(ranks[m] for m in members),
        )
        members, split_index = (
            sorted(members, key=lambda member: (widest_dimension[member], member)),
            len(members) // (2 * min_size) * min_size,
        )
        return split_group(members[:split_index], offset) + split_group(
            members[split_index:], offset + split_index
        )

    return split_group(list(range(len(rows))), 0)


def reference_equivalence_classes(members: list[tuple], min_values: int) -> list[tuple]:
    """Return (part, equivalence class) pairs for rows of (part, below, through, sensitive value)."""

    def is_diverse(parts: list[int]) -> bool:
        return (
            len({value for part, *_, value in members if part in parts} - {None})
            >= min_values
        )

    def information_loss(parts: list[int]) -> int:
        _, lower_ranks, upper_ranks, _ = zip(
            *[member for member in members if member[0] in parts]
        )
        return len(lower_ranks) * (
            sum(map(max, zip(*upper_ranks))) - sum(map(min, zip(*lower_ranks)))
        )

    def build_classes(parts: list[int]) -> dict[tuple, list[int]]:
        halves = (
            [parts[: len(parts) // 2], parts[len(parts) // 2 :]]
            if len(parts) > 1
            else []
        )
        classes = {
            seed: merged_parts
            for half in filter(is_diverse, halves)
            for seed, merged_parts in build_classes(half).items()
        }
        for non_diverse_half in [
            half for half in halves if classes and not is_diverse(half)
        ]:
            classes[
                min(
                    classes,
                    key=lambda seed: (
                        information_loss([*seed, *non_diverse_half])
                        - information_loss(seed),
                        seed,
                    ),
                )
            ] += non_diverse_half
        return classes or {tuple(parts): list(parts)}

    classes = build_classes(sorted({member[0] for member in members}))
    return [(part, seed[0]) for seed, parts in classes.items() for part in parts]


@pytest.mark.parametrize("task_rows", [60, 1000])
def test_mondrian_groups_match_reference_regardless_of_task_size(
    table, configure, task_rows
):
    configure({HOT_KEY_ROWS_CONF: "20"})
    rng = Random(1)
    names = [None, "", "a", "B", "\U0001d6fc", "～", *["hot"] * 4]
    rows = [
        (record_id, rng.choice(names), rng.choice([None, rng.randrange(-50, 50)]))
        for record_id in range(203)
    ]
    records_df = table(
        rows, "record_id bigint, org_name string, enrollment int"
    ).repartition(3)
    groups_df = assign_mondrian_groups(
        records_df, "record_id", QUASI_IDENTIFIERS, 3, task_rows
    )
    assert_rows(groups_df.select("record_id", "part"), reference_groups(rows, 3))


def test_plan_has_single_sort_regardless_of_split_count(table):
    rng = Random(3)
    rows = [
        (record_id, rng.choice("abcdef"), rng.randrange(100))
        for record_id in range(515)
    ]
    records_df = table(rows, "record_id bigint, org_name string, enrollment int")
    groups_df = assign_mondrian_groups(records_df, "record_id", QUASI_IDENTIFIERS, 2)
    assert (
        groups_df._jdf.queryExecution().executedPlan().toString().count("- Sort [") == 1
    )
    assert_rows(groups_df.select("record_id", "part"), reference_groups(rows, 2))


def test_publishes_only_bounds_and_status_and_merges_identical_groups(table, target):
    rows = [(record_id, "A", 7, "COMPLETED", "Ada") for record_id in range(6)]
    rows += [(6, None, 7, None, "Bo"), (7, "B", 9, "UNKNOWN", "Cy")]
    published, records_df = anonymity.anonymize(
        table(rows, RECORDS_SCHEMA), 2, target, identifying=QUASI_IDENTIFIERS
    )
    assert published.names == [anonymity.ANONYMIZED_TABLE]
    assert rows_of(published.table(anonymity.ANONYMIZED_TABLE)) == [
        *[(None, "A", 7, 7, None), (None, "A", 7, 7, "COMPLETED")],
        *[("A", "A", 7, 7, "COMPLETED")] * 4,
        *[("A", "B", 7, 9, "COMPLETED"), ("A", "B", 7, 9, "UNKNOWN")],
    ]
    assert_rows(
        records_df.select("class_size", "loss").distinct(),
        [(2, 14 / 16), (4, 13 / 16), (2, 15 / 16)],
    )
    assert published.notes["anonymity"] == {
        "records": 8,
        "mean_loss": 55 / 64,
        "smallest_class": 2,
    }


def test_output_is_empty_with_fewer_than_k_records(table, target):
    input_df = table([(1, "A", 1, None, None), (2, "B", 2, None, None)], RECORDS_SCHEMA)
    published, records_df = anonymity.anonymize(
        input_df, 3, target, identifying=QUASI_IDENTIFIERS
    )
    assert (
        records_df.isEmpty() and published.table(anonymity.ANONYMIZED_TABLE).isEmpty()
    )


def test_k_anonymity_violation_blocks_publishing(spark, table, target, monkeypatch):
    records_df = table(
        [(1, "A", 1, None, None), (2, "B", 2, None, None)], RECORDS_SCHEMA
    )
    exact_bounds = {
        f"{name}_{bound}": F.col(name)
        for name in QUASI_IDENTIFIERS
        for bound in ("low", "high")
    }
    monkeypatch.setattr(
        anonymity, "generalize", lambda *_: records_df.withColumns(exact_bounds)
    )
    with pytest.raises(ConstraintError, match="class_size: 2"):
        anonymity.anonymize(records_df, 2, target, identifying=QUASI_IDENTIFIERS)
    assert open_store(spark, target).version == 0


@pytest.mark.parametrize("min_values", [2, 3])
def test_l_diverse_classes_match_reference(table, configure, min_values):
    configure({HOT_KEY_ROWS_CONF: "20"})
    rng = Random(2)
    statuses = ["A", "A", "A", "B", "C", None]
    rows = [
        (key, rng.choice("abc"), key, rng.choice(statuses) if key > 90 else "A")
        for key in range(203)
    ]
    records_df = table(
        rows, "record_id bigint, org_name string, enrollment int, status string"
    )
    members_df = materialize(
        records_df.join(
            assign_mondrian_groups(records_df, "record_id", QUASI_IDENTIFIERS, 3),
            "record_id",
        ),
        "members",
    )
    expected = reference_equivalence_classes(
        rows_of(members_df.select("part", "below", "through", "status")), min_values
    )
    assert 5 < len({class_id for _, class_id in expected}) < 67
    assert_rows(
        diverse_groups(members_df, "status", min_values, 3, len(QUASI_IDENTIFIERS)),
        expected,
    )


def test_groups_are_expanded_into_tree_levels_in_parallel(spark, table, monkeypatch):
    partition_counts = []

    def salted_join_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return salted_join(df, *args)

    monkeypatch.setattr(diversity, "salted_join", salted_join_spy)
    parallelism = spark.sparkContext.defaultParallelism
    rows = [(i // 2 * 2, [i], [i + 1], "AB"[i % 2]) for i in range(20 * parallelism)]
    members_df = table(
        rows, "part bigint, below array<bigint>, through array<bigint>, status string"
    )
    assert_rows(
        diverse_groups(members_df, "status", 2, 2, 1),
        [(part, part) for part, *_ in rows[::2]],
    )
    assert partition_counts == [parallelism, parallelism]


def test_l_diverse_output_is_empty_with_single_status(table, target):
    single_status_df = table(
        [(i, "A", i, "COMPLETED" if i % 2 else None, None) for i in range(6)],
        RECORDS_SCHEMA,
    )
    published, _ = anonymity.anonymize(
        single_status_df,
        2,
        target,
        identifying=QUASI_IDENTIFIERS,
        diversity=anonymity.DiversityConstraint(2),
    )
    assert published.table(anonymity.ANONYMIZED_TABLE).isEmpty()


def test_l_diversity_violation_blocks_publishing(spark, table, target, monkeypatch):
    records_df = table(
        [(i, "A", i, status, None) for i, status in enumerate("AAAB")], RECORDS_SCHEMA
    )
    unmerged_df = table([(0, 0), (2, 2)], "part bigint, merged_part bigint")
    monkeypatch.setattr(anonymity, "diverse_groups", lambda *_: unmerged_df)
    with pytest.raises(ConstraintError, match="diversity: 1"):
        anonymity.anonymize(
            records_df,
            2,
            target,
            identifying=QUASI_IDENTIFIERS,
            diversity=anonymity.DiversityConstraint(2),
        )
    assert open_store(spark, target).version == 0
