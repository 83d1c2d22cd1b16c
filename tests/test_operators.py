"""Tests for generic operators against brute force, with thresholds low enough to cover every partitioning path."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, rows_of
from trialmill.model import INT, TEXT, build_schema
from trialmill.operators import columns, constraints
from trialmill.operators.cooccurrence import find_frequent_pairs
from trialmill.operators.dedup import keep_first, keep_last
from trialmill.operators.edit_distance import find_fuzzy_matches
from trialmill.operators.graph import connected_components, follow_chains, grow_clusters
from trialmill.operators.ordering import number_rows, sequence_within_groups
from trialmill.operators.set_similarity import find_similar_sets
from trialmill.operators.skew import HOT_KEY_ROWS_CONF, salted_join
from trialmill.sources.files import Folder
from trialmill.sources.scratch import IterationCheckpoint, new_scratch_path


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and auto-broadcast so small inputs span tasks, and lower the hot-key threshold."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            HOT_KEY_ROWS_CONF: "20",
        }
    )


def test_normalize_headers_rejects_name_collisions(table):
    df = table([], "`Phase` string, `Phases` string, `Start.Date` string")
    assert columns.normalize_headers(df).columns == ["phase", "phases", "start_date"]
    with pytest.raises(ValueError, match="phase"):
        columns.normalize_headers(df, {"phases": "phase"})


def test_conform_to_schema_reorders_casts_fills_and_drops_columns(table):
    df = table([("7", "dropped")], "b string, other string")
    assert rows_of(
        columns.conform_to_schema(
            df, build_schema(a=TEXT, b=INT, c=INT), c=F.lit(3), b=F.lit(0)
        )
    ) == [(None, 7, 3)]


def test_deduplication_preserves_nulls(table):
    df = table(
        [("k", None, "oldest"), ("k", 1, "middle"), ("k", 2, None), (None, 1, "x")],
        "key string, at int, v string",
    )
    assert_rows(
        keep_first(df, ["key"], ["at"], rows=F.count("*")),
        [("k", None, "oldest", 3), (None, 1, "x", 1)],
    )
    assert_rows(keep_last(df, ["key"], ["at"]), [("k", 2, None), (None, 1, "x")])


def test_lists_violated_rules_per_row(table):
    df = table([(1, "ab  "), (2, None), (3, "abc"), (4, "ab")], "id int, code string")
    rules = [
        constraints.not_null("code"),
        constraints.one_of("code", ["ab"]),
        constraints.max_length("code", 2),
    ]
    violations_df = df.select(constraints.broken_rules(rules))
    assert rows_of(violations_df) == [
        ("code:domain",),
        ("code:not_null",),
        ("code:domain,code:length",),
        (None,),
    ]


def test_key_constraints_report_all_violations(table):
    child_df = table([[1], [1], [2], [None], [None], [9]], "id int")
    parent_df = table([[1], [2]], "parent_id int")
    violations = {
        "primary": constraints.find_primary_key_violations(child_df, ["id"]),
        "unique": constraints.find_unique_violations(child_df, ["id"]),
        "foreign": constraints.find_foreign_key_violations(
            child_df, "id", parent_df, "parent_id"
        ),
        "sound": constraints.find_primary_key_violations(parent_df, ["parent_id"]),
    }
    with pytest.raises(constraints.ConstraintError) as exc_info:
        constraints.enforce_constraints(violations)
    assert exc_info.value.violations == {"primary": 2, "unique": 1, "foreign": 1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(table, many_tasks, how):
    df = table([([0, 0, 1, None, i][i % 5], i) for i in range(300)], "key int, id int")
    lookup_df = table(
        [(0, "hot"), (0, "again"), (4, "cold"), (None, "null"), (5, "unused")],
        "key int, label string",
    )
    assert_rows(
        salted_join(df, lookup_df, ["key"], ["id"], how),
        rows_of(df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, many_tasks):
    df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") < 3000, -1).otherwise(F.col("id"))
    )
    joined_df = salted_join(df, df.groupBy("key").count(), ["key"], ["id"])
    assert (
        max(Counter(rows_of(joined_df.select(F.spark_partition_id()))).values()) < 1000
    )


def test_row_numbers_are_contiguous_across_partitions(table, many_tasks):
    values = Random(1).sample(range(10**6), 3000)
    numbered_df = number_rows(
        table([[value] for value in values], "value int"), ["value"], "number", start=5
    )
    assert_rows(numbered_df, enumerate(sorted(values), start=5))


def test_sequencing_matches_window_functions_when_group_spans_partitions(
    table, many_tasks
):
    rng = Random(2)
    rows = [
        (rng.choice(["hot", "hot", None, str(i % 40)]), i, rng.choice(["a", None]))
        for i in range(900)
    ]
    df = table(rng.sample(rows, len(rows)), "key string, at int, value string")
    window = Window.partitionBy("key").orderBy("at")
    payload = F.concat_ws("/", "at", "value")
    expected_df = df.select(
        "at",
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy("key")),
        *[window_fn(payload).over(window) for window_fn in (F.first, F.lag, F.lead)],
    )
    actual_df = sequence_within_groups(
        df, ["key"], ["at"], carry=["at", "value"]
    ).select(
        "at",
        "position",
        "group_size",
        *[
            F.when(
                F.isnotnull(struct_col),
                F.concat_ws("/", f"{struct_col}.at", f"{struct_col}.value"),
            )
            for struct_col in ("first", "previous", "next")
        ],
    )
    assert_rows(actual_df, rows_of(expected_df))


def test_follow_chains_handles_long_paths_cycles_and_dangling_references(table):
    chain = {node: node - 1 if node else None for node in range(300)}
    cycle_with_tail = {node: node + 1 for node in range(1000, 1100)} | {
        1100: 1037,
        2000: 2000,
    }
    dangling_chain = {node: node + 1 for node in range(3000, 3070)}
    actual_df = follow_chains(
        table(
            (chain | cycle_with_tail | dangling_chain).items(), "node int, target int"
        )
    )
    expected = [(node, "ends", 0, node) for node in chain] + [
        (node, "loop", None, None) for node in cycle_with_tail
    ]
    assert_rows(
        actual_df,
        expected + [(node, "dead_end", None, None) for node in dangling_chain],
    )


def group_by_label(labels_df):
    members = defaultdict(set)
    for node, component, *_ in rows_of(labels_df):
        members[component].add(node)
    return {frozenset(group) for group in members.values()}


def test_connected_components_on_path_star_and_random_graphs(table):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(120)] + [
        (500, leaf) for leaf in range(501, 600)
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(110)]
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *[component_by_node.get(endpoint, ()) for endpoint in edge]
        )
        component_by_node |= dict.fromkeys(merged, merged)
    labels_df = connected_components(
        table([*edges, (7000, 7000), *edges[:5]], "a int, b int")
    )
    assert group_by_label(labels_df) == set(
        component_by_node.values()
    ) and labels_df.count() == len(component_by_node)


def test_checkpoint_retains_only_last_successful_iteration(spark):
    checkpoint = IterationCheckpoint(spark.range(8), "halved")
    while checkpoint.size > 2:
        checkpoint.replace(checkpoint.rows.filter(F.col("id") < checkpoint.size // 2))
    scratch_dir = Folder(spark, new_scratch_path(spark, "unused").rpartition("/")[0])
    assert sum(name.startswith("halved-") for name in scratch_dir.names("")) == 1
    with pytest.raises(SparkRuntimeException):
        checkpoint.replace(
            checkpoint.rows.select(
                F.raise_error("a failed pass").cast("bigint").alias("id")
            )
        )
    assert_rows(checkpoint.rows, [(0,), (1,)])


def test_clusters_merge_along_highest_weight_edges_until_min_mass(table):
    nodes_df = table([(node, 1) for node in "abcdwxyz!"], "node string, mass int")
    edge_weights = {"ab": 9, "cd": 9, "bc": 5, "wx": 9, "yz": 9, "xy": 5, "dw": 1}
    edges_df = table(
        [(*edge, weight) for edge, weight in edge_weights.items()],
        "a string, b string, weight int",
    )
    assert group_by_label(grow_clusters(nodes_df, edges_df, min_mass=3)) == set(
        map(frozenset, ["abcd", "wxyz", "!"])
    )


@pytest.mark.parametrize("tile_size", [3, 128])
def test_frequent_pairs_match_brute_force_with_large_baskets(
    table, many_tasks, tile_size
):
    rng = Random(4)
    baskets = [
        sorted(rng.sample(range(70), size))
        for size in [60, 30, 30, 12, *[rng.randint(1, 5) for _ in range(50)]]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = find_frequent_pairs(
        table(rows + rows[:9], "basket int, item int"), tile_size
    )
    assert_rows(
        actual_df,
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def edit_distance(text, term):
    costs = list(range(len(term) + 1))
    for i, text_char in enumerate(text, start=1):
        prev_costs, costs = costs, [i]
        for j, term_char in enumerate(term):
            costs.append(
                min(
                    prev_costs[j] + (text_char != term_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_distance, block_size", [(2, 1), (2, 256), (1, 3), (3, 8)])
def test_fuzzy_matching_agrees_with_brute_force(table, max_distance, block_size):
    rng = Random(5)

    def generate_term():
        return "".join(rng.choices("ab\U0001d6fc", k=rng.randrange(9))) + rng.choice(
            ["", " disease"]
        )

    texts, terms = ({generate_term() for _ in range(130)} for _ in range(2))
    distances = [
        (text, term, edit_distance(text, term)) for text in texts for term in terms
    ]
    actual_df = find_fuzzy_matches(
        table(zip(texts), "text string"),
        table(zip(terms), "term string"),
        max_distance,
        block_size,
    )
    assert_rows(actual_df, [match for match in distances if match[2] <= max_distance])


@pytest.mark.parametrize(
    "threshold, block_size", [(0.8, 1), (0.8, 512), (0.5, 4), (1.0, 4)]
)
def test_similar_sets_match_brute_force_jaccard(table, threshold, block_size):
    rng = Random(6)
    vocabulary = [f"w{i}" for i in range(150)]
    base_sets = [
        rng.sample(vocabulary[: size + 8], size)
        for size in [0, 1, 2, 4, 4, 5, 8, 9, 10, 10, 20, 20, 20, 120]
    ]
    sets = [
        (
            i,
            rng.choice("aab"),
            set(rng.choice(base_sets))
            ^ set(rng.sample(vocabulary[:12], rng.randrange(4))),
        )
        for i in range(260)
    ]
    scored_pairs = [
        (id_a, id_b, len(words_a & words_b) / len(words_a | words_b))
        for (id_a, scope, words_a), (id_b, other_scope, words_b) in combinations(
            sets, 2
        )
        if words_a and scope == other_scope
    ]
    df = table(
        [(i, scope, list(words)) for i, scope, words in sets],
        "id int, scope string, words array<string>",
    )
    assert_rows(
        find_similar_sets(df, threshold, block_size),
        [pair for pair in scored_pairs if pair[2] >= threshold],
    )
