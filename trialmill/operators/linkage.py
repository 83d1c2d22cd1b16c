"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969).

Records in the same block are compared field by field to produce an agreement pattern for each pair, and Spark
counts the patterns. The number of distinct patterns is bounded by the fields rather than the data size, so
expectation maximization (EM) can run on the counts to estimate each field's agreement rates for matches and
non-matches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.session import small_table
from trialmill.sources.scratch import materialize, materialize_with_counts

_MISSING_LEVEL = "-"
_EM_ITERATIONS = 200

# Weight of the prior as a pseudo-count of pairs, which keeps estimates stable on very small datasets.
_PRIOR_PAIRS = 10


class FieldComparison(NamedTuple):
    """A column and its agreement tests, ordered from strictest to loosest. Nulls contribute no evidence."""

    column: str
    tests: Sequence[Callable[[Column, Column], Column]] = (operator.eq,)

    def level(self, left: Column, right: Column) -> Column:
        """Return the agreement level of two records as one character.

        This is the index of the first passing test, ``len(tests)`` if none pass, or ``_MISSING_LEVEL`` for nulls.
        """
        values = left[self.column], right[self.column]
        level = F.when(values[0].isNull() | values[1].isNull(), _MISSING_LEVEL)
        for i, test in enumerate(self.tests):
            level = level.when(test(*values), str(i))
        return level.otherwise(str(len(self.tests)))


class BlockingRule(NamedTuple):
    """A blocking ``key`` derived from ``columns``. Records with the same non-null key are candidate pairs."""

    key: Column
    columns: Sequence[str]


@dataclass(frozen=True)
class MatchModel:
    """A latent class model of record pairs with conditionally independent fields. Class 0 represents matches.

    Non-matching candidates still agree on their blocking columns, so each blocking rule has its own non-match
    class (Winkler, 1993). ``chances[field][class, level]`` is the probability of an agreement level.
    """

    shares: np.ndarray
    chances: list[np.ndarray]

    @classmethod
    def guess(
        cls, fields: Sequence[FieldComparison], blocking_rules: Sequence[BlockingRule]
    ) -> MatchModel:
        """Build the prior: matches tend to agree on all fields, and non-matches only on their blocking columns."""
        level_probs = []
        for column, tests in fields:
            agreement_probs = np.array(
                [
                    0.95,
                    *[
                        0.95 if column in rule.columns else 0.2
                        for rule in blocking_rules
                    ],
                ]
            )
            level_probs.append(
                np.column_stack(
                    [*[agreement_probs / len(tests)] * len(tests), 1 - agreement_probs]
                )
            )
        return cls(
            np.full(len(blocking_rules) + 1, 1 / (len(blocking_rules) + 1)), level_probs
        )

    def fit(self, levels: np.ndarray, counts: np.ndarray) -> MatchModel:
        """Return a model fitted by EM to the patterns in ``levels`` (-1 means missing) and their pair ``counts``."""
        level_masks = [
            level[:, None] == np.arange(prior.shape[1])
            for level, prior in zip(levels.T, self.chances)
        ]
        model = self
        for _ in range(_EM_ITERATIONS):
            expected_counts = model.posteriors(levels).T * counts
            level_probs = [
                _normalize_weights(expected_counts @ mask + _PRIOR_PAIRS * prior)
                for mask, prior in zip(level_masks, self.chances)
            ]
            model = MatchModel(
                _normalize_weights(
                    expected_counts.sum(axis=1) + _PRIOR_PAIRS * self.shares
                ),
                level_probs,
            )
        return model

    def posteriors(self, levels: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of ``levels``."""
        likelihoods = [
            np.where(level[:, None] < 0, 1.0, probs.T[level])
            for level, probs in zip(levels.T, self.chances)
        ]
        return _normalize_weights(self.shares * np.prod(likelihoods, axis=0))

    def weights(self, field_index: int) -> np.ndarray:
        """Return the match weight (log2 likelihood ratio) for each agreement level of a field."""
        return np.log2(
            self.chances[field_index][0]
            / (_normalize_weights(self.shares[1:]) @ self.chances[field_index][1:])
        )


class LinkageResult(NamedTuple):
    """Scored candidate ``pairs`` (``a``, ``b``, ``probability``) and the match ``weights`` per field and level."""

    pairs: DataFrame
    weights: DataFrame


def score_pairs(
    records: DataFrame,
    fields: Sequence[FieldComparison],
    blocking_rules: Sequence[BlockingRule],
    block_size: int = 32,
) -> LinkageResult:
    """Fit a model on materialized ``records``, each with a unique ``node``, and score all candidate pairs."""
    spark = records.sparkSession
    columns = [field.column for field in fields]
    pairs = generate_candidate_pairs(records, blocking_rules, columns, block_size)
    record_structs = records.select("node", F.struct(*columns))
    comparisons = pairs.join(record_structs.toDF("a", "one"), "a").join(
        record_structs.toDF("b", "other"), "b"
    )
    pattern_expr = F.concat(
        *[field.level(F.col("one"), F.col("other")) for field in fields]
    )
    comparisons = materialize(
        comparisons.select("a", "b", pattern_expr.alias("pattern")), "compared"
    )

    counts = dict(sorted(comparisons.groupBy("pattern").count().collect()))
    levels = np.array(
        [
            [-1 if level == _MISSING_LEVEL else int(level) for level in pattern]
            for pattern in counts
        ],
        int,
    )
    levels = levels.reshape(len(counts), len(fields))
    model = MatchModel.guess(fields, blocking_rules).fit(
        levels, np.array(list(counts.values()))
    )
    match_probs = small_table(
        spark,
        zip(counts, model.posteriors(levels)[:, 0]),
        "pattern string, probability double",
    )
    weights = [
        (column, *level)
        for i, column in enumerate(columns)
        for level in enumerate(model.weights(i))
    ]
    scored = comparisons.join(F.broadcast(match_probs), "pattern").select(
        "a", "b", "probability"
    )
    return LinkageResult(
        scored, small_table(spark, weights, "field string, level int, weight double")
    )


def generate_candidate_pairs(
    records: DataFrame,
    blocking_rules: Sequence[BlockingRule],
    columns: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Return the distinct candidate pairs of nodes, with ``a`` < ``b``.

    Blocks with more than ``block_size`` records are split recursively on each of the remaining ``columns`` (dynamic
    blocking; McNeill, Kardes and Borthwick, 2012). Two records in a block are therefore paired whenever at most
    ``block_size`` records share all of their common values. Members of an oversized block are also paired with its
    lowest node, which connects any number of duplicates of one record. The pair count grows linearly with the
    record count rather than quadratically.
    """

    def build_membership(rule_index: int, rule: BlockingRule) -> Column:
        split_keys = [
            F.when(F.isnotnull(name), F.xxhash64(name))
            for name in columns
            if name not in rule.columns
        ]
        block_key = F.when(
            rule.key.isNotNull(), F.xxhash64(F.lit(rule_index), rule.key)
        )
        return F.struct(
            block_key.alias("block"),
            F.array(*split_keys).cast("array<bigint>").alias("others"),
        )

    memberships = F.inline(
        F.array(
            *[
                build_membership(*indexed_rule)
                for indexed_rule in enumerate(blocking_rules)
            ]
        )
    )
    members = records.select("node", memberships, F.lit(0).alias("parent_size")).dropna(
        subset="block"
    )
    candidate_dfs = []
    while True:
        sizes = members.groupBy("block").agg(
            F.count("*").alias("size"), F.min("node").alias("first")
        )
        oversized, counts = materialize_with_counts(
            sizes.filter(F.col("size") > block_size), "crowded", blocks=F.count("*")
        )
        small_blocks = (
            members.join(oversized, "block", "left_anti")
            .groupBy("block")
            .agg(F.collect_list("node").alias("nodes"))
        )
        candidate_dfs.append(
            small_blocks.withColumn("a", F.explode("nodes")).select(
                "a", F.explode("nodes").alias("b")
            )
        )
        if not counts["blocks"]:
            return (
                reduce(DataFrame.union, candidate_dfs)
                .filter(F.col("a") < F.col("b"))
                .distinct()
            )
        oversized_members = materialize(members.join(oversized, "block"), "crowds")
        candidate_dfs.append(oversized_members.select("first", "node"))
        # Skip blocks as large as their parent: they hold the same records, so the parent's splits cover them.
        splits = oversized_members.filter(F.col("size") != F.col("parent_size")).select(
            "*", F.posexplode("others")
        )
        remaining_keys = F.slice("others", F.col("pos") + 2, F.lit(len(columns)))
        sub_blocks = splits.dropna(subset="col").select(
            "node", F.xxhash64("block", "pos", "col"), remaining_keys, "size"
        )
        members = sub_blocks.toDF(*members.columns)


def compute_pairwise_metrics(
    records: DataFrame, prediction_column: str, label_column: str
) -> DataFrame:
    """Return one row with the pairwise precision and recall of ``prediction_column`` against ``label_column``.

    Records with a null label are ignored. Pair counts are derived from group sizes, and a metric is null if its
    denominator is zero.
    """
    labelled = records.dropna(subset=label_column)

    def count_pairs(*columns: str) -> Column:
        size = F.col("count").cast("decimal(19,0)")
        total = F.coalesce(F.sum(size * (size - 1)) / 2, F.lit(0)).cast("decimal(30,0)")
        return labelled.groupBy(*columns).count().agg(total).scalar()

    counts = (
        count_pairs(prediction_column),
        count_pairs(label_column),
        count_pairs(prediction_column, label_column),
    )
    counts_df = (
        records.sparkSession.range(0, 1, 1, 1)
        .select(*counts)
        .toDF("linked_pairs", "true_pairs", "right_pairs")
    )
    denominators = {"precision": "linked_pairs", "recall": "true_pairs"}
    return counts_df.withColumns(
        {
            name: F.try_divide("right_pairs", column).cast("double")
            for name, column in denominators.items()
        }
    )


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
