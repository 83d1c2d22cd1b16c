"""Test the solver against a dense reference solver, and the classifier on synthetic prose and junk text."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_prose, words
from tests.support import assert_rows, rows_of
from trialmill.llm.classifier import Classifier, NGramFeatures
from trialmill.llm.dual_descent import SolverConfig

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_junk_text(rng: Random) -> str:
    if rng.random() < 0.3:
        return " ".join(words(rng, 1) * 40)
    return rng.choice([" | ", "### ", "!! "]).join(words(rng, 40))


def generate_labelled_docs(rng: Random, count: int) -> list[tuple[int, str, int]]:
    return [
        (
            (doc_id, generate_prose(rng, 4), 1)
            if doc_id % 3
            else (doc_id, generate_junk_text(rng), 0)
        )
        for doc_id in range(10, 10 + count)
    ]


def fit(docs, examples: list[tuple], **options) -> Classifier:
    return Classifier.fit(
        docs([row[:2] for row in examples]),
        docs([row[::2] for row in examples], LABELS_SCHEMA),
        **options,
    )


def test_features_are_distinct_ngrams_plus_bias():
    # Counts are unigrams + bigrams + bias. In the last text, the second and third words become repeat markers.
    expected_counts = {
        "": 1,
        " \t": 1,
        "a": 2,
        "a b a b": 2 + 2 + 1,
        "\xe9, A!?\n": 4 + 3 + 1,
        "b b b": 2 + 2 + 1,
    }
    features = NGramFeatures()
    buckets, offsets = features.of(pa.array(list(expected_counts)))
    assert np.diff(offsets).tolist() == list(expected_counts.values())
    assert buckets.tolist() == [
        bucket
        for text in expected_counts
        for bucket in features.of(pa.array([text]))[0]
    ]


def test_block_descent_converges_to_dense_solver_minimum(docs):
    examples = generate_labelled_docs(Random(4), 60)
    features = NGramFeatures(buckets=256)
    cost = 0.005
    buckets, offsets = features.of(pa.array([text for _, text, _ in examples]))
    feature_matrix = np.zeros((60, 257))
    signs = np.array([2 * label - 1 for *_, label in examples])
    feature_matrix[np.repeat(np.arange(60), np.diff(offsets)), buckets] = 1
    pos_counts, neg_counts = (
        feature_matrix[signs == sign, :-1].sum(axis=0) + 1 for sign in (1, -1)
    )
    log_ratios = np.append(
        np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum())), 1
    )
    vectors = feature_matrix * log_ratios * signs[:, None]
    duals = np.zeros(60)
    gram = vectors @ vectors.T
    costs = cost * 30 / np.where(signs > 0, 40, 20)
    for _ in range(5000):
        duals = (duals + (1 - gram @ duals) / np.trace(gram)).clip(0, costs)

    def objective(weights):
        return weights @ weights / 2 + costs @ (1 - vectors @ weights).clip(min=0)

    model = fit(
        docs,
        examples,
        features=features,
        descent=SolverConfig(cost, max_steps=30, block_bytes=8000),
    )
    assert objective(model.weights / log_ratios) == pytest.approx(
        objective(duals @ vectors), rel=0.01
    )


def test_classifies_unseen_texts_and_handles_edge_case_rows(docs):
    examples = generate_labelled_docs(Random(5), 400)
    train_rows = examples[:250]
    test_rows = examples[250:]
    solver_config = SolverConfig(max_steps=2)
    model = fit(docs, train_rows, descent=solver_config)
    scored_df = model.score(docs([row[:2] for row in test_rows]))
    assert_rows(
        scored_df.select("doc_id", "predicted"), [row[::2] for row in test_rows]
    )

    invalid_rows = [
        (None, "No id.", 0),
        (1, "No label.", None),
        (2, "Another label.", 7),
        (3, "Both.", 0),
        (3, "Both.", 1),
    ]
    assert np.array_equal(
        fit(
            docs,
            [*invalid_rows, *reversed(train_rows), *train_rows[:9]],
            descent=solver_config,
        ).weights,
        model.weights,
    )
    scores = rows_of(model.score(docs([*EDGE_CASE_ROWS, (5, LONG_TEXT)])))
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and model.score(docs([])).count() == 0
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted, _ in scores
    )
    assert {margin for doc_id, *_, margin in scores if doc_id in (1, 2)} == {
        model.weights[-1]
    }


def test_fit_handles_empty_and_single_class_training_sets(docs):
    input_df = docs([(1, "Some text."), (2, None)])
    assert_rows(fit(docs, []).score(input_df), [(1, 0.5, 1, 0.0), (2, 0.5, 1, 0.0)])
    negative_only_model = fit(
        docs, [(1, None, 0), (2, LONG_TEXT, 0)], descent=SolverConfig(max_steps=2)
    )
    assert_rows(negative_only_model.score(input_df).select("predicted"), [(0,), (0,)])
