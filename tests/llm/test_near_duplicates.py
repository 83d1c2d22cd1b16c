"""Tests for near-duplicate clustering, checked against brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, words
from tests.support import assert_rows, rows_of
from trialmill.llm import exchange
from trialmill.llm.icws import ICWSSampler
from trialmill.llm.near_duplicates import (
    SimilarityConfig,
    cluster_duplicates,
    drop_near_duplicates,
    scaled_idf,
)


def cluster_by_brute_force(texts: list[list[str]]) -> list[int]:
    bags = [
        Counter(tuple(text[i : i + 5]) for i in range(max(len(text) - 4, 1)))
        for text in texts
    ]
    doc_freqs = Counter(shingle for bag in bags for shingle in bag)
    idf = {
        shingle: float(scaled_idf(count, len(texts)))
        for shingle, count in doc_freqs.items()
    }
    totals, cluster_ids = [
        sum(n * idf[shingle] for shingle, n in bag.items()) for bag in bags
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle]) * idf[shingle]
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if overlap >= 0.8 * (totals[a] + totals[b] - overlap) - 1e-9:
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("size", [5, 60, 1500])
def test_icws_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = ICWSSampler(4000)
    features = rng.integers(0, 2**64, size, np.uint64)
    weights = rng.uniform(0.2, 9, size)
    other_weights = weights * rng.choice([0.4, 1, 1, 3], size)
    collision_rate = np.mean(
        sampler.sample(features, weights)
        == sampler.sample(features[:0:-1], other_weights[:0:-1])
    )
    other_weights[0] = 0
    assert collision_rate == pytest.approx(
        np.minimum(weights, other_weights).sum()
        / np.maximum(weights, other_weights).sum(),
        abs=0.03,
    )


@pytest.mark.parametrize("tile_shingles", [2000, SimilarityConfig().tile_shingles])
def test_clusters_match_brute_force(docs, configure, tile_shingles):
    configure({exchange.BLOCK_BYTES: "20000"})
    rng, texts = Random(13), []

    def perturb(text: list[str], num_edits: int) -> list[str]:
        text = list(text)
        for pos in rng.sample(range(len(text)), num_edits):
            text[pos : pos + 1] = words(rng, rng.randrange(3))
        return text

    base_text = words(rng, 150)
    shared_prefix = words(rng, 60)
    texts += [
        perturb(base_text, rng.randrange(6))[: rng.choice([200, 200, 120, 90])]
        for _ in range(120)
    ]
    texts += [shared_prefix + words(rng, rng.randrange(40)) for _ in range(40)]
    for _ in range(25):
        texts.append(words(rng, rng.randint(1, 200)))
        for _ in range(rng.randrange(12)):
            texts.append(perturb(texts[-1] + ["end"], 1))
    texts += [
        ["one", "two", "three", "four", "five", "six"] * repeats
        for repeats in (2, 10, 11, 30)
    ]
    rng.shuffle(texts)

    cluster_ids = cluster_by_brute_force(texts)
    clusters_df = cluster_duplicates(
        docs(enumerate(map(" ".join, texts))),
        SimilarityConfig(tile_shingles=tile_shingles),
    )
    assert 50 < len(set(cluster_ids)) < len(texts) - 150
    assert_rows(
        clusters_df.drop("text_hash"),
        [
            (n, cid, cluster_ids.count(cid), n == cid)
            for n, cid in enumerate(cluster_ids)
        ],
    )


def test_keeps_exactly_one_row_per_cluster(docs):
    duplicates = [
        (9, "a text, without an ID"),
        (20, LONG_TEXT),
        (21, f"Start {LONG_TEXT}"),
    ]
    corpus_df = docs([*EDGE_CASE_ROWS, *duplicates])
    sizes = Counter(
        size
        for (size,) in rows_of(
            cluster_duplicates(corpus_df).filter("kept").select("class_size")
        )
    )
    assert sizes == {3: 1, 2: 3, 1: 4}
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[2], *EDGE_CASE_ROWS[6:], *duplicates[:2]],
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_all_null_input(docs, rows):
    assert_rows(drop_near_duplicates(docs(rows)).select("doc_id", "text"), rows)


def test_clusters_near_duplicates_in_cjk_text_without_spaces(docs):
    text = "".join(map(chr, Random(1).choices(range(0x4E00, 0x5E00), k=400)))
    clusters_df = cluster_duplicates(
        docs([(1, text), (2, f"{text[:200]}世{text[201:]}"), (3, text[::-1])])
    )
    assert_rows(clusters_df.select("doc_id", "class_id"), [(1, 1), (2, 1), (3, 3)])
