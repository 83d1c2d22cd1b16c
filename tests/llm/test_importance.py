"""Tests for importance resampling, checked against a pure Python reference implementation."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256
from math import floor, log
from random import Random

import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_prose, words
from tests.support import assert_rows
from trialmill.llm.importance import ResamplingConfig, rank_by_importance, resample


def reference_importance_scores(
    rows: list[tuple], target: list[str | None], config: ResamplingConfig
) -> list[tuple]:
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + n]
            for n in range(1, config.max_words + 1)
            for i in range(len(tokens) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % config.buckets for ngram in ngrams]

    features = [hash_ngrams(text) for _, text in rows]
    corpus_counts, target_counts = (
        Counter(b for doc in dataset for b in doc)
        for dataset in (features, map(hash_ngrams, target))
    )
    corpus_total = corpus_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    log_ratios = {
        b: floor(
            1000 * log((target_counts[b] + 1) * corpus_total / ((n + 1) * target_total))
        )
        for b, n in corpus_counts.items()
    }
    scored = []
    for (doc_id, text), doc_features in zip(rows, features):
        weight = sum(map(log_ratios.get, doc_features)) // max(len(doc_features), 1)
        id_hash = int(
            sha256(
                f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = floor(-1000 * log(-log((id_hash + 0.5) / 2**32)))
        scored.append(
            [
                doc_id,
                len(doc_features),
                weight,
                weight + gumbel_noise,
                None,
                len(tokenize(text)),
            ]
        )
    eligible = [row for row in scored if row[-1] >= config.min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is not None, row[0] or 0))
    for rank, row in enumerate(
        eligible[: config.percent * len(eligible) // 100], start=1
    ):
        row[4] = rank
    return list(map(tuple, scored))


@pytest.mark.parametrize(
    "rules",
    [
        ResamplingConfig(),
        ResamplingConfig(max_words=3, buckets=70_000, min_words=0, percent=60),
    ],
)
def test_weights_scores_and_ranks_match_reference(docs, rules):
    rng = Random(2)
    rows = [
        (doc_id, generate_prose(rng, rng.randrange(6))) for doc_id in range(10, 1500)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[rows[3]] * 5,
        (7, LONG_TEXT[:400_000].replace("o", "\xf6")),
        (8, "x" * 40_000 + " y"),
    ]
    target = [None, "", *["Ba de, FI go! \xc9t\xe9"] * 2, generate_prose(rng, 30)]
    ranked_df = rank_by_importance(
        docs(rows).repartition(20), docs(zip(target), "text string"), rules
    )
    assert_rows(
        ranked_df.drop("text_hash"), reference_importance_scores(rows, target, rules)
    )


def test_ties_at_cutoff_do_not_exceed_quota(docs):
    rows = [(1, "the same row")] * 30
    config = ResamplingConfig(min_words=1)
    ranked_df = rank_by_importance(docs(rows), docs([]), config)
    assert_rows(
        ranked_df.drop("text_hash"), reference_importance_scores(rows, [], config)
    )
    assert rank_by_importance(docs([]), docs(rows)).count() == 0


def test_resampling_favors_target_distribution(docs):
    rng = Random(3)
    medical_terms = "dose trial patient placebo outcome".split()
    texts = [
        " ".join(rng.choices(medical_terms, k=30) if doc_id < 40 else words(rng, 30))
        for doc_id in range(200)
    ]
    corpus_df = docs(enumerate(texts))
    sample_df = resample(corpus_df, docs([(1, " ".join(medical_terms * 2000))]))
    assert sample_df.columns == corpus_df.columns
    # Uniform sampling would select about four medical texts. The Gumbel noise still lets other texts be selected.
    assert sample_df.count() == 20 and sample_df.filter("doc_id < 40").count() >= 16
