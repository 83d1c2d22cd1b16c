"""Tests comparing token counts with real unigram tokenizers, and likelihoods with brute-force segmentation."""

from __future__ import annotations

import math
import struct
import tracemalloc
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_prose
from tests.support import assert_rows, rows_of
from trialmill.llm import exchange
from trialmill.llm.encoding import resolve_tokenizer_path
from trialmill.llm.lattice import (
    SPACE_MARKER,
    Lattice,
    LongLattice,
    Vocabulary,
    load_vocabulary,
)
from trialmill.llm.likelihood import PieceModel, score_documents
from trialmill.llm.queries import PIECES
from trialmill.llm.token_counts import TokenCounter, count_tokens


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a synthetic SentencePiece unigram model by encoding its protobuf fields directly."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )


def enumerate_segmentations(vocabulary: Vocabulary, word: str) -> list[list[int]]:
    if not word:
        return [[]]
    piece_ids = vocabulary.automaton
    prefixes = [
        (n, piece_ids.get(word[:n]))
        for n in range(1, len(word) + 1)
        if word[:n] in piece_ids
    ]
    if word[0] not in piece_ids:
        prefixes.append((1, len(vocabulary.pieces) + len(word[0].encode()) - 1))
    return [
        [piece, *rest]
        for length, piece in prefixes
        for rest in enumerate_segmentations(vocabulary, word[length:])
    ]


@pytest.fixture
def vocabulary():
    return load_vocabulary(Path(resolve_tokenizer_path(PIECES)).read_bytes())


@pytest.mark.parametrize("seed", range(12))
def test_token_counts_match_sentencepiece_with_ties_and_unknown_characters(seed):
    rng = Random(seed)
    letters = "abc" + SPACE_MARKER * (seed % 2)
    subwords = [
        rng.choice([SPACE_MARKER, ""])
        + "".join(rng.choices(letters, k=rng.randint(2, 4)))
        for _ in range(30)
    ]
    # Scores proportional to length make most segmentations tie. "c" occurs only in multi-character pieces.
    model = build_unigram_model(
        {
            piece: -len(piece) - rng.choice([0, 0, 1])
            for piece in [SPACE_MARKER, "a", "b", *subwords]
        }
    )
    texts = [
        "".join(rng.choices("aaabbbc世  ", k=rng.randrange(40))) for _ in range(500)
    ]
    expected = SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    assert TokenCounter(model).count(pa.array(texts)).tolist() == [
        len(ids) for ids in expected
    ]


def test_token_counts_match_unigram_tokenizer_with_same_vocabulary(docs, vocabulary):
    rng = Random(8)
    min_score = vocabulary.scores.min()
    rows = [
        *EDGE_CASE_ROWS,
        (7, LONG_TEXT),
        (8, "ab" * 4000),
        *[(doc_id, generate_prose(rng, 9)) for doc_id in range(10, 90)],
    ]
    fallback_pieces = [
        ("<unk>", min_score),
        *[(f"<0x{byte:02X}>", min_score) for byte in range(256)],
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            [*fallback_pieces, *zip(vocabulary.pieces, vocabulary.scores)],
            0,
            byte_fallback=True,
        )
    )
    expected = [
        (doc_id, len(tokenizer.encode(vocabulary.processor.normalize(text or ""))))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(docs(rows), resolve_tokenizer_path(PIECES)), expected)
    assert count_tokens(docs([]), resolve_tokenizer_path(PIECES)).count() == 0


def test_forward_backward_matches_brute_force(vocabulary):
    words = [
        SPACE_MARKER + word
        for word in ["a", "nation", "unheard", "\xe9t\xe9\U000e0041\n", "aaaaaaa", ""]
    ]
    weights = PieceModel.from_scores(vocabulary).log_weights
    occurrences = np.arange(1, len(words) + 1)
    marginals = []
    expected_counts = np.zeros(len(weights))
    for word, count in zip(words, occurrences):
        paths = enumerate_segmentations(vocabulary, word)
        probs = np.exp([weights[path].sum() for path in paths])
        marginals.append(math.log(probs.sum()))
        for path, prob in zip(paths, probs):
            np.add.at(expected_counts, path, count * prob / probs.sum())
    ((_, lattice),) = vocabulary.lattices(words)
    assert np.allclose(lattice.log_marginals(weights), marginals)
    assert np.allclose(lattice.expected_uses(weights, occurrences), expected_counts)


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_streaming_lattice_matches_materialized_lattice(byte_fallback):
    rng = Random(15)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)),
    ]
    vocabulary = Vocabulary(
        build_unigram_model(
            {piece: -len(piece) - rng.choice([0, 0, 1]) for piece in pieces}
        )
    )
    word = "".join(rng.choices("aaaabbbbc世", k=20_000))
    weights = np.append(vocabulary.scores, [-16.0] * 4)
    materialized = Lattice(vocabulary, word, np.array([0, len(word)]))
    streaming = LongLattice(vocabulary, word)
    assert streaming.best_path_lengths(
        weights, byte_fallback
    ) == materialized.best_path_lengths(weights, byte_fallback)
    assert np.allclose(
        streaming.log_marginals(weights), materialized.log_marginals(weights)
    )
    assert np.allclose(
        streaming.expected_uses(weights, np.array([3])),
        materialized.expected_uses(weights, np.array([3])),
    )


def test_counts_tokens_in_long_dash_run_with_bounded_memory():
    model = build_unigram_model(
        {SPACE_MARKER: -1, "a": -1, "-": -1, "--": -1.5, "---": -2}
    )
    counter = TokenCounter(model)
    texts = ["a -", "a " + "-" * 200_000 + " aa", "a--"]
    tracemalloc.start()
    counts = counter.count(pa.array(texts))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected = SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    assert counts.tolist() == [len(ids) for ids in expected] and peak_bytes < 50 * len(
        texts[1]
    )


def test_unigram_scores_are_treated_as_log_probabilities():
    model = PieceModel.from_scores(
        Vocabulary(build_unigram_model({"a": -0.5, "b": -1.5, SPACE_MARKER: -20.25}))
    )
    assert model.probabilities.sum() == pytest.approx(1)
    assert model.log_weights[0] - model.log_weights[1] == pytest.approx(1)


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_scores_edge_case_rows_with_and_without_broadcast(
    docs, configure, vocabulary, broadcast_bytes
):
    configure({exchange.BROADCAST_BYTES: broadcast_bytes})
    rows = [*EDGE_CASE_ROWS, (7, "Again " * 500_000), (8, "THE unseen")]
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), doc_tokens in zip(rows, tokens)
        if doc_id != 8
        for token in doc_tokens
    )
    model = PieceModel.from_scores(vocabulary)
    smoothed_total = counts.total() + len(counts) + 1
    expected = []

    def log_marginal(token: bytes | None) -> float:
        paths = (
            enumerate_segmentations(vocabulary, SPACE_MARKER + token.decode())
            if token
            else None
        )
        return (
            np.logaddexp.reduce([model.log_weights[path].sum() for path in paths])
            if token
            else model.log_end
        )

    for (doc_id, _), term_freqs in zip(rows, map(Counter, tokens)):
        base_score = sum(
            n * math.log10((counts[token] + 1) / smoothed_total)
            for token, n in term_freqs.items()
        )
        score = sum(
            n * log_marginal(token) for token, n in term_freqs.items()
        ) / math.log(10)
        num_known = sum(n for token, n in term_freqs.items() if token in counts)
        expected.append(
            (
                doc_id,
                doc_id == 8,
                term_freqs.total(),
                num_known,
                counts.total(),
                round(base_score, 4),
                round(score, 4),
            )
        )
    scored_df = score_documents(
        docs(rows), resolve_tokenizer_path(PIECES), F.col("doc_id") == 8, passes=0
    )
    rounded_df = scored_df.withColumns(
        {name: F.round(name, 4) for name in ("base_score", "score")}
    )
    assert_rows(rounded_df.drop("vocabulary_score"), expected)


def test_fitted_score_matches_two_brute_force_em_iterations(docs, vocabulary):
    rows = list(
        enumerate(
            ["The cat sat", "the hat the 世\U000e0041", "a cat that sat", "that chat"]
        )
    )
    doc_paths = [
        [
            enumerate_segmentations(vocabulary, SPACE_MARKER + word)
            for word in text.lower().split()
        ]
        for _, text in rows
    ]
    model = prior = PieceModel.from_scores(vocabulary)

    def compute_probs(paths: list[list[int]]) -> np.ndarray:
        weights = model.log_weights
        return np.exp([weights[path].sum() for path in paths])

    for _ in range(2):
        expected_counts = np.zeros(len(vocabulary.pieces) + 4)
        for paths in sum(doc_paths[:-1], []):
            for path, posterior in zip(
                paths, compute_probs(paths) / compute_probs(paths).sum()
            ):
                np.add.at(expected_counts, path, posterior)
        counts = (
            np.append(expected_counts[:-4], [expected_counts[-4:] @ [1, 2, 3, 4], 3])
            + 1000 * prior.probabilities
        )
        model = PieceModel(counts / counts.sum())
    expected = [
        sum(np.log10(compute_probs(paths).sum()) for paths in doc)
        + model.log_end / math.log(10)
        for doc in doc_paths
    ]
    scored_df = score_documents(
        docs(rows), resolve_tokenizer_path(PIECES), F.col("doc_id") == 3
    ).orderBy("doc_id")
    assert [score for (score,) in rows_of(scored_df.select("score"))] == pytest.approx(
        expected
    )


def test_fitting_improves_likelihood_of_held_out_text_but_not_noise(docs):
    rng = Random(9)
    rows = [(doc_id, generate_prose(rng, 8)) for doc_id in range(100)] + [
        (-1, "qxz7 jjwq zzkq " * 20)
    ]
    scored_df = score_documents(
        docs(rows), resolve_tokenizer_path(PIECES), F.col("doc_id") < 10
    ).filter("held_out")
    gains = dict(
        rows_of(scored_df.select("doc_id", F.col("score") - F.col("vocabulary_score")))
    )
    assert gains.pop(-1) < 0 < min(gains.values())


def test_scoring_with_empty_training_set(docs):
    assert score_documents(docs([]), resolve_tokenizer_path(PIECES)).count() == 0
    (row,) = score_documents(
        docs([(1, "a b")]), resolve_tokenizer_path(PIECES), F.lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and row.score == pytest.approx(
        row.vocabulary_score
    )
