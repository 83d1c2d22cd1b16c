"""Document likelihood under a unigram subword model, marginalised over all segmentations.

No piece spans two words, so a document's probability is the product of its word probabilities and the end-token
probability. Spark counts the words in the corpus, the forward algorithm runs once per distinct word, and each
document then looks up and sums the scores of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.llm.documents import select_texts
from trialmill.llm.exchange import SortedHashTable
from trialmill.llm.lattice import (
    BYTE_LENGTHS,
    SPACE_MARKER,
    Lattice,
    LongLattice,
    Vocabulary,
    load_vocabulary,
)
from trialmill.llm.tasks import Columns, map_batches, map_partitions, store
from trialmill.llm.words import TokenizedTexts, hash_strings, split_words

# The end of a document is counted as a word. Real words are never empty, so this cannot collide with one.
_END_TOKEN = ""
_RESULT_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, vocabulary_score double"
)


@dataclass(frozen=True)
class PieceModel:
    """Piece probabilities, followed by the total probability of raw bytes and the end-token probability."""

    probabilities: np.ndarray

    @classmethod
    def from_scores(cls, vocabulary: Vocabulary) -> PieceModel:
        """Build a model from vocabulary scores: unigram log probabilities, or BPE merge ranks weighted by Zipf's law."""
        scores = vocabulary.scores
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        weights = (
            1 / ranks if np.array_equal(scores, scores.round()) else np.exp(scores)
        )
        weights = np.append(weights, [256 * weights.min(), weights.min()])
        return cls(weights / weights.sum())

    def adapted(
        self, expected_counts: np.ndarray, n_end_tokens: int, prior_strength: float
    ) -> PieceModel:
        """Re-estimate from lattice piece counts, using this model as a prior with ``prior_strength`` pseudo-counts."""
        piece_counts, unknown_counts = np.split(expected_counts, [-len(BYTE_LENGTHS)])
        counts = (
            np.append(piece_counts, [unknown_counts @ BYTE_LENGTHS, n_end_tokens])
            + prior_strength * self.probabilities
        )
        return PieceModel(counts / counts.sum())

    @property
    def log_weights(self) -> np.ndarray:
        """The log weights of the lattice pieces. Unknown characters fall back to bytes."""
        return np.append(
            np.log(self.probabilities[:-2]),
            BYTE_LENGTHS * math.log(self.probabilities[-2] / 256),
        )

    @property
    def log_end(self) -> float:
        """The log probability of the end-of-document token."""
        return math.log(self.probabilities[-1])


def score_documents(
    docs: DataFrame,
    model_path: str,
    held_out: Column | None = None,
    passes: int = 2,
    prior_strength: float = 1000.0,
) -> DataFrame:
    """Score every row, training on the rows where ``held_out`` is not true.

    Text is split on ASCII whitespace, with A to Z lower-cased and one end token appended. All scores are log10
    probabilities. ``vocabulary_score`` weights the segmentations by the scores in the SentencePiece model file.
    ``score`` does so after ``passes`` iterations of expectation-maximisation have fitted those weights to the
    training words; the vocabulary stays fixed. ``base_score`` is a word-level baseline with add-one smoothing.
    ``n_known`` counts the document's tokens seen in training, and ``train_tokens`` counts all training tokens.

    A null or empty text has only the end token, and long texts are not truncated. Duplicate rows and rows with a
    null ID are all counted and returned. With no training data, the model file's scores are used unchanged and
    ``base_score`` is 0. Empty input returns no rows, and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    texts_df = select_texts(
        docs,
        (F.lit(False) if held_out is None else held_out.eqNullSafe(True)).alias(
            "held_out"
        ),
    )
    partial_counts_df = map_batches(
        texts_df.select("text", "held_out"), _count_tokens, "word string, uses bigint"
    )
    word_counts_df = store(
        partial_counts_df.groupBy("word").agg(F.sum("uses").alias("uses")), "words"
    )
    train_words_df = word_counts_df.filter(F.col("uses") > 0)
    totals_df = train_words_df.agg(
        F.sum("uses"),
        F.count("*"),
        F.sum(F.when(F.col("word") == _END_TOKEN, F.col("uses"))),
    )
    n_train_tokens, n_distinct, n_end_tokens = (
        total or 0 for total in totals_df.first()
    )
    fitted = prior = PieceModel.from_scores(load_vocabulary(model.value))
    for _ in range(passes):
        fitted = prior.adapted(
            _expected_piece_counts(train_words_df, model, fitted),
            n_end_tokens,
            prior_strength,
        )

    def compute_word_stats(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        scores = np.zeros((batch.num_rows, 2))
        for word_slice, lattice in _build_lattices(model, batch["word"]):
            scores[word_slice] = np.column_stack(
                [lattice.log_marginals(m.log_weights) for m in (fitted, prior)]
            )
        scores[pc.equal(batch["word"], _END_TOKEN).to_numpy(zero_copy_only=False)] = (
            fitted.log_end,
            prior.log_end,
        )
        return hash_strings(batch["word"]), np.column_stack(
            [batch["uses"].to_numpy(), scores / math.log(10)]
        )

    def prepare_lookup(batch: pa.RecordBatch):
        tokens = _tokenize(batch["text"])

        def score_batch(word_stats: np.ndarray) -> Columns:
            counts, *scores = word_stats.T
            baseline = np.log10((counts + 1) / (n_train_tokens + n_distinct + 1))
            count_columns = (
                tokens.counts,
                tokens.total(counts > 0),
                np.full(batch.num_rows, n_train_tokens),
            )
            return (
                batch["doc_id"],
                batch["held_out"],
                *count_columns,
                *map(tokens.total, [baseline, *scores]),
            )

        return hash_strings(tokens.distinct), score_batch

    return SortedHashTable.build(word_counts_df, compute_word_stats, width=3).apply(
        texts_df, prepare_lookup, _RESULT_SCHEMA
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([_END_TOKEN])]),
        np.insert(words.indices, words.offsets[1:], len(words.distinct)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    """Return each distinct token in the batch with its count in the training rows."""
    tokens = _tokenize(batch["text"])
    is_training = np.repeat(
        ~batch["held_out"].to_numpy(zero_copy_only=False), tokens.counts
    )
    return tokens.distinct, np.bincount(
        tokens.indices[is_training], minlength=len(tokens.distinct)
    )


def _build_lattices(
    model: Broadcast, words: pa.Array
) -> Iterator[tuple[slice, Lattice | LongLattice]]:
    return load_vocabulary(model.value).lattices(
        SPACE_MARKER + words.to_numpy(zero_copy_only=False)
    )


def _expected_piece_counts(
    word_counts_df: DataFrame, model: Broadcast, piece_model: PieceModel
) -> np.ndarray:
    """Compute each piece's expected count over all words. Only one value per piece is collected to the driver."""
    log_weights = piece_model.log_weights

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(log_weights))
        for batch in batches:
            for word_slice, lattice in _build_lattices(model, batch["word"]):
                counts += lattice.expected_uses(
                    log_weights, batch["uses"].to_numpy()[word_slice]
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_partitions(
        word_counts_df.filter(F.col("word") != _END_TOKEN),
        accumulate_counts,
        "piece int, uses double",
    )
    totals = partial_counts_df.groupBy("piece").sum("uses").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(log_weights))
