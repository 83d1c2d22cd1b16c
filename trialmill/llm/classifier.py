"""Supervised quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and punctuation n-grams. Spark computes each n-gram's document
frequency per class, the log-count ratio scales its binary feature, and ``dual_descent`` fits a linear model with
hinge loss to the resulting vectors. Training uses every labelled text. The model has one weight per hash bucket
regardless of corpus size, so it is broadcast and scoring needs no shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.llm.arrays import (
    hash_windows,
    offsets_to_row_indices,
    pack,
    row_sums,
    run_offsets,
    unpack,
)
from trialmill.llm.documents import select_texts
from trialmill.llm.dual_descent import (
    ExampleBlock,
    SolverConfig,
    partition_examples,
    fit_hinge,
)
from trialmill.llm.tasks import Columns, map_batches, sparing_disk, sum_vectors
from trialmill.llm.words import TokenizedTexts

log = logging.getLogger(__name__)

_REPEAT_TOKEN = 1
_SPACE, _LETTER, _SIGN = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _LETTER
            if byte > 127 or chr(byte).isalnum()
            else _SPACE if byte in b" \t\r" else _SIGN
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class NGramFeatures:
    """N-grams of up to ``order`` tokens hashed into ``buckets``, plus a bias bucket that is set for every text."""

    order: int = 2
    buckets: int = 1 << 18

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct bucket indices of each text and their row offsets."""
        (hashes, offsets), stride = _hash_tokens(texts), self.buckets + 1
        row_indices = offsets_to_row_indices(offsets)
        remaining_tokens = offsets[1:][row_indices] - np.arange(len(row_indices))
        key_arrays = [np.arange(len(texts)) * stride + self.buckets]
        for width in range(1, self.order + 1):
            buckets = (hash_windows(hashes, width) % np.uint64(self.buckets)).astype(
                np.int64
            )
            key_arrays.append(
                (row_indices * stride + buckets)[remaining_tokens >= width]
            )
        keys = np.sort(np.concatenate(key_arrays))
        row_indices, buckets = np.divmod(keys[run_offsets(keys)[:-1]], stride)
        return buckets.astype(np.uint32), run_offsets(row_indices)


@dataclass(frozen=True)
class Classifier:
    """Linear text classifier. A text's margin is the sum of the ``weights`` of its ``features``."""

    features: NGramFeatures
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        features: NGramFeatures = NGramFeatures(),
        descent: SolverConfig = SolverConfig(),
        smoothing: float = 1.0,
    ) -> Classifier:
        """Train on ``docs`` (``doc_id``, ``text``) inner-joined with ``labels`` (``doc_id``, ``label`` of 0 or 1).

        Class weights are balanced. Null ids, other label values and ids with conflicting labels are excluded, and
        both inputs are deduplicated. Null text is treated as empty, and long texts are not truncated. If only one
        class is present, every score is biased towards it; with no examples, every score is 0.5. Other columns are
        ignored.
        """
        labels_by_doc = labels.filter(F.col("label").isin(0, 1)).groupBy(
            F.col("doc_id").cast("bigint").alias("doc_id")
        )
        signs = labels_by_doc.agg(
            (F.min("label") + F.max("label") - 1).cast("int").alias("sign")
        ).filter("sign != 0")
        example_id = F.xxhash64("doc_id", "text_hash").alias("identity")
        labelled = (
            select_texts(docs)
            .join(signs, "doc_id")
            .distinct()
            .select(example_id, "sign", "text")
        )

        def extract_features(batch: pa.RecordBatch) -> Columns:
            return batch["identity"], batch["sign"], pack(*features.of(batch["text"]))

        examples = map_batches(
            labelled, extract_features, "identity bigint, sign int, features binary"
        )
        with sparing_disk(docs.sparkSession):
            blocks = partition_examples(examples, descent.block_bytes)
            counts = _class_counts(blocks.rows, features.buckets + 1)
            (neg_counts, pos_counts), class_sizes = (
                counts[:, :-1] + smoothing,
                counts[:, -1],
            )
            log_ratios = np.log(pos_counts / pos_counts.sum()) - np.log(
                neg_counts / neg_counts.sum()
            )
            fitted = fit_hinge(
                blocks,
                np.append(log_ratios, 1.0),
                class_sizes.mean() / class_sizes.clip(min=1),
                descent,
            )
        level = logging.INFO if fitted.gap <= descent.tolerance else logging.WARNING
        log.log(
            level,
            "classifier fitted to a duality gap of %.3f; %s was asked for",
            fitted.gap,
            descent.tolerance,
        )
        return cls(features, fitted.weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted`` and ``margin`` for each (``doc_id``, ``text``) row.

        The score is the logistic function of the margin: suitable for ranking, but not a calibrated probability.
        ``predicted`` is 1 for scores of at least 0.5, so ties go to the positive class. Scores depend only on the
        text. Null or empty texts get only the bias term, and long texts are not truncated. Duplicate rows and null
        ids are preserved, empty input gives empty output, and other columns are ignored.
        """
        features = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def compute_margins(batch: pa.RecordBatch) -> Columns:
            buckets, offsets = features.of(batch["text"])
            return batch["doc_id"], row_sums(broadcast_weights.value[buckets], offsets)

        scored = map_batches(
            select_texts(docs).drop("text_hash"),
            compute_margins,
            "doc_id bigint, margin double",
        )
        score = _logistic(F.col("margin"))
        return scored.select(
            "doc_id",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            "margin",
        )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize into case-sensitive words and ASCII punctuation runs, and return the token hashes and row offsets.

    A word identical to the previous word maps to ``_REPEAT_TOKEN``, so repetition gives the same token for any word.
    """
    data, offsets = unpack(texts, np.uint8)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _SPACE
    starts = boundaries[:-1][is_token]
    tokens = TokenizedTexts.of(
        pack(data, boundaries).filter(is_token), np.searchsorted(starts, offsets)
    )
    hashes = tokens.hashes()
    word_indices = np.flatnonzero(byte_classes[starts] == _LETTER)
    is_repeat = (np.diff(hashes[word_indices]) == 0) & (
        np.diff(offsets_to_row_indices(tokens.offsets)[word_indices]) == 0
    )
    hashes[word_indices[1:][is_repeat]] = _REPEAT_TOKEN
    return hashes, tokens.offsets


def _class_counts(blocks: DataFrame, n_features: int) -> np.ndarray:
    """Return each bucket's document frequency in the negative class (row 0) and the positive class (row 1)."""

    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(2 * n_features, np.int64)
        for signs, offsets, features in (
            ExampleBlock.at(batch, row) for row in range(batch.num_rows)
        ):
            counts += np.bincount(
                features + n_features * np.repeat(signs > 0, np.diff(offsets)),
                minlength=2 * n_features,
            )
        return counts

    return sum_vectors(blocks, count_features, 2 * n_features).reshape(2, n_features)


def _logistic(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))
