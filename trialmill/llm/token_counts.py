"""Per-text token counts under a unigram tokenizer, computed without materializing the tokens."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trialmill.llm.documents import select_texts
from trialmill.llm.lattice import BYTE_LENGTHS, SPACE_MARKER, load_vocabulary
from trialmill.llm.tasks import Columns, map_batches
from trialmill.llm.words import WordCache, split_at_boundaries

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, using a SentencePiece model's pieces, scores and normalizer.

    The file is treated as a unigram model: the highest-scoring segmentation is used, with ties broken by the
    longest final piece. Scores are summed in double precision, as in the ``tokenizers`` library. For a model
    trained as BPE, this differs from the segmentation produced by its merges.

    Null or empty texts have zero tokens, and long texts are not truncated. Null and duplicate ids are passed
    through, empty input returns no rows, and other columns are ignored. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], _counter(broadcast_model.value).count(batch["text"])

    return map_batches(
        select_texts(docs).drop("text_hash"),
        count_batch,
        "doc_id bigint, n_tokens bigint",
    )


class TokenCounter:
    """Counts tokens once per distinct word, or per whole text if any vocabulary piece spans a word boundary."""

    def __init__(self, model: bytes) -> None:
        self._vocabulary = vocabulary = load_vocabulary(model)
        unknown_scores = np.full(
            len(BYTE_LENGTHS), vocabulary.scores.min() - _UNKNOWN_PENALTY
        )
        self._scores = np.append(vocabulary.scores, unknown_scores)
        self._joins_words = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocabulary.pieces
        )
        self._cache = WordCache(self._count_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = pa.array(
            [self._vocabulary.processor.normalize(text) for text in texts.to_pylist()],
            pa.string(),
        )
        words = split_at_boundaries(
            normalized, None if self._joins_words else _is_first_space
        )
        return words.total(self._cache.lookup(words.distinct).to_numpy())

    def _count_words(self, words: pa.Array) -> pa.Array:
        counts = np.zeros(len(words), np.int32)
        for indices, lattice in self._vocabulary.lattices(
            words.to_numpy(zero_copy_only=False)
        ):
            counts[indices] = lattice.best_path_lengths(
                self._scores, self._vocabulary.byte_fallback
            )
        return pa.array(counts)


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    """Return the worker process's shared counter, so that its cache is reused across tasks."""
    return TokenCounter(model)


def _is_first_space(data: np.ndarray) -> np.ndarray:
    marker_bytes = SPACE_MARKER.encode()
    is_space = np.logical_and.reduce(
        [np.roll(data, -offset) == byte for offset, byte in enumerate(marker_bytes)]
    )
    return is_space & ~np.roll(is_space, len(marker_bytes))
