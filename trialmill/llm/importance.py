"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

An untrained pre-tokenizer from the tokenizers library finds the word offsets in each text. Word n-grams are the
features, hashed into buckets with CRC32. The corpus and target histograms give each bucket a log probability ratio,
and a document's weight is its mean log ratio. Adding Gumbel noise and taking the top scores samples without
replacement. Log ratios and scores are integer thousandths of a nat, so results do not depend on summation order.

Texts are read once and never shuffled: only their bucket ids are stored for the second pass.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from trialmill.llm.arrays import (
    lengths_to_offsets,
    pack,
    row_sums,
    concat_ranges,
    unpack,
)
from trialmill.llm.documents import (
    select_distinct_documents,
    select_texts,
    sanitize_text,
)
from trialmill.llm.tasks import Columns, map_batches, store, sum_vectors
from trialmill.operators.ordering import number_rows

# Every ASCII character other than digits and lowercase letters is a word separator.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_SEPARATOR_PATTERN = re.compile(f"[{_SEPARATOR_CHARS}]")

# The pre-tokenizer uses about 100 bytes per character, so long texts are chunked at word boundaries.
_CHUNK_CHARS = 1 << 14


@dataclass(frozen=True)
class ResamplingConfig:
    """Resampling settings. Features are n-grams of 1 to ``max_words`` words, hashed into ``buckets`` buckets.

    ``percent`` of the documents with at least ``min_words`` words are sampled. Change ``seed`` for a different sample.
    """

    max_words: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    @property
    def bucket_type(self) -> np.dtype:
        """The smallest dtype that can hold a bucket id."""
        return np.min_scalar_type(self.buckets - 1)


def rank_by_importance(
    docs_df: DataFrame,
    target_df: DataFrame,
    rules: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Compute ``n_features``, ``weight``, ``score`` and ``rank`` from each row's ``doc_id`` and ``text``.

    ``target_df`` only needs a ``text`` column. Words are runs of digits, ASCII letters (case-insensitive) and
    non-ASCII characters. ``weight`` is the mean log ratio, rounded down, and ``score`` adds Gumbel noise. ``rank``
    orders the sampled documents by descending score and is null for the rest. Ties go to the lower id, nulls first.

    Null or empty text has no features and weight 0. Long texts are not truncated. Duplicate rows are counted and
    ranked separately; rows with the same id, including null, get the same noise. An empty target favours rare words,
    empty input returns no rows, and other columns are ignored.
    """
    features_df = store(_with_buckets(select_texts(docs_df), rules), "buckets")
    target_counts = _bucket_histogram(
        _with_buckets(target_df.select(sanitize_text().alias("text")), rules), rules
    )
    log_ratios = docs_df.sparkSession.sparkContext.broadcast(
        bucket_log_ratios(_bucket_histogram(features_df, rules), target_counts)
    )

    def compute_weights(batch: pa.RecordBatch) -> Columns:
        buckets, offsets = unpack(batch["buckets"], rules.bucket_type)
        weights = row_sums(log_ratios.value[buckets], offsets) // np.diff(offsets).clip(
            min=1
        )
        return (
            batch["doc_id"],
            batch["text_hash"],
            batch["n_words"],
            np.diff(offsets),
            weights,
        )

    schema = "doc_id bigint, text_hash bigint, n_words bigint, n_features bigint, weight bigint"
    scored_df = map_batches(features_df, compute_weights, schema).withColumn(
        "score", F.col("weight") + _gumbel_noise(rules.seed)
    )
    ranked_df = _with_ranks(store(scored_df, "importance"), rules)
    return ranked_df.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words", "text_hash"
    )


def resample(
    docs_df: DataFrame,
    target_df: DataFrame,
    rules: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the rows of ``docs_df`` sampled by ``rank_by_importance``, deduplicated but otherwise unchanged."""
    return select_distinct_documents(
        docs_df,
        rank_by_importance(docs_df, target_df, rules).filter(F.isnotnull("rank")),
    )


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, with add-one smoothing and scaled by 1,000."""
    corpus_counts = corpus_counts + 1
    target_counts = target_counts + 1
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    return np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def _with_buckets(df: DataFrame, rules: ResamplingConfig) -> DataFrame:
    """Replace ``text``, which must be the last column, with ``n_words`` and the packed ``buckets`` of its features."""
    schema = (
        df.drop("text")
        .schema.toNullable()
        .add("n_words", "long")
        .add("buckets", "binary")
    )
    return map_batches(df, partial(_bucket_features, rules), schema.toDDL())


def _bucket_features(rules: ResamplingConfig, batch: pa.RecordBatch) -> Columns:
    words, offsets = _words(pc.ascii_lower(batch["text"]))
    n_words = np.diff(offsets)
    ngram_counts = [
        (n_words - extra_words).clip(min=0) for extra_words in range(rules.max_words)
    ]
    feature_offsets = lengths_to_offsets(sum(ngram_counts))
    buckets = np.zeros(feature_offsets[-1], rules.bucket_type)
    write_offsets = feature_offsets[:-1].copy()
    for ngram_size, counts in enumerate(ngram_counts, start=1):
        starts = concat_ranges(offsets[:-1], counts)
        ngrams = pc.binary_join_element_wise(
            *[words.take(starts + step) for step in range(ngram_size)], b" "
        )
        encoded = ngrams.dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy(zero_copy_only=False)
        checksums = np.fromiter(
            map(zlib.crc32, distinct_ngrams), np.int64, len(distinct_ngrams)
        )
        buckets[concat_ranges(write_offsets, counts)] = (checksums % rules.buckets)[
            encoded.indices.to_numpy()
        ]
        write_offsets += counts
    return *batch.columns[:-1], n_words, pack(buckets, feature_offsets)


def _words(lowercase_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts with the pre-tokenizer and return a flat binary array of words with per-text offsets."""
    pre_tokenizer = Split(
        Regex(f"[^{_SEPARATOR_CHARS}]+"), behavior="removed", invert=True
    )
    spans = [np.zeros(0, np.int64)]
    counts = np.zeros(len(lowercase_texts), np.int64)
    char_offset = 0
    for i, text in enumerate(lowercase_texts.to_pylist()):
        for chunk in _chunk_text(text):
            tokens = pre_tokenizer.pre_tokenize_str(chunk)
            spans.append(
                np.fromiter(chain.from_iterable(map(itemgetter(1), tokens)), np.int64)
                + char_offset
            )
            counts[i] += len(tokens)
            char_offset += len(chunk)
    data, _ = unpack(lowercase_texts, np.uint8)
    char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    words_and_gaps = pack(
        data, np.append(char_to_byte[np.concatenate(spans)], len(data))
    )
    return words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ), lengths_to_offsets(counts)


def _chunk_text(text: str) -> Iterator[str]:
    start = 0
    while separator := _SEPARATOR_PATTERN.search(text, start + _CHUNK_CHARS):
        yield text[start : separator.start()]
        start = separator.start()
    yield text[start:]


def _bucket_histogram(features_df: DataFrame, rules: ResamplingConfig) -> np.ndarray:
    def count_buckets(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            unpack(batch["buckets"], rules.bucket_type)[0], minlength=rules.buckets
        )

    return sum_vectors(features_df.select("buckets"), count_buckets, rules.buckets)


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _with_ranks(scored_df: DataFrame, rules: ResamplingConfig) -> DataFrame:
    """Add ``rank``, sorting only the documents at or above the sample's cutoff score.

    The cutoff comes from a histogram. Scores are in thousandths of a nat, so there are under 120,000 distinct values.
    """
    is_eligible = F.col("n_words") >= rules.min_words
    histogram = (
        scored_df.filter(is_eligible)
        .groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    cumulative_counts = lengths_to_offsets(histogram["count"].to_numpy())
    sample_size = rules.percent * int(cumulative_counts[-1]) // 100
    if not sample_size:
        return scored_df.withColumn("rank", F.lit(None).cast("bigint"))
    is_candidate = is_eligible & (
        F.col("score")
        >= histogram["score"][
            np.searchsorted(cumulative_counts, sample_size) - 1
        ].as_py()
    )
    candidates_df = scored_df.filter(is_candidate).withColumn(
        "shortfall", -F.col("score")
    )
    ranked_df = number_rows(
        candidates_df, ["shortfall", "doc_id", "text_hash"], "rank"
    ).drop("shortfall")
    top_ranked_df = ranked_df.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return top_ranked_df.unionByName(
        scored_df.filter(~is_candidate), allowMissingColumns=True
    )
