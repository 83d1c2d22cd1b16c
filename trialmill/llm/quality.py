"""Quality filtering with heuristic rules and perplexity under a Kneser-Ney word n-gram model trained on the corpus.

The model includes every word and n-gram of each language. A model assigns high likelihood to its own training data,
so the corpus is split into two folds, and each fold is scored with the n-gram counts of the other.

High perplexity indicates unusual words or word order. Low perplexity may only mean that a text has a duplicate, so
two small models detect repetitive text instead: a unigram model, and a word-shape model of the case, length and
punctuation patterns of prose, which lists, menus, all-caps text and symbol spam lack. All three models count each
near-duplicate family once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialmill.llm.arrays import mix64, row_sums, sort_hashes, concat_ranges, unpack
from trialmill.llm.documents import select_texts, exclude_documents
from trialmill.llm.kneser_ney import KneserNey
from trialmill.llm.tasks import Columns, store
from trialmill.llm.word_blocks import word_blocks
from trialmill.llm.words import TokenizedTexts, hash_short_strings
from trialmill.operators.dedup import keep_first

_WINDOW_WORDS = 5
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTERS = r"[\p{L}\p{M}\p{N}]+"
_CLOSER = r"""[\p{Pe}\p{Pf}"']?"""
_PROSE_WORD_PATTERN = rf"""^[\p{{Ps}}\p{{Pi}}"'¿¡]?{_LETTERS}([-'’.,]{_LETTERS})*{_CLOSER}[.,;:!?…。।]?{_CLOSER}$"""
_LONGEST_CLASS = 12
_BINS_PER_DECADE = 1000
# Pass counts for unigrams, bigrams and higher orders. The highest order runs first, while the partial sums still
# use little scratch space.
_WORD_PASSES = (4, 4, 3)
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_PROFILE_SCHEMA = ", ".join(
    [
        "lang string",
        *(
            f"{name} bigint"
            for name in ["doc_id", "text_hash", "family", *_METRIC_COLUMNS]
        ),
    ]
)
_POSITION_COLUMNS = ["block", "place"]


def word_classes(words: TokenizedTexts) -> np.ndarray:
    """Map each word to a shape class by case, trailing punctuation and length. Non-prose words share one class."""
    distinct_words = words.distinct

    def to_mask(flags: pa.Array) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False)

    case_checks = pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title
    case_class = np.select(
        [to_mask(check(distinct_words)) for check in case_checks], [1, 2, 3], 0
    )
    data, offsets = unpack(distinct_words, np.uint8)
    punct_class = np.select(
        [np.isin(data[offsets[1:] - 1], list(chars)) for chars in (b".!?", b",;:")],
        [1, 2],
        0,
    )
    classes = (case_class * 3 + punct_class) * _LONGEST_CLASS + pc.utf8_length(
        distinct_words
    ).to_numpy().clip(max=_LONGEST_CLASS)
    non_alnum = np.flatnonzero(~to_mask(pc.ascii_is_alnum(distinct_words)))
    classes[non_alnum] *= to_mask(
        pc.match_substring_regex(distinct_words.take(non_alnum), _PROSE_WORD_PATTERN)
    )
    return classes.astype(np.uint8).take(words.indices)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated 5-grams.
    Its perplexity under the word n-gram model of order ``word_order`` must not exceed its language's 90th
    percentile times ``word_band``. The same rule applies to its unigram (vocabulary) perplexity, which also has
    a lower bound: the language's median divided by ``word_band``.

    Its word-shape perplexity, under an n-gram model of order ``order`` over ``tokens``, is bounded likewise by
    ``band``. Word-shape patterns are similar across languages, so each language's bounds are smoothed toward the
    corpus-wide bounds, with a prior weight of ``pooled_texts`` texts.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    band: float = 2.2
    order: int = 3
    tokens: Callable[[TokenizedTexts], np.ndarray] = word_classes
    pooled_texts: int = 10
    word_band: float = 4.0
    word_order: int = 3

    @property
    def models(self) -> tuple[KneserNey, KneserNey]:
        """The word-shape model and the word model. The latter provides both n-gram and unigram perplexity."""
        return (
            KneserNey(
                self.order,
                lambda words, _: _hash_tokens(self.tokens(words)),
                few_ngrams=True,
            ),
            KneserNey(
                self.word_order, _hash_words_with_language, _assign_folds, _WORD_PASSES
            ),
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each input row of ``doc_id``, ``text`` and ``lang``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in repeated 5-grams. ``base_failed`` flags rows that fail the heuristic rules. Perplexity bounds come from
    the language's distinct texts that pass those rules, and are null if there are none. If a language has only one
    text, its word shapes are scored against the other languages, but its word-level scores are uninformative.

    Null or empty texts have no words and fail. Long texts are not truncated. A null ``lang`` is a separate language.
    Duplicate rows and null ids are preserved, empty input returns no rows, and other columns are ignored.
    """
    band_configs = (
        ("", rules.band, rules.pooled_texts),
        ("word_", rules.word_band, 0),
        ("vocabulary_", rules.word_band, 0),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    with word_blocks(
        select_texts(docs, F.col("lang").cast("string")),
        _profile_documents,
        _PROFILE_SCHEMA,
    ) as blocks:
        duplicates = store(_find_near_duplicates(blocks.documents), "copies")
        shape_scores, word_scores = (
            model.perplexities(blocks, duplicates) for model in rules.models
        )
        word_scores = word_scores.toDF(
            *_POSITION_COLUMNS, "word_perplexity", "vocabulary_perplexity"
        )
        scored = blocks.documents.join(
            shape_scores.drop("unigram_perplexity"), _POSITION_COLUMNS
        ).join(word_scores, _POSITION_COLUMNS)
        scored = store(
            scored.withColumn(
                "base_failed", (F.col("n_words") < rules.min_words) | is_repetitive
            ),
            "scored",
        )
    result = scored
    is_kept = ~F.col("base_failed")
    score_columns = []
    for prefix, band_factor, prior_weight in band_configs:
        perplexity_col, low_col, high_col = (
            prefix + name for name in ("perplexity", "band_low", "band_high")
        )
        bounds = _perplexity_bounds(
            scored.filter(~F.col("base_failed")),
            perplexity_col,
            band_factor,
            prior_weight,
        ).toDF("language", low_col, high_col)
        if prefix == "word_":
            bounds = bounds.withColumn(low_col, F.lit(1.0))
        result = result.join(
            store(bounds, "bands"), F.col("lang").eqNullSafe(F.col("language")), "left"
        )
        result = result.drop("language")
        is_kept = is_kept & F.col(perplexity_col).between(
            F.col(low_col), F.col(high_col)
        )
        score_columns += perplexity_col, low_col, high_col
    return result.select(
        "doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        is_kept.alias("kept"),
        *score_columns,
        "lang",
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, unchanged."""
    rejected = (
        assess_quality(docs, rules)
        .filter(~F.col("kept"))
        .select("doc_id", "text_hash", "lang")
    )
    return exclude_documents(docs, store(rejected, "rejected"), "lang")


def _profile_documents(batch: pa.RecordBatch, words: TokenizedTexts) -> Columns:
    shingles = words.shingles(_WINDOW_WORDS)
    metrics = _compute_metrics(batch["text"], words, shingles)
    return (
        batch["lang"],
        batch["doc_id"],
        batch["text_hash"],
        _family_fingerprints(words, shingles),
        *metrics,
    )


def _compute_metrics(
    texts: pa.Array, words: TokenizedTexts, shingles: tuple[np.ndarray, np.ndarray]
) -> list[np.ndarray]:
    data, offsets = unpack(words.distinct, np.uint8)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return [
        words.counts,
        words.total(pc.utf8_length(words.distinct).to_numpy()),
        words.total(row_sums(_IS_SYMBOL[data], offsets)),
        np.array([len(lines) - len(set(lines)) for lines in lines_per_text]),
        row_sums(_is_repeated(words, *shingles), words.offsets),
    ]


def _is_repeated(
    words: TokenizedTexts, shingle_hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    _, order, group_offsets = sort_hashes(
        shingle_hashes
        + np.repeat(mix64(offsets[:-1].view(np.uint64)), np.diff(offsets))
    )
    counts = np.diff(group_offsets)
    starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        order[np.repeat(counts > 1, counts)]
    ]
    repeated = np.zeros(len(words.indices), bool)
    repeated[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return repeated


def _family_fingerprints(
    words: TokenizedTexts, shingles: tuple[np.ndarray, np.ndarray] | None = None
) -> np.ndarray:
    """Combine each text's min and max 5-gram hashes into a fingerprint that most of its near-duplicates share."""
    shingle_hashes, offsets = shingles or words.shingles(_WINDOW_WORDS)
    fingerprints = np.zeros(len(offsets) - 1, np.uint64)
    has_words = words.counts > 0
    min_hashes, max_hashes = (
        ufunc.reduceat(shingle_hashes, offsets[:-1][has_words])
        for ufunc in (np.minimum, np.maximum)
    )
    fingerprints[has_words] = min_hashes + mix64(max_hashes)
    return fingerprints.view(np.int64)


def _find_near_duplicates(documents: DataFrame) -> DataFrame:
    """Return the positions of documents to exclude from n-gram counts: all but each family's lowest-hash member."""
    members = documents.select("family", "lang", "text_hash", *_POSITION_COLUMNS)
    representatives = keep_first(
        members, ["family", "lang"], ["text_hash", *_POSITION_COLUMNS]
    )
    return members.join(representatives, _POSITION_COLUMNS, "left_anti").select(
        _POSITION_COLUMNS
    )


def _hash_tokens(tokens: np.ndarray) -> np.ndarray:
    return (
        mix64(np.arange(256, dtype=np.uint64))[tokens]
        if tokens.dtype == np.uint8
        else mix64(tokens.astype(np.uint64))
    )


def _hash_words_with_language(
    words: TokenizedTexts, documents: pa.StructArray
) -> np.ndarray:
    """Return each word's hash plus the hash of its document's language."""
    hashes = hash_short_strings(words.distinct).take(words.indices)
    hashes += np.repeat(
        hash_short_strings(documents.field("lang").fill_null("\0")), words.counts
    )
    return hashes


def _assign_folds(documents: pa.StructArray) -> np.ndarray:
    return documents.field("family").to_numpy() % 2


def _perplexity_bounds(
    scored: DataFrame, perplexity_col: str, band_factor: float, prior_weight: int
) -> DataFrame:
    """Return the bounds per language. Quantiles use histograms, so a window partition has only a few thousand rows."""
    bin_index = F.round(F.log10(perplexity_col) * _BINS_PER_DECADE).alias("bin")
    histograms = (
        scored.select("lang", bin_index, "text_hash")
        .distinct()
        .groupBy("lang", "bin")
        .count()
    )
    pooled_quantiles = _quantiles(
        histograms.groupBy("bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("lang", F.isnull("bin"))
    )
    pooled_bins = pooled_quantiles.first() if prior_weight else None

    def smooth_quantile(name: str) -> Column:
        prior = prior_weight * pooled_bins[name] if pooled_bins else 0
        return F.pow(
            10.0,
            (F.col("texts") * F.col(name) + prior)
            / (F.col("texts") + prior_weight)
            / _BINS_PER_DECADE,
        )

    return _quantiles(histograms).select(
        "lang",
        smooth_quantile("median") / band_factor,
        smooth_quantile("ninth_decile") * band_factor,
    )


def _quantiles(histograms: DataFrame) -> DataFrame:
    lang_window = Window.partitionBy("lang")
    cumulative_share = F.sum("count").over(lang_window.orderBy("bin")) / F.sum(
        "count"
    ).over(lang_window)
    levels = {"median": 0.5, "ninth_decile": 0.9}
    quantile_bins = [
        F.min(F.when(F.col("share") >= level, F.col("bin"))).alias(name)
        for name, level in levels.items()
    ]
    return (
        histograms.withColumn("share", cumulative_share)
        .groupBy("lang")
        .agg(F.sum("count").alias("texts"), *quantile_bins)
    )
