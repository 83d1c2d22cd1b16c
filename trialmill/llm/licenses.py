"""Detect licence notices with a positional index of their rarest words, using only built-in Spark functions.

The first pass computes the document frequency of each template word. Each template is indexed by its words with the
highest inverse document frequency (IDF). In the second pass, every occurrence of an indexed word gives a candidate
start position for a template. The template's postings are intersected with the file at those relative positions, and
its key phrases are verified there. The index is a literal bounded in size by the templates, and no text is shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.llm.documents import select_texts
from trialmill.llm.license_templates import PHRASES, LicenseTemplate, standard_templates

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RARE_WORDS_PER_TEMPLATE = 3
_INDEX_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string,
    postings: array<struct<word: string, offset: int, share: double>>,
    key_phrases: array<struct<text: string, offset: int, length: int>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    phrases: Mapping[str, str] = PHRASES,
    min_score: float = 0.6,
    drift: int = 3,
) -> DataFrame:
    """Return one row per row of ``docs``, with the licences detected in its text.

    Text is split on non-alphanumeric ASCII characters, with A to Z lower-cased. ``n_base`` counts the occurrences
    of ``phrases``, ``first_word`` and ``last_word`` are their first and last positions (zero-based, or null), and
    ``base_labels`` lists their labels. A template matches when every key phrase, and words making up at least
    ``min_score`` of its total IDF, occur within ``drift`` words of their expected positions. ``labels`` adds the
    labels of matching templates, and ``score`` is the highest matched IDF fraction among them, or 0. Labels are
    deduplicated, sorted and comma-separated.

    A null or empty text has no words and no labels, and long texts are not truncated. Duplicate rows and null
    IDs are preserved, empty input returns no rows, and other columns are ignored.
    """
    templates = templates or standard_templates()
    lower_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized_df = select_texts(docs).select(
        "doc_id",
        F.array_remove(F.split(lower_text, _SEPARATOR_PATTERN), "").alias("words"),
    )
    idf = _compute_idf(
        tokenized_df, {word for template in templates for word in _words(template.text)}
    )
    index = _build_rare_word_index(templates, idf)

    # Only this step scans every word. Later steps start from the few anchor positions it finds.
    anchor_words = sorted({*index, *(_words(phrase)[0] for phrase in phrases)})
    anchor_positions = F.array_compact(
        F.transform("words", lambda word, pos: F.when(word.isin(anchor_words), pos))
    )
    templates_col = _nested_literal(
        [_serialize_template(template, idf) for template in templates],
        _TEMPLATES_SCHEMA,
    )
    candidates = _candidate_matches(
        _nested_literal(index, _INDEX_SCHEMA), templates_col, len(templates)
    )
    verified = F.filter(
        candidates, lambda candidate: _has_key_phrases(candidate, drift)
    )
    scored = F.transform(
        verified,
        lambda candidate: F.struct(
            candidate.template.label.alias("label"), _score_candidate(candidate, drift)
        ),
    )
    matches_df = tokenized_df.withColumn("places", anchor_positions).select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        _phrase_positions(phrases).alias("base"),
        F.filter(scored, lambda candidate: candidate.score >= min_score).alias(
            "matches"
        ),
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.place").cast("bigint").alias("first_word"),
        F.array_max("base.place").cast("bigint").alias("last_word"),
        _listed(F.col("base.label")).alias("base_labels"),
        _listed(F.concat("base.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def _words(text: str) -> list[str]:
    lower_text = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [word for word in re.split(_SEPARATOR_PATTERN, lower_text) if word]


def _compute_idf(tokenized_df: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    words_df = tokenized_df.select(
        F.explode(F.array_intersect("words", F.lit(sorted(vocabulary)))).alias("word")
    )
    doc_frequencies = dict(words_df.groupBy("word").count().collect())
    n_docs = tokenized_df.count()
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_frequencies.get(word, 0)))
        for word in vocabulary
    }


def _build_rare_word_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Index each template's rarest words, always including its rarest key-phrase word so no match is missed."""
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        words, required_words = _words(template.text), _words(
            " ".join(template.key_phrases)
        )
        words_by_idf = sorted(set(words), key=lambda word: (-idf[word], word))
        anchor_words = {
            *words_by_idf[:_RARE_WORDS_PER_TEMPLATE],
            *[word for word in words_by_idf if word in required_words][:1],
        }
        for offset, word in enumerate(words):
            if word in anchor_words:
                index[word].append({"template": template_id, "offset": offset})
    return index


def _serialize_template(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words, key_phrases = _words(template.text), []
    for phrase in map(_words, template.key_phrases):
        offsets = [
            offset
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        ]
        if not offsets:
            raise ValueError(
                f"the text of {template.label} lacks its key phrase {' '.join(phrase)!r}"
            )
        key_phrases.append(
            {
                "text": f" {' '.join(phrase)} ",
                "offset": offsets[0],
                "length": len(phrase),
            }
        )
    total_idf = sum(idf[word] for word in words)
    postings = [
        {"word": word, "offset": offset, "share": idf[word] / total_idf}
        for offset, word in enumerate(words)
    ]
    return {"label": template.label, "postings": postings, "key_phrases": key_phrases}


def _candidate_matches(index: Column, templates: Column, n_templates: int) -> Column:
    """Return the distinct (``start``, ``template``) candidates from the rare-word index.

    Each pair is encoded as one integer so that deduplication uses hashing rather than pairwise comparison.
    """

    def encode_candidates(pos: Column) -> Column:
        postings = F.coalesce(F.try_element_at(index, F.col("words")[pos]), F.array())
        return F.transform(
            postings,
            lambda posting: (pos - posting.offset).cast("bigint") * n_templates
            + posting.template,
        )

    def decode_candidate(encoded: Column) -> Column:
        template = templates[F.pmod(encoded, F.lit(n_templates)).cast("int")]
        return F.struct(
            F.floor(encoded / n_templates).cast("int").alias("start"),
            template.alias("template"),
        )

    return F.transform(
        F.array_distinct(F.flatten(F.transform("places", encode_candidates))),
        decode_candidate,
    )


def _word_window(pos: Column, length: Column | int, drift: int) -> Column:
    start = F.greatest(pos - drift, F.lit(0))
    return F.slice(
        "words", start + 1, F.greatest(pos + length + drift - start, F.lit(0))
    )


def _has_key_phrases(candidate: Column, drift: int) -> Column:
    def contains_phrase(phrase: Column) -> Column:
        words = _word_window(candidate.start + phrase.offset, phrase.length, drift)
        return F.concat_ws(" ", F.lit(""), words, F.lit("")).contains(phrase.text)

    return F.forall(candidate.template.key_phrases, contains_phrase)


def _score_candidate(candidate: Column, drift: int) -> Column:
    def add_posting_score(score: Column, posting: Column) -> Column:
        is_present = F.array_contains(
            _word_window(candidate.start + posting.offset, 1, drift), posting.word
        )
        return F.when(is_present, score + posting.share).otherwise(score)

    return F.round(
        F.aggregate(candidate.template.postings, F.lit(0.0), add_posting_score), 6
    ).alias("score")


def _phrase_positions(phrases: Mapping[str, str]) -> Column:
    phrase_records = [
        {"words": _words(phrase), "label": label} for phrase, label in phrases.items()
    ]

    def find_occurrences(phrase: Column) -> Column:
        starts = F.filter(
            "places",
            lambda pos: F.slice("words", pos + 1, F.size(phrase.words)) == phrase.words,
        )
        return F.transform(
            starts,
            lambda pos: F.struct(pos.alias("place"), phrase.label.alias("label")),
        )

    return F.flatten(
        F.transform(
            _nested_literal(
                phrase_records, "array<struct<words: array<string>, label: string>>"
            ),
            find_occurrences,
        )
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal that Spark constant-folds during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
