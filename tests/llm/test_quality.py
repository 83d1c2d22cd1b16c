"""Tests for heuristic quality rules, the Kneser-Ney model and perplexity bands. All low-quality text is synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_prose, words
from tests.support import assert_rows, data_dir, rows_of
from trialmill.llm import exchange
from trialmill.llm.kneser_ney import estimate_discounts
from trialmill.llm.quality import (
    QualityRules,
    _family_fingerprints,
    assess_quality,
    drop_low_quality,
    word_classes,
)
from trialmill.llm.words import TokenizedTexts, split_words

DOCS_WITH_LANGUAGE_SCHEMA = "doc_id bigint, text string, lang string"


def reference_ngram_model(texts: list[list[str]], order: int):
    """Fit a reference Kneser-Ney model. Return the padded texts and a function for P(last token | preceding tokens)."""
    padded = [["<s>"] * (order - 1) + text + ["</s>"] for text in texts]
    counts = {
        order: Counter(
            tuple(text[i : i + order])
            for text in padded
            for i in range(len(text) - order + 1)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {
        n: (0, *estimate_discounts(Counter(counter.values())))
        for n, counter in counts.items()
    }
    counts_by_context = defaultdict(list)
    for ngram, count in (
        item for counter in counts.values() for item in counter.items()
    ):
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        context_counts = counts_by_context[ngram[:-1]]
        ngram_count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        backoff_mass = sum(
            discount[min(count, 3)] for count in context_counts
        ) * probability(ngram[1:])
        return (
            (ngram_count - discount[min(ngram_count, 3)] + backoff_mass)
            / sum(context_counts)
            if context_counts
            else probability(ngram[1:])
        )

    return padded, probability


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_discounts({1: 5})
        == estimate_discounts({1: 9, 2: 1, 3: 90, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(
    ("order", "broadcast_bytes"), [(1, "1000000"), (3, "1000000"), (4, "0")]
)
def test_perplexities_match_reference_model(docs, configure, order, broadcast_bytes):
    configure({exchange.BROADCAST_BYTES: broadcast_bytes})
    rng = Random(order)
    vocabulary = [f"w{rank}" for rank in range(150)]
    texts = [
        rng.choices(vocabulary, [1 / rank for rank in range(1, 151)], k=size)
        for size in range(70)
    ]
    padded, probability = reference_ngram_model(texts, order)
    tokens = {"never seen", *(token for text in padded for token in text)} - {"<s>"}
    assert sum(
        probability((*["w0"] * (order - 1), token)) for token in tokens
    ) == pytest.approx(1)

    rules = QualityRules(order=order, tokens=TokenizedTexts.hashes)
    rows = [(doc_id, " ".join(text), "en") for doc_id, text in enumerate(texts)]
    actual = dict(
        rows_of(
            assess_quality(docs(rows, DOCS_WITH_LANGUAGE_SCHEMA), rules).select(
                "doc_id", "perplexity"
            )
        )
    )
    for doc_id, text in enumerate(padded):
        log_probs = [
            math.log(probability(tuple(text[i : i + order])))
            for i in range(len(text) - order + 1)
        ]
        assert actual[doc_id] == pytest.approx(
            math.exp(-sum(log_probs) / len(log_probs))
        )


def test_default_rules_match_reference_models_and_quantiles_on_deduplicated_texts(docs):
    rng, rules = Random(5), QualityRules()
    rows = [
        (doc_id, generate_prose(rng, 5), "en" if doc_id > 3 else "de")
        for doc_id in range(40)
    ]
    classes = [
        list(map(str, word_classes(split_words(pa.array([text])))))
        for _, text, _ in rows
    ]
    folds = (
        _family_fingerprints(split_words(pa.array([text for _, text, _ in rows]))) % 2
    )
    vocabulary = [[f"{lang} {word}" for word in text.split()] for _, text, lang in rows]
    train_tokens, eval_tokens = (
        [
            [f"{fold} {word}" for word in text]
            for fold, text in zip(fold_ids, vocabulary)
        ]
        for fold_ids in (folds, 1 - folds)
    )
    assessed_df = assess_quality(
        docs([*rows, *[rows[7]] * 30, (99, *rows[8][1:])], DOCS_WITH_LANGUAGE_SCHEMA)
    )
    actual = {row["doc_id"]: row for row in assessed_df.toArrow().to_pylist()}

    def quantile(values, level):
        return sorted(values)[math.ceil(level * len(values)) - 1]

    models = [
        ("", classes, classes, 3, rules.band, 10),
        ("word_", train_tokens, eval_tokens, 3, rules.word_band, 0),
        ("vocabulary_", vocabulary, vocabulary, 1, rules.word_band, 0),
    ]
    for prefix, train_texts, eval_texts, order, width, prior in models:
        (_, probability), (padded, _) = reference_ngram_model(
            train_texts, order
        ), reference_ngram_model(eval_texts, order)
        ngrams = [
            [tuple(text[i : i + order]) for i in range(len(text) - order + 1)]
            for text in padded
        ]
        log_perplexities = [
            -sum(math.log10(probability(ngram)) for ngram in doc_ngrams)
            / len(doc_ngrams)
            for doc_ngrams in ngrams
        ]
        for doc_id, _, lang in rows:
            lang_log_perplexities = (
                log_perplexities[:4] if lang == "de" else log_perplexities[4:]
            )
            weight = len(lang_log_perplexities) / (len(lang_log_perplexities) + prior)
            low, high = (
                weight * quantile(lang_log_perplexities, level)
                + (1 - weight) * quantile(log_perplexities, level)
                for level in (0.5, 0.9)
            )
            lower_bound = 1 if prefix == "word_" else 10**low / width
            assert actual[doc_id][f"{prefix}perplexity"] == pytest.approx(
                10 ** log_perplexities[doc_id]
            )
            assert actual[doc_id][f"{prefix}band_low"] == pytest.approx(
                lower_bound, rel=0.002
            )
            assert actual[doc_id][f"{prefix}band_high"] == pytest.approx(
                10**high * width, rel=0.002
            )


def test_drops_prose_shaped_noise_and_spam_in_single_document_language(spark, docs):
    rng = Random(6)
    documents_df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = rows_of(documents_df.select("doc_id", "text", "lang"))
    noise = [
        (-1, re.sub("[a-z]", lambda _: rng.choice("qxzjkvw"), text), lang)
        for _, text, lang in rows[:20]
    ]
    spam = -2, "### ".join(words(rng, 90)), "sw"
    retained_ids = rows_of(
        drop_low_quality(docs([*rows, *noise, spam], DOCS_WITH_LANGUAGE_SCHEMA)).select(
            "doc_id"
        )
    )
    assert (
        retained_ids.count((-1,)) <= 2
        and (-2,) not in retained_ids
        and len(retained_ids) > 0.8 * len(rows)
    )


def test_rejects_shuffled_word_order_despite_normal_vocabulary_and_word_classes(docs):
    rng = Random(7)
    vocabulary = sorted({word for word in words(rng, 3000) if len(word) == 6})[:240]
    phrases = [vocabulary[i : i + 4] for i in range(0, len(vocabulary), 4)]
    texts = [
        [word for phrase in rng.sample(phrases, 20) for word in phrase]
        for _ in range(100)
    ]
    texts.append(rng.sample(texts[0], len(texts[0])))
    assessed_df = assess_quality(
        docs(
            [(n, " ".join(text), "en") for n, text in enumerate(texts)],
            DOCS_WITH_LANGUAGE_SCHEMA,
        )
    )
    assert_rows(
        assessed_df.filter("NOT kept").select("doc_id", "base_failed"), [(100, False)]
    )


def test_scores_are_independent_of_partitioning_block_size_and_batch_size(
    docs, configure
):
    rng = Random(8)
    rows = [
        (doc_id, generate_prose(rng, doc_id % 9), rng.choice(["en", "de", None]))
        for doc_id in range(120)
    ]
    rows += [(doc_id + 200, text, lang) for doc_id, text, lang in rows[:30]]
    expected = sorted(
        rows_of(assess_quality(docs(rows, DOCS_WITH_LANGUAGE_SCHEMA).coalesce(1)))
    )
    block_bytes = sum(len(text) for _, text, _ in rows) // 24
    configure(
        {
            exchange.BLOCK_BYTES: str(block_bytes),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )
    for row, expected_row in zip(
        sorted(rows_of(assess_quality(docs(rows, DOCS_WITH_LANGUAGE_SCHEMA)))),
        expected,
        strict=True,
    ):
        assert row == tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        )


def test_scratch_tables_stay_smaller_than_input_with_unique_trigrams(
    docs, tmp_path, monkeypatch
):
    rng, sizes = Random(9), []
    vocabulary = [f"word{i}" for i in range(2000)]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=1000)), "en")
        for doc_id in range(150)
    ]

    def track_disk_usage(write):
        def wrapper(*args):
            write(*args)
            sizes.append(
                sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
            )

        return wrapper

    monkeypatch.setattr(
        "trialmill.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    for method in "parquet", "insertInto":
        monkeypatch.setattr(
            DataFrameWriter, method, track_disk_usage(getattr(DataFrameWriter, method))
        )
    assert assess_quality(docs(rows, DOCS_WITH_LANGUAGE_SCHEMA)).count() == len(rows)
    assert 0 < max(sizes) < sum(len(text) for _, text, _ in rows)


def test_basic_quality_metrics(docs):
    twenty_percent_repeated = "a b c d e a b c d e " + " ".join(map(str, range(10, 50)))
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "\xe9\xa0x <b>\n \n \nsame\nsame\nsame \n\n": (5, 18, 2, 1, 0, True),
        "x " * 5: (5, 5, 0, 0, 0, True),
        "x " * 12: (12, 12, 0, 0, 12, True),
        twenty_percent_repeated: (50, 90, 0, 0, 10, False),
        twenty_percent_repeated[:-3]: (49, 88, 0, 0, 10, True),
        LONG_TEXT: (300_000, len(LONG_TEXT) - 299_999, 0, 0, 300_000, True),
    }
    assessed_df = assess_quality(
        docs(
            [(doc_id, text, None) for doc_id, text in enumerate(cases)],
            DOCS_WITH_LANGUAGE_SCHEMA,
        )
    )
    assert_rows(
        assessed_df.select(*assessed_df.columns[:7]),
        [(n, *metrics) for n, metrics in enumerate(cases.values())],
    )
    assert assess_quality(docs([], DOCS_WITH_LANGUAGE_SCHEMA)).count() == 0


def test_drops_junk_and_retains_prose_when_a_third_is_near_duplicates(docs):
    rng = Random(11)
    duplicated_text = generate_prose(rng, 15)
    clean_rows = [
        (doc_id, generate_prose(rng, 15), rng.choice(["en", None]))
        for doc_id in range(100, 700)
    ]
    clean_rows += [
        (doc_id, f"{duplicated_text} Copy {doc_id}.", "en")
        for doc_id in range(700, 1000)
    ]
    clean_rows += [(None, clean_rows[0][1], "en"), clean_rows[1]]
    # These lists would be outliers among prose, but they are the only documents in their synthetic language.
    clean_rows += [
        (doc_id, " | ".join(words(rng, 90)), "lists") for doc_id in range(1000, 1020)
    ]
    junk_rows = [
        (n, rng.choice([" | ", "### ", "!! "]).join(words(rng, 90)), "en")
        for n in range(100, 130)
    ]
    transforms = (
        str.upper,
        str.title,
        "{},".format,
        "{}.".format,
        lambda word: f"{word.upper()};",
    )
    junk_rows += [
        (
            5,
            " ".join(
                rng.choice(transforms)(word + "x" * rng.randrange(5))
                for word in words(rng, 90)
            ),
            "en",
        )
    ]
    corpus_df = docs(
        [*clean_rows, *junk_rows, *[(*row, None) for row in EDGE_CASE_ROWS[:-1]]],
        DOCS_WITH_LANGUAGE_SCHEMA,
    )
    filtered_df = drop_low_quality(corpus_df)
    assert filtered_df.columns == corpus_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang"), clean_rows)
