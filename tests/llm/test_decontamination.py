"""Test benchmark leak detection against a dynamic programming edit distance reference."""

from __future__ import annotations

from random import Random

import numpy as np

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, words
from tests.support import assert_rows, rows_of
from trialmill.llm.cgk import CGKHasher, find_closest_match
from trialmill.llm.decontamination import (
    ItemIndex,
    LeakRules,
    drop_contaminated,
    find_leaks,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_fuzzy_match(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(rng: Random, item: list[str], edits: int) -> list[str]:
    item = list(item)
    for position in sorted(rng.sample(range(len(item)), edits), reverse=True):
        item[position : position + 1] = rng.choice(
            [[], ["other"], [item[position], "other"]]
        )
    return item


def test_bit_parallel_edit_distance_matches_reference():
    for rng in map(Random, range(400)):
        pattern = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randrange(90))
        blockwise_match = find_closest_match(
            pattern, text, strip_rows=rng.randint(1, 20)
        )
        assert (
            find_closest_match(pattern, text)
            == blockwise_match
            == reference_fuzzy_match(pattern, text)
        )


def test_cgk_embedding_preserves_symbol_order_with_repeats():
    hasher = CGKHasher.draw(20, 30, np.random.default_rng(1))
    scale = 0x9E3779B97F4A7
    embeddings = hasher.embed(np.arange(1, 21, dtype=np.uint64)[None] * scale)
    positions = np.where(embeddings == 0, 21, embeddings // scale).astype(int)
    assert set(positions[0].ravel()) == {1} and set(
        np.diff(positions, axis=0).ravel()
    ) == {0, 1}


def test_meets_recall_at_edit_limit_without_false_positives(docs):
    rng, rules = Random(12), LeakRules()
    items = [words(rng, rng.randint(8, 70)) for _ in range(60)]
    texts = []
    for index in range(600):
        item = items[index % 60]
        edits = [
            0,
            rules.max_edits(len(item)),
            rules.max_edits(len(item)),
            len(item) // 2,
        ][index // 150]
        texts.append(
            words(rng, rng.choice([0, 30]))
            + apply_random_edits(rng, item, edits)
            + words(rng, rng.choice([0, 30]))
        )
    expected = {
        (n, n % 60): reference_fuzzy_match(items[n % 60], text)
        for n, text in enumerate(texts)
    }
    expected = {
        pair: match
        for pair, match in expected.items()
        if match[0] <= rules.max_edits(len(items[pair[1]]))
    }

    leaks_df = find_leaks(
        docs(enumerate(map(" ".join, texts))),
        docs(enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    actual = {
        (doc_id, item_id): (distance, end)
        for doc_id, item_id, distance, _, end, _ in rows_of(leaks_df)
    }
    assert actual.items() <= expected.items()
    assert all(
        pair in actual for pair, (distance, _) in expected.items() if distance == 0
    )
    assert sum(150 <= doc_id < 450 for doc_id, _ in actual) >= rules.recall * 300


def test_long_items_are_matched_by_chunk_and_verified_in_full(docs):
    rng, rules = Random(14), LeakRules()
    items, texts = [words(rng, length) for length in (97, 161, 400, 1000, 5000)], []
    for item in items:
        max_edits, midpoint = rules.max_edits(len(item)), len(item) // 2
        within_limit = [
            item,
            item[max_edits:],
            item[:-max_edits],
            *(apply_random_edits(rng, item, max_edits) for _ in range(4)),
        ]
        over_limit = [
            item[:midpoint],
            item[midpoint:] + item[:midpoint],
            apply_random_edits(rng, item, 2 * max_edits),
        ]
        texts += [
            words(rng, rng.choice([0, 300])) + variant + words(rng, 20)
            for variant in within_limit + over_limit
        ]
    expected = {
        (n, n // 10): find_closest_match(items[n // 10], text)
        for n, text in enumerate(texts)
        if n % 10 < 7
    }

    leaks_df = find_leaks(
        docs(enumerate(map(" ".join, texts))),
        docs(enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    actual_df = leaks_df.select("doc_id", "item_id", "edit_distance", "end_word")
    assert_rows(actual_df, [(*pair, *match) for pair, match in expected.items()])


def test_short_items_require_exact_match(docs):
    rng = Random(17)
    items = [rng.choices("abc", k=length) for length in range(1, 8) for _ in range(3)]
    texts = [rng.choices("abcd", k=rng.randrange(60)) for _ in range(80)] + items
    matches = {
        (n, i): reference_fuzzy_match(item, text)
        for n, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    leaks_df = find_leaks(
        docs(enumerate(map(" ".join, texts))),
        docs(enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    actual_df = leaks_df.select("doc_id", "item_id", "edit_distance", "end_word")
    assert_rows(
        actual_df, [(*pair, *match) for pair, match in matches.items() if match[0] == 0]
    )


def test_finds_items_in_cjk_text_without_spaces(docs):
    # The question is synthetic test data.
    question = "哪一条河向北流过古老的首都？"
    corpus_df = docs(
        [
            (1, f"老师问{question}没有人知道"),
            (2, question.replace("北", "南")),
            (3, "古老的首都没有河"),
        ]
    )
    leaks_df = find_leaks(corpus_df, docs([(7, question)], ITEMS_SCHEMA)).drop(
        "text_hash"
    )
    assert_rows(leaks_df, [(1, 7, 0, 13, 16), (2, 7, 1, 13, 13)])


def test_finds_very_long_item(docs):
    corpus_df = docs([(1, f"Start {LONG_TEXT} end"), (2, LONG_TEXT[:50_000])])
    assert_rows(
        find_leaks(corpus_df, docs([(7, LONG_TEXT)], ITEMS_SCHEMA)).drop("text_hash"),
        [(1, 7, 0, 300_000, 300_001)],
    )


def test_repetitive_item_collides_once_per_window(docs):
    corpus_df = docs(
        [
            (1, "la " * 40_000),
            (2, "la " * 15_000 + "di da " + "la " * 14_998),
            (3, "la " * 20_000),
        ]
    )
    leaks_df = find_leaks(corpus_df, docs([(7, "la " * 30_000)], ITEMS_SCHEMA)).drop(
        "text_hash"
    )
    assert_rows(leaks_df, [(1, 7, 0, 30_000, 30_000), (2, 7, 2, 30_000, 30_000)])


def test_duplicate_items_do_not_skew_index_sizes(docs, monkeypatch):
    item = " ".join(words(Random(16), 20))
    index_sizes = []
    original_init = ItemIndex.__init__

    def spy_init(index, items, rules):
        index_sizes.append(len(items))
        original_init(index, items, rules)

    monkeypatch.setattr(ItemIndex, "__init__", spy_init)
    leaks_df = find_leaks(
        docs([(1, item)]),
        docs([(7, item)] * 300, ITEMS_SCHEMA),
        LeakRules(block_bytes=100 * 256),
    )
    assert leaks_df.count() == sum(index_sizes) == 300 and max(index_sizes) < 130


def test_handles_edge_case_rows_in_both_inputs_with_partitioned_benchmark(docs):
    # The questions are synthetic test data.
    question = "Which of these rivers flows north through the old capital?"
    other_question = "How many moons did the made-up planet Zorb have in 1990?"
    tokenless_items = [(2, None), (3, ""), (4, " ?! ")]
    benchmark_df = docs(
        [(1, question), (1, question), (None, other_question), *tokenless_items],
        ITEMS_SCHEMA,
    )
    contaminated_rows = [
        (4, "WHICH of these\nrivers — flows north, through the “old” capital"),
        (None, f"{LONG_TEXT} {other_question}"),
    ]
    corpus_df = docs(
        [*EDGE_CASE_ROWS, *contaminated_rows, (8, question[:30]), (9, question[30:])]
    )
    rules = LeakRules(block_bytes=600)
    leaks_df = find_leaks(corpus_df, benchmark_df, rules).drop("text_hash")
    assert_rows(
        leaks_df, [(4, 1, 0, 10, 10), (4, 1, 0, 10, 10), (None, None, 0, 12, 300_012)]
    )
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS, (8, question[:30]), (9, question[30:])],
    )
    assert (
        find_leaks(docs([]), benchmark_df).count()
        == find_leaks(corpus_df, docs([], ITEMS_SCHEMA)).count()
        == 0
    )
