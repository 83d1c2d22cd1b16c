"""Tests for license phrase and template matching. The modified notices are synthetic."""

from __future__ import annotations

import math
import re
from random import Random

import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS
from tests.support import assert_rows, rows_of
from trialmill.llm.license_templates import LicenseTemplate, standard_templates
from trialmill.llm.licenses import scan_licenses


def test_finds_all_phrase_occurrences(docs):
    cases = {
        "CC-BY, cc by; ALL\nRIGHTS_RESERVED": (7, 3, 0, 4, "cc-by,reserved"),
        "the General Public License": (4, 1, 1, 1, "gpl"),
        "general public licenses, cc\xa0by, occ by, all rights": (8, 0, None, None, ""),
        f"{LONG_TEXT} cc by": (300_002, 1, 300_000, 300_000, "cc-by"),
        "cc by " * 3000: (6000, 3000, 0, 5998, "cc-by"),
    }
    scanned_df = scan_licenses(docs([*enumerate(cases, start=10), *EDGE_CASE_ROWS]))
    word_counts = [
        (doc_id, len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, *result) for doc_id, result in enumerate(cases.values(), start=10)
    ]
    assert_rows(
        scanned_df.drop("labels", "score"),
        expected + [(*row, 0, None, None, "") for row in word_counts],
    )
    assert scan_licenses(docs([])).count() == 0


def test_matches_every_template_embedded_in_text(docs):
    templates = standard_templates()
    scanned_df = scan_licenses(
        docs(
            [
                (i, f"Intro.\n# {template.text}\nMore.")
                for i, template in enumerate(templates)
            ]
        )
    )
    for doc_id, base_labels, labels, score in rows_of(
        scanned_df.select("doc_id", "base_labels", "labels", "score")
    ):
        assert (set(labels.split(",")) - set(base_labels.split(",")), score) == (
            {templates[doc_id].label},
            1,
        )


def test_matching_tolerates_rewording_but_not_large_gaps_or_missing_key_phrases(docs):
    cases = {
        "Permission is hereby granted, entirely free of charge, to anyone obtaining a copy of this software and its "
        "associated documentation files (the Work), to deal in the Work without restriction": "mit",
        "MIT License": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software for private use": "",
        "Licensed under the Apache License, which a friend of mine once read in version 2.0": "",
        "under the GNU General Public License, version 2, or CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0,gpl,gpl-2.0",
    }
    common_word_rows = [(None, "under the table")] * 50
    scanned_df = (
        scan_licenses(docs([*enumerate(cases), *common_word_rows]))
        .dropna(subset="doc_id")
        .orderBy("doc_id")
    )
    labels, scores = zip(*rows_of(scanned_df.select("labels", "score")))
    assert labels == tuple(cases.values())
    assert 0.6 <= scores[0] < 1 and scores[2:] == (0, 0, 1)


def test_scan_has_no_python_udfs_or_shuffles(table):
    df = table([(1, "text")], "doc_id bigint, text string")
    assert not re.findall(
        "Python|Arrow|Exchange",
        scan_licenses(df)._jdf.queryExecution().executedPlan().toString(),
    )
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licenses(df, [LicenseTemplate("own", "some words", ("other words",))])


def test_indexed_search_matches_brute_force(docs):
    rng = Random(1)
    vocabulary = [f"w{i}" for i in range(25)]
    notices = {f"l{i}": rng.sample(vocabulary, 8) for i in range(4)}
    templates = [
        LicenseTemplate(label, " ".join(words), (" ".join(words[3:5]),))
        for label, words in notices.items()
    ]

    def perturb(words):
        return [
            word if rng.random() < 0.7 else rng.choice(vocabulary) for word in words
        ][rng.randrange(2) :]

    files = [
        sum(map(perturb, rng.choices(list(notices.values()), k=rng.randrange(4))), [])
        for _ in range(300)
    ]
    idf = {
        word: 1 + math.log(301 / (1 + sum(word in file for file in files)))
        for word in vocabulary
    }
    expected = []
    for doc_id, file in enumerate(files):
        matches, word_by_position = [], dict(enumerate(file))
        for label, words in notices.items():
            for start in range(-8, len(file)):
                match_mask = [
                    word_by_position.get(start + offset) == word
                    for offset, word in enumerate(words)
                ]
                score = sum(
                    idf[word] for word, matched in zip(words, match_mask) if matched
                ) / sum(map(idf.get, words))
                matches += [(round(score, 6), label)] * (
                    all(match_mask[3:5]) and score >= 0.6
                )
        expected.append(
            (
                doc_id,
                ",".join(sorted({label for _, label in matches})),
                max(matches, default=[0.0])[0],
            )
        )
    scanned_df = scan_licenses(
        docs(enumerate(map(" ".join, files))), templates, drift=0
    )
    assert_rows(scanned_df.select("doc_id", "labels", "score"), expected)
