"""Tests for vocabulary hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trialmill.llm import words
from trialmill.llm.quality import QualityRules
from trialmill.llm.words import hash_short_strings, split_words


def test_hash_depends_on_all_bytes_and_length_but_not_adjacent_strings():
    base_strings = [letter * size for letter in "a\0é" for size in range(45)]
    strings = sorted(
        {
            *base_strings,
            *(
                base[:i] + "b" + base[i + 1 :]
                for base in base_strings
                for i in range(len(base))
            ),
        }
    )
    hashes = hash_short_strings(pa.array(strings))
    assert len(np.unique(hashes)) == len(strings)
    assert np.array_equal(hash_short_strings(pa.array(strings[::-1])), hashes[::-1])
    for start, end in (0, 0), (0, 1), (7, 90):
        assert np.array_equal(
            hash_short_strings(pa.array(strings)[start:end]), hashes[start:end]
        )


def test_word_model_hashes_only_long_words_individually(monkeypatch):
    hashed_words = []
    original_digest = words.xxhash.xxh3_64_intdigest
    monkeypatch.setattr(
        words.xxhash,
        "xxh3_64_intdigest",
        lambda word: hashed_words.append(word) or original_digest(word),
    )
    texts = split_words(pa.array([f"one two one {'x' * 33}", "one"]))
    tokens = (
        QualityRules()
        .models[1]
        .tokens(texts, pa.array([{"lang": "en"}, {"lang": None}]))
    )
    assert hashed_words == [b"x" * 33]
    assert tokens[0] == tokens[2] and len(set(tokens)) == 4
