"""Synthetic text for the corpus operator tests."""

from __future__ import annotations

from random import Random

DOCS_SCHEMA = "doc_id bigint, text string"

LONG_TEXT = " ".join(f"word{index * 7919 % 100_003}" for index in range(300_000))

# Nulls, empty and blank texts, duplicate rows and ids, boundary ids, and Unicode and control characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (None, "A text without an id."),
    (None, None),
    (4, "The same row twice."),
    (4, "The same row twice."),
    (4, "The same id, another text."),
    (-(2**63), "\xc9t\xe9\xa0世界 \U0001f600\U000e0041 e\u0301 \u212a \u0130"),
    (2**63 - 1, "<|endoftext|> it's  two   spaces\r\n\n\0 \x7f and a NUL "),
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def words(rng: Random, count: int) -> list[str]:
    """Generate random words of one to four syllables."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, num_sentences: int) -> str:
    """Generate random sentences with capitalization, commas and full stops."""

    def generate_sentence() -> str:
        *leading_words, last_word = words(rng, rng.randint(4, 16))
        return (
            " ".join(
                [
                    *(word + "," * (rng.random() < 0.08) for word in leading_words),
                    last_word,
                ]
            ).capitalize()
            + "."
        )

    return " ".join(generate_sentence() for _ in range(num_sentences))
