"""Tests for piece tables and fill-in-the-middle (FIM) examples, checked against byte and string slicing."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS
from tests.support import assert_rows
from trialmill.llm.fill_in_middle import InfillingConfig, apply_fim, restore_texts
from trialmill.llm.piece_table import PieceTable, invert_permutation


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_fill_in_middle(
    doc_id: int | None, text: str, config: InfillingConfig
) -> tuple:
    tokens = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    id_hash = digest(f"{config.seed}:{'' if doc_id is None else doc_id}")
    *split_hashes, fim_hash, form_hash = (
        int(id_hash[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or fim_hash % 100 >= config.percent
        or any(sentinel in text for sentinel in config.sentinels)
    ):
        return doc_id, len(tokens), "plain", None, None, text, digest(text)
    low, high = sorted(split_hash % (len(tokens) + 1) for split_hash in split_hashes)
    parts = ["".join(span) for span in (tokens[:low], tokens[low:high], tokens[high:])]
    tagged_parts = dict(zip("pms", map(str.__add__, config.sentinels, parts)))
    form = "spm" if form_hash % 100 < config.spm_percent else "psm"
    output = "".join(map(tagged_parts.get, form))
    return (
        doc_id,
        len(tokens),
        form,
        len(parts[0]),
        len(parts[1]),
        output,
        digest(output),
    )


def test_piece_table_cut_and_select_match_byte_slicing():
    for rng in map(Random, range(200)):
        text = rng.randbytes(rng.randrange(12))
        offsets = [rng.randint(0, len(text)) for _ in range(rng.randrange(5))]
        bounds, table = [0, *sorted(offsets), len(text)], PieceTable.of(text).cut(
            *offsets
        )
        order = rng.sample(range(len(offsets) + 1), len(offsets) + 1)
        expected = b"".join(text[bounds[i] : bounds[i + 1]] for i in order)
        assert (bytes(table.select(order)), table.select(order).sha256()) == (
            expected,
            sha256(expected).hexdigest(),
        )
        assert (
            table.select(order).select(invert_permutation(order)) == table
            and table.buffers[0] is text
        )
    with pytest.raises(IndexError):
        PieceTable.of(b"ab").cut(3)


@pytest.mark.parametrize(
    "rules",
    [InfillingConfig(), InfillingConfig(7, 100, 30, ("<|pre|>", "<|mid|>", "▁end"))],
)
def test_fim_matches_reference_and_round_trips(docs, rules):
    rng = Random(1)
    fragments = [
        "a",
        "b\xe9",
        "\U0001f600",
        " ",
        "\n",
        "\v",
        "\xa0",
        "\x1c",
        "<",
        "P>",
        "<M",
        ">",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for doc_id in range(10, 900)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (5, "holds <S> already"),
        *[(doc_id, LONG_TEXT) for doc_id in range(6, 9)],
    ]
    examples_df = apply_fim(docs(rows), rules)
    assert_rows(
        examples_df,
        [reference_fill_in_middle(doc_id, text or "", rules) for doc_id, text in rows],
    )
    restored_df = restore_texts(examples_df.select("doc_id", "form", "output"), rules)
    assert_rows(
        restored_df, [(doc_id, text or "", digest(text or "")) for doc_id, text in rows]
    )
    assert restore_texts(apply_fim(docs([]), rules), rules).count() == 0


def test_restore_returns_null_for_malformed_examples(docs):
    # These malformed examples are synthetic.
    malformed = [
        ("psm", "<S>c<P>a<M>b"),
        ("spm", "<S>c<P>a"),
        ("spm", "x<S>c<P>a<M>b"),
        ("psm", None),
        (None, "abc"),
    ]
    examples_df = docs(
        [*malformed, ("spm", "<S>c<P>a<M>b"), ("plain", None)],
        "form string, output string",
    )
    restored_df = restore_texts(examples_df, keep=("form",)).select("form", "text")
    assert_rows(
        restored_df,
        [*[(form, None) for form, _ in malformed], ("spm", "abc"), ("plain", "")],
    )


@pytest.mark.parametrize(
    "sentinels", [("aa", "b", "c"), ("ab", "bc", "d"), ("a", "a", "c"), ("", "b", "c")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=sentinels)
