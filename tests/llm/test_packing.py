"""Tests for sequence packing, checked against a reference best-fit decreasing implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_prose
from tests.llm.test_token_files import reference_token_ids
from tests.support import assert_rows, rows_of
from trialmill.llm.encoding import EncodingConfig, resolve_tokenizer_path
from trialmill.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_best_fit,
)
from trialmill.llm.queries import WORD_BPE


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    fills: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [fill for fill in fills if fill + length <= capacity]
        if candidates:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)


@pytest.mark.parametrize("capacity", [1, 7, 16, 100])
def test_plan_matches_sequential_best_fit_decreasing(capacity):
    for rng in map(Random, range(60)):
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(rng.randint(1, 30))],
            k=rng.randrange(200),
        )
        plan, fills = plan_best_fit(Counter(lengths), capacity).tolist(), defaultdict(
            int
        )
        for rank, length in enumerate(sorted(lengths, reverse=True)):
            first_rank, first_bin, per_bin, initial_fill, step_length = [
                step for step in plan if step[0] <= rank
            ][-1]
            bin_id = first_bin + (rank - first_rank) // per_bin
            assert (step_length, fills[bin_id]) == (
                length,
                initial_fill + (rank - first_rank) % per_bin * length,
            )
            fills[bin_id] += length
        assert sorted(fills.values()) == reference_bin_fills(lengths, capacity)


def test_plan_size_is_bounded_for_large_corpus():
    rng = Random(1)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(10**9) for length in range(1, 4097)}, 4096
            )
        )
        < 50_000
    )


def test_sequences_contain_all_token_ids_without_gaps(docs):
    rng = Random(5)
    capacity = 512
    path = resolve_tokenizer_path(WORD_BPE)
    rows = [*EDGE_CASE_ROWS, (7, LONG_TEXT), (8, "a " * 511), (9, "a " * 512)]
    rows += [
        (doc_id, generate_prose(rng, rng.randrange(30))) for doc_id in range(10, 150)
    ]
    packed_df = pack_chunks(
        chunk_documents(docs(rows), EncodingConfig(path, end_id=1), capacity), capacity
    )

    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(Tokenizer.from_file(path), [text for _, text in rows])
    ):
        chunks = np.split(
            np.array([*ids, 1], "<u4"), range(capacity, len(ids) + 1, capacity)
        )
        expected += [
            (doc_id, n, n * capacity, len(chunk), chunk.tobytes())
            for n, chunk in enumerate(chunks)
        ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = dict(
        rows_of(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert sorted(len(ids) // 4 for ids in sequences.values()) == reference_bin_fills(
        [row[3] for row in expected], capacity
    )
    for sequence_id, offset, ids in rows_of(
        packed_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_packs_any_dataframe_with_length_column(docs):
    chunks_df = docs([(3, 9)] * 7, "length int, offset int")
    packed_df = pack_chunks(chunks_df, 10)
    assert packed_df.columns == [
        *chunks_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    assert_rows(
        packed_df.select("sequence_id", "offset"),
        [(i // 3, i % 3 * 3) for i in range(7)],
    )
    assert (
        pack_chunks(
            chunk_documents(
                docs([]), EncodingConfig(resolve_tokenizer_path(WORD_BPE), 1), 10
            ),
            10,
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(docs([(0,), (11,), (None,), (10,)], "length int"), 10)
