"""Tests for tokenization, Elias-Fano encoding and token shard files."""

from __future__ import annotations

import io
import math
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_prose
from tests.support import rows_of
from trialmill.llm.elias_fano import EliasFano
from trialmill.llm.encoding import Encoder, EncodingConfig, resolve_tokenizer_path
from trialmill.llm.queries import BYTE_BPE, WORD_BPE
from trialmill.llm.token_files import TokenShard, read_token_files, write_token_files
from trialmill.llm.words import WordCache


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None], specials_as_text: bool = False
) -> list[list[int]]:
    tokenizer.encode_special_tokens = specials_as_text
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40), max_size=700).map(sorted)
)
def test_elias_fano_round_trip(values):
    restored = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    assert restored.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    values = np.cumsum(np.random.default_rng(1).geometric(1 / 1500, 100_000))
    values[50_000:] += 10**7
    encoded = EliasFano.encode(values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < math.log2(values[-1] / len(values)) + 2.25
    )
    assert np.array_equal(encoded.select(np.arange(len(values))), values)
    with pytest.raises(IndexError):
        encoded.select([len(values)])
    with pytest.raises(ValueError, match="ascend"):
        EliasFano.encode(values[::-1])


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_per_word_encoding_matches_full_text_encoding(name, specials_as_text):
    rng = Random(2)
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    parts = [
        *"   \n\n\r\t\x0b\x1c\x85\xa0\u2003\u3000\0\x7f'.1\xe9\u0301Σ世“",
        "'s",
        "the",
        "Ab",
    ]
    parts += ["<|endoftext|>", "<|StartOfText|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    encoder = Encoder(tokenizer_json, specials_as_text)
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.cuts_words
    expected = reference_token_ids(
        Tokenizer.from_str(tokenizer_json), texts, specials_as_text
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.cuts_words
    assert [encoder.encode(pa.array(["one\ntwo"]))[0].tolist()] == reference_token_ids(
        tokenizer, ["one\ntwo"]
    )


def test_word_cache_handles_collisions_and_overflow():
    rng = Random(3)
    cache = WordCache(
        lambda words: pa.array([word[::-1] for word in words.to_pylist()]),
        max_bytes=2000,
        slots=7,
    )
    for _ in range(30):
        words = [f"w{i}" for i in rng.sample(range(40), 20)]
        assert cache.lookup(pa.array(words)).to_pylist() == [
            word[::-1] for word in words
        ]


def test_token_files_contain_all_rows_in_doc_id_order(spark, docs, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(4)
    target = str(tmp_path / "token files 100%")
    rows = [
        *EDGE_CASE_ROWS,
        (50, LONG_TEXT),
        *[(doc_id, generate_prose(rng, 5)) for doc_id in range(10, 200, 3)],
    ]
    shards_df = write_token_files(
        docs(rows),
        target,
        EncodingConfig(resolve_tokenizer_path(BYTE_BPE), end_id=0),
        shard_ids=500,
    )
    actual = rows_of(read_token_files(spark, target).orderBy("start"))

    expected = reference_token_ids(
        Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE)),
        [text for _, text in rows],
    )
    stored = [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for doc_id, _, _, ids in actual
    ]
    assert sorted(stored, key=str) == sorted(
        [(row[0], [*ids, 0]) for row, ids in zip(rows, expected)], key=str
    )
    assert [row[0] for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    lengths = [len(ids) for _, ids in stored]
    assert [row[1:3] for row in actual] == list(
        zip(accumulate(lengths, initial=0), lengths)
    )

    raw_ids = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(Path(target).glob("*.ids"))]
    )
    assert shards_df.count() > 8 and raw_ids.tolist() == [
        token_id for _, ids in stored for token_id in ids
    ]
    last_shard = TokenShard(f"file:{target}/{max(rows_of(shards_df))[0]}")
    assert last_shard[len(last_shard) - 1].tolist() == stored[-1][1]


def test_writer_widens_dtype_for_large_ids_and_rejects_overwrite(spark, docs, target):
    write_token_files(
        docs([(1, None)]),
        target,
        EncodingConfig(resolve_tokenizer_path(BYTE_BPE), end_id=70_000),
    )
    assert rows_of(read_token_files(spark, target)) == [
        (1, 0, 1, (70_000).to_bytes(4, "little"))
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            docs([]), target, EncodingConfig(resolve_tokenizer_path(BYTE_BPE), end_id=0)
        )


def test_empty_input_writes_no_shards(spark, docs, target):
    assert (
        write_token_files(
            docs([]), target, EncodingConfig(resolve_tokenizer_path(BYTE_BPE), end_id=0)
        ).count()
        == 0
    )
    assert read_token_files(spark, target).count() == 0
