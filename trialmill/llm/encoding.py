"""Tokenize text with the ``tokenizers`` library, encoding each distinct word once instead of every full text."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from trialmill.llm.arrays import lengths_to_offsets, pack, unpack
from trialmill.llm.words import WordCache, split_at_boundaries

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# The space in this string is a split boundary, so no word can contain the separator.
_SEPARATOR = "\0 \x7f"

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's a  made-up text.\n\nIn the\t2nd line,   of 1999:\n été \u00a0x \u0301y ΟΔΟΣ 世界 !? \r\n end.\nOf it  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "give the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


@dataclass(frozen=True)
class EncodingConfig:
    """Settings for encoding each document with the tokenizer file at ``path`` and appending ``end_id``.

    No other token is added. By default, the library encodes a special token's literal text as that token.
    Set ``specials_as_text`` to encode it as plain text instead, and always do so if ``end_id`` is a special token.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    def for_tasks(self, spark: SparkSession) -> EncodeFn:
        """Return a function that encodes a batch of documents into flattened token ids and document offsets.

        Ids are uint16 if they fit, otherwise uint32. The file is read on the driver, so executors do not need it.
        """
        definition = spark.sparkContext.broadcast(Path(self.path).read_text("utf-8"))

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, offsets = _get_encoder(definition.value, self.specials_as_text).encode(
                texts
            )
            ids = ids.astype(
                np.promote_types(ids.dtype, np.min_scalar_type(self.end_id)), copy=False
            )
            return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


class Encoder:
    """Caching tokenizer wrapper that produces the same ids as encoding full texts.

    Byte-level and end-of-word BPE never merge across the whitespace before a word, so texts are split there and
    the ids are cached per word. Falls back to encoding full texts if splitting changes the ids of a probe text
    that includes all of the tokenizer's added tokens.
    """

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(definition)
        self._separating = Tokenizer.from_str(definition)
        for tokenizer in (self._whole, self._separating):
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = specials_as_text
        self._dtype = np.dtype(
            "<u2" if self._whole.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._cache = WordCache(self._encode_words)
        added_tokens = [
            token.content for token in self._whole.get_added_tokens_decoder().values()
        ]
        self._begins_word = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)],
        )
        probe = pa.array([" a \n\n".join([*added_tokens, _PROBE_TEXT])])
        self.cuts_words = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        return self._by_word(texts) if self.cuts_words else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [_ids(self._whole, text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), self._dtype), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_at_boundaries(texts, self._is_last_space)
        ids, offsets = unpack(
            self._cache.lookup(words.distinct).take(words.indices), self._dtype
        )
        return ids, offsets[words.offsets]

    def _is_last_space(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of spaces and line feeds whose next byte cannot start whitespace or an added token."""
        return ((data == ord(" ")) | (data == ord("\n"))) & np.roll(
            self._begins_word[data], -1
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.to_numpy(zero_copy_only=False)
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            _ids(self._separating, _SEPARATOR.join(batch) + _SEPARATOR)
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        is_separator = ids == self._separating.token_to_id(_SEPARATOR)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return pack(ids[~is_separator].astype(self._dtype), np.concatenate([[0], ends]))


@lru_cache(maxsize=1)
def _get_encoder(definition: str, specials_as_text: bool) -> Encoder:
    """Return one shared encoder per worker process, so its word cache is reused across tasks."""
    return Encoder(definition, specials_as_text)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
