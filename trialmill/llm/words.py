"""Batch word tokenization with dictionary encoding, so expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trialmill.llm.arrays import (
    hash_windows,
    mix64,
    lengths_to_offsets,
    pack,
    pad_rows,
    row_sums,
    concat_ranges,
    unpack,
)

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_MAX_SHORT_STRING_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``distinct[indices[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        """Build an instance from a flat array of words and per-text offsets."""
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return hash_strings(self.distinct)[self.indices]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of ``width``-word shingles and per-text offsets. A shorter, non-empty text is one shingle."""
        hashes, offsets = pad_rows(self.hashes(), self.offsets, 0, width - 1)
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return hash_windows(hashes, width)[
            concat_ranges(offsets[:-1], counts)
        ], lengths_to_offsets(counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each text, given one value per distinct word."""
        return row_sums(word_values[self.indices], self.offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_short_strings(strings: pa.Array) -> np.ndarray:
    """Hash strings several times faster than ``hash_strings`` if most are word-length. The hash values differ."""
    data, offsets = unpack(strings, np.uint8)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = mix64(lengths.view(np.uint64))
    active_rows = slice(None)
    for pos in range(0, _MAX_SHORT_STRING_BYTES, 8):
        chunk = (
            uint64_windows[starts[active_rows] + pos]
            & _BYTE_PREFIX_MASKS[(lengths[active_rows] - pos).clip(max=8)]
        )
        hashes[active_rows] = mix64(hashes[active_rows] ^ chunk)
        active_rows = np.flatnonzero(lengths > pos + 8)
    hashes[active_rows] = hash_strings(strings.take(active_rows))
    return hashes


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalizing the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return TokenizedTexts.of(
        words if non_empty.all() else words.filter(non_empty),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words, so deduplication ignores case, spacing and punctuation.

    In scripts that are written without spaces, each character is a word.
    """
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    data, offsets = unpack(
        pc.replace_substring_regex(lowered, _NON_ASCII_SEPARATOR_PATTERN, " "), np.uint8
    )
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE), np.uint8
    )
    return split_words(pack(normalized, offsets).view(pa.string()))


def split_at_boundaries(
    texts: pa.Array, mark_word_starts: Callable[[np.ndarray], np.ndarray] | None
) -> TokenizedTexts:
    """Split texts losslessly before each byte flagged by ``mark_word_starts``. If None, each text is one word."""
    data, offsets = unpack(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    if mark_word_starts:
        is_boundary[:-1] = mark_word_starts(data)
        # A boundary on a text's last byte may come from lookahead into the next text.
        is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        pack(data, word_offsets).view(pa.string()),
        np.searchsorted(word_offsets, offsets),
    )


class WordCache:
    """Per-word cache of ``compute`` results, cleared once it exceeds ``max_bytes``.

    Words are looked up by hash and then compared, so a collision causes a cache miss but never a wrong value.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        max_bytes: int = 48 << 20,
        slots: int = 1 << 23,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._slots = slots
        self._clear()

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return the value for each of the given distinct words, computing any cache misses."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._clear()
        slots = (hash_strings(words) % np.uint64(self._slots)).astype(np.intp)
        rows = self._rows[slots]
        is_miss = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            new_words = words.filter(is_miss)
            self._values = pa.concat_arrays([self._values, self._compute(new_words)])
            self._rows[slots[is_miss]] = rows[is_miss] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(rows)

    def _clear(self) -> None:
        self._rows = np.zeros(self._slots, np.int32)
        self._words = pa.array([""])
        self._values = self._compute(self._words)
