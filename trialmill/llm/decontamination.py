"""Detect benchmark contamination: exact or approximate matches of benchmark items inside documents.

Items are bucketed by length. For each bucket, a sliding window of its width starts at every word of every
document and is looked up in the item index by its ``cgk`` LSH keys. Each candidate is verified with the exact edit
distance of the full item. One edit changes at most two of a window's bigrams, so windows that share too few
bigrams with the benchmark cannot match and are pruned before embedding.

Random walks over long strings diverge too far, so long items are indexed in equal-length segments. If an item is
within the allowed edit ratio, so is at least one of its segments, and the full item is verified around that segment.

The index is broadcast one block at a time, with the block count based on the benchmark's measured size. Documents
are tokenized only once and are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.llm.arrays import (
    hash_columns,
    hash_windows,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    run_offsets,
    concat_ranges,
    unpack,
)
from trialmill.llm.cgk import calibrate, find_closest_match
from trialmill.llm.documents import select_texts, sanitize_text, exclude_documents
from trialmill.llm.tasks import Columns, as_batch, map_batches, store
from trialmill.llm.words import split_normalized_words

_LENGTH_BUCKET_GROWTH = 1.25
_MIN_ITEM_BYTES = 256
_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, edit_distance int, item_words int, end_word bigint, text_hash bigint"


@dataclass(frozen=True)
class LeakRules:
    """Matching settings. A passage matches an item if its word edit distance is at most ``max_edit_share * length``.

    Items shorter than ``edited_from`` words must match exactly, since one edit makes them a different phrase. Exact
    matches of any length are always found, and matches at the edit limit are found with probability ``recall``. Items
    longer than ``window_words`` are indexed in segments. Each ``block_bytes`` of benchmark data requires one scan of
    the tokenized documents.
    """

    max_edit_share: float = 0.2
    edited_from: int = 8
    recall: float = 0.95
    window_words: int = 96
    block_bytes: int = 4 << 20

    def max_edits(self, length: int) -> int:
        """Return the maximum edit distance allowed for an item of ``length`` words."""
        return (
            math.floor(round(self.max_edit_share * length, 9))
            if length >= self.edited_from
            else 0
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per matching pair of document row and benchmark row (``item_id``, ``text``).

    Texts are tokenized with ``split_normalized_words``. ``edit_distance`` is the distance to the closest passage found,
    and ``end_word`` is the exclusive end word offset of the first such passage. ``text_hash`` distinguishes documents
    that share an id. Null texts and texts without words never match, and neither input is truncated. Null ids are
    passed through, duplicate rows in either input produce duplicate matches, the result is empty if either input is,
    and other columns are ignored.
    """
    blocks = _partition_benchmark(benchmark, rules.block_bytes)
    corpus = select_texts(docs)
    block_results = []
    if len(blocks) > 1:
        corpus = store(
            map_batches(
                corpus,
                _tokenize_batch,
                "doc_id bigint, text_hash bigint, symbols binary",
            ),
            "symbols",
        )
    for block in blocks:
        items = as_batch(block.toArrow())
        shared = docs.sparkSession.sparkContext.broadcast(
            (items["item_id"], ItemIndex(items["text"], rules))
        )
        leaks = map_batches(corpus, partial(_scan_batch, shared), _LEAKS_SCHEMA)
        if block is not blocks[-1]:
            leaks = store(leaks, "leaks")
            shared.destroy()
        block_results.append(leaks)
    return reduce(DataFrame.union, block_results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks`` and return the rest unchanged."""
    return exclude_documents(
        docs,
        store(
            find_leaks(docs, benchmark, rules).select("doc_id", "text_hash"), "leaks"
        ),
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Partition items into blocks of about ``block_bytes``, hashing by row id so that duplicates do not cause skew."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    total_bytes = (
        items.agg(
            F.sum(F.greatest(F.octet_length("text"), F.lit(_MIN_ITEM_BYTES)))
        ).first()[0]
        or 0
    )
    if total_bytes <= block_bytes:
        return [items]
    n_blocks = math.ceil(total_bytes / block_bytes)
    partitioned = items.withColumn(
        "block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks))
    )
    partitioned = store(partitioned.sortWithinPartitions("block"), "items")
    return [partitioned.filter(F.col("block") == block) for block in range(n_blocks)]


def _tokenize_batch(batch: pa.RecordBatch) -> Columns:
    words = split_normalized_words(batch["text"])
    return batch["doc_id"], batch["text_hash"], pack(words.hashes(), words.offsets)


def _scan_batch(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    item_ids, index = shared.value
    *_, symbols = (
        _tokenize_batch(batch) if "text" in batch.schema.names else batch.columns
    )
    row_idx, item_idx, *match_stats = (
        np.array(list(index.search(*unpack(symbols, np.uint64))), np.int64)
        .reshape(-1, 5)
        .T
    )
    return (
        batch["doc_id"].take(row_idx),
        item_ids.take(item_idx),
        *match_stats,
        batch["text_hash"].take(row_idx),
    )


class ItemIndex:
    """Search index over a block of benchmark items."""

    def __init__(self, items: pa.Array, rules: LeakRules) -> None:
        words = split_normalized_words(items)
        starts_by_bucket = defaultdict(list)
        self._rules = rules
        self._symbols = words.hashes()
        self._offsets = words.offsets
        self._pairs = _BloomFilter(hash_windows(self._symbols, 2))
        n_segments = -(-words.counts // rules.window_words)
        item_idx = offsets_to_row_indices(lengths_to_offsets(n_segments))
        start_in_item = (
            words.counts[item_idx]
            * concat_ranges(np.zeros_like(n_segments), n_segments)
            // n_segments[item_idx]
        )
        bounds = np.append(words.offsets[item_idx] + start_in_item, len(self._symbols))
        for start, end in pairwise(bounds.tolist()):
            starts_by_bucket[_length_bucket(end - start, rules)].append(start)
        self._classes = [
            _LengthBucketIndex(
                self._symbols, self._offsets, np.array(starts), lengths, rules
            )
            for lengths, starts in starts_by_bucket.items()
        ]

    def search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, edit distance, item length, match end) for each verified match."""
        item_idx, text_idx, starts = self._candidates(symbols, offsets)
        for lo, hi in pairwise(run_offsets(item_idx, text_idx)):
            pattern = self._symbols[
                self._offsets[item_idx[lo]] : self._offsets[item_idx[lo] + 1]
            ]
            text = symbols[offsets[text_idx[lo]] : offsets[text_idx[lo] + 1]]
            max_edits = self._rules.max_edits(len(pattern))
            if len(text) >= len(pattern) - max_edits:
                distance, match_end = _verify_candidates(
                    pattern, text, starts[lo:hi], max_edits
                )
                if distance <= max_edits:
                    yield text_idx[lo], item_idx[lo], distance, len(pattern), match_end

    def _candidates(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return candidates as a 3 x N array, sorted by its rows: item index, text index, window start in the text."""
        bigram_cumsum = lengths_to_offsets(
            self._pairs.may_hold(hash_windows(symbols, 2))
        )
        results = [np.zeros((3, 0), np.int64)]
        for bucket in self._classes:
            item_idx, starts = bucket.collisions(symbols, offsets, bigram_cumsum)
            text_idx = np.searchsorted(offsets, starts, side="right") - 1
            results.append([item_idx, text_idx, starts - offsets[text_idx]])
        candidates = np.hstack(results)
        return candidates[:, np.lexsort(candidates[::-1])]


class _LengthBucketIndex:
    """Sorted hash keys of the segments in one length bucket, deduplicated per item."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        lengths: range,
        rules: LeakRules,
    ):
        worst_case_length = max(
            lengths, key=lambda length: rules.max_edits(length) / length
        )
        edits = rules.max_edits(worst_case_length)
        self._walks = (
            calibrate(lengths.start, worst_case_length, edits, rules.recall)
            if edits
            else _ExactMatchHasher(lengths.start)
        )
        self._pairs_needed = lengths.start - 1 - 2 * rules.max_edits(lengths[-1])
        keys = np.concatenate(
            [keys for _, keys in self._keys(symbols, offsets, starts)]
        )
        segment_to_item = (np.searchsorted(offsets, starts, side="right") - 1).astype(
            np.int32
        )
        order = np.argsort(keys, axis=None, kind="stable")
        keys, item_idx = keys.ravel()[order], segment_to_item[order // keys.shape[1]]
        distinct_idx = run_offsets(keys, item_idx)[:-1]
        self._sorted = keys[distinct_idx]
        self._items = item_idx[distinct_idx]
        self._sieve = _BloomFilter(self._sorted)

    def collisions(
        self, symbols: np.ndarray, offsets: np.ndarray, bigram_cumsum: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the item indices and window starts of all (item, window) pairs that share a key."""
        cumsum_at_end = np.pad(bigram_cumsum, (0, self._walks.width), mode="edge")[
            self._walks.width - 1 :
        ]
        candidate_starts = np.flatnonzero(
            cumsum_at_end[: len(symbols)] - bigram_cumsum[:-1] >= self._pairs_needed
        )
        encoded_pairs = [np.zeros(0, np.int64)]
        for starts, keys in self._keys(symbols, offsets, candidate_starts):
            window, column = np.nonzero(self._sieve.may_hold(keys))
            lo, hi = (
                np.searchsorted(self._sorted, keys[window, column], side)
                for side in ("left", "right")
            )
            item_idx = self._items[concat_ranges(lo, hi - lo)].astype(np.int64)
            encoded_pairs.append(
                np.unique(
                    item_idx * len(bigram_cumsum) + np.repeat(starts[window], hi - lo)
                )
            )
        return np.divmod(np.concatenate(encoded_pairs), len(bigram_cumsum))

    def _keys(
        self, symbols: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (window starts, keys) in chunks. Windows are zero-padded past the end of their text."""
        for chunk in self._walks.chunks(len(starts)):
            positions = starts[chunk, None] + np.arange(self._walks.width)
            ends = offsets[np.searchsorted(offsets, starts[chunk], side="right")]
            yield starts[chunk], self._walks.keys(
                symbols.take(positions, mode="clip") * (positions < ends[:, None])
            )


@dataclass(frozen=True)
class _ExactMatchHasher:
    """Replacement for ``CGKHasher`` when no edits are allowed. Each string's only key is its own hash."""

    width: int

    def keys(self, strings: np.ndarray) -> np.ndarray:
        return hash_columns(strings.T)[:, None]

    def chunks(self, n_strings: int) -> list[slice]:
        return [slice(n_strings)]


class _BloomFilter:
    """A Bloom filter with one hash function and at least 32 bits per element."""

    def __init__(self, hashes: np.ndarray) -> None:
        index_bits = max(len(hashes), 1 << 12).bit_length() + 5
        self._shift = np.uint64(64 - index_bits)
        self._bits = np.zeros(1 << index_bits - 3, np.uint8)
        np.bitwise_or.at(self._bits, *self._locate(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        byte_idx, bit_mask = self._locate(hashes)
        return self._bits[byte_idx] & bit_mask > 0

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_idx = (hashes >> self._shift).view(np.int64)
        return bit_idx >> 3, np.uint8(1) << (bit_idx.astype(np.uint8) & 7)


def _length_bucket(length: int, rules: LeakRules) -> range:
    if not rules.max_edits(length):
        return range(length, length + 1)
    lengths = range(1, 2)
    while length not in lengths:
        lengths = range(lengths.stop, math.ceil(lengths.stop * _LENGTH_BUCKET_GROWTH))
    return lengths


def _verify_candidates(
    pattern: np.ndarray, text: np.ndarray, starts: np.ndarray, max_edits: int
) -> tuple[int, int]:
    """Return (edit distance, end offset) of the best match near the sorted ``starts``, merging overlapping spans."""
    max_match_length = len(pattern) + max_edits
    matches = []
    for group in np.split(
        starts, np.flatnonzero(np.diff(starts) > 3 * max_match_length) + 1
    ):
        span_start = max(group[0] - max_match_length, 0)
        span = text[span_start : group[-1] + 2 * max_match_length]
        # Fast path: an exact match needs no distance matrix, and no later match can be closer.
        if (
            byte_offset := span.tobytes().find(pattern.tobytes())
        ) % pattern.itemsize == 0:
            return 0, span_start + byte_offset // pattern.itemsize + len(pattern)
        distance, end = find_closest_match(pattern.tolist(), span.tolist())
        matches.append((distance, span_start + end))
    return min(matches)
