"""An interpolated n-gram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

A model of all n-grams is larger than its corpus, so it is never materialised. From the highest order down, each block
of texts shuffles its partial counts to shards, which aggregate them and return the totals for that block's n-grams.
Each key is sent once per block, so frequent words and contexts do not cause skew.

Each distinct n-gram is also assigned one owner block. At the next lower order only the owner counts it, towards the
continuation count of its suffix and the successor counts of its context.

Each text is padded with start tokens and one end token. An n-gram's key is a 63-bit hash followed by a fold bit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.llm.arrays import downcast_integers, row_sums, run_offsets, sort_hashes
from trialmill.llm.number_cells import decode_cells, encode_cells
from trialmill.llm.tasks import Columns, map_groups, sparing_disk, store
from trialmill.llm.word_blocks import WordBlocks, unpack_words
from trialmill.llm.words import TokenizedTexts
from trialmill.sources.scratch import bucketed_table

START, END = 0, 2

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS_FOR_A_PASS = 3
_POSITIONS_PER_BATCH = 1 << 15
# Count statistics (the ``tally`` column) hold the number of n-grams with each count from 1 to 4, the number with a
# higher count, and the sum of all counts. Unigrams have a second set, for their raw counts.
_COUNT_STATS_SIZE = 6
_MESSAGES_SCHEMA = "shard int, block bigint, first_key bigint, cell binary"
_RESPONSES_SCHEMA = "block bigint, length int, shard int, cell binary, owned binary, tally array<bigint>"
# Sentinel ``length`` of the response that lists the texts excluded from counting.
_LEFT_OUT = 0


@dataclass(frozen=True)
class KneserNey:
    """An n-gram model of the given ``order``. ``tokens`` maps a block's words and documents to a 64-bit hash per word.

    If set, ``folds`` assigns each document to fold 0 or 1, and each text is scored with the other fold's n-grams.

    The other settings only affect performance. On a large corpus, ``passes`` sets the number of shuffle passes for
    n-grams of length 1, 2 and so on; the last value applies to all longer ones. More passes save scratch space but
    take longer. ``few_ngrams`` saves time when a block has far fewer distinct n-grams than words.
    """

    order: int
    tokens: Callable[[TokenizedTexts, pa.StructArray], np.ndarray]
    folds: Callable[[pa.StructArray], np.ndarray] | None = None
    passes: Sequence[int] = (1,)
    few_ngrams: bool = False

    def perplexities(self, blocks: WordBlocks, held_out_df: DataFrame) -> DataFrame:
        """Return ``block``, ``place`` and ``perplexity`` for every text, training on those not in ``held_out_df``.

        ``unigram_perplexity`` is the perplexity under a unigram model of the same tokens, without folds.
        """
        spark = held_out_df.sparkSession
        stats_by_length = {}

        def encode_held_out(rows: pa.RecordBatch) -> Columns:
            positions = encode_cells([rows["place"].to_numpy()], [0, len(rows)])
            return rows["block"][:1], [_LEFT_OUT], [0], [None], positions, [None]

        def score_block(block: pa.RecordBatch, responses: pa.RecordBatch) -> Columns:
            scores = _compute_perplexities(
                _TokenizedTexts.of(block, self), responses, stats_by_length
            )
            return (
                np.full(len(scores[0]), block["block"][0].as_py()),
                np.arange(len(scores[0])),
                *scores,
            )

        with bucketed_table(
            spark, _RESPONSES_SCHEMA, "block", blocks.n_buckets
        ) as table, sparing_disk(spark):
            map_groups(
                held_out_df, ["block"], encode_held_out, _RESPONSES_SCHEMA
            ).write.insertInto(table)
            for length in range(self.order, 0, -1):
                n_passes = min(
                    self.passes[:length][-1],
                    math.ceil(blocks.size / _BLOCKS_FOR_A_PASS),
                )
                is_previous = F.col("length") == (
                    length + 1 if length < self.order else _LEFT_OUT
                )
                for pass_idx in range(n_passes):
                    prev_df = (
                        spark.table(table)
                        .filter(is_previous | (F.col("length") == _LEFT_OUT))
                        .drop("cell")
                    )
                    self._exchange(
                        blocks, prev_df, length, pass_idx, n_passes
                    ).write.insertInto(table)
            sums = F.array(
                [F.sum(F.get("tally", i)) for i in range(2 * _COUNT_STATS_SIZE)]
            )
            stats_by_length.update(
                spark.table(table)
                .groupBy("length")
                .agg(sums)
                .filter("length > 0")
                .collect()
            )
            schema = (
                "block bigint, place int, perplexity double, unigram_perplexity double"
            )
            return store(
                map_groups(
                    blocks.rows,
                    ["block"],
                    score_block,
                    schema,
                    beside=spark.table(table),
                ),
                "perplexities",
            )

    def _exchange(
        self,
        blocks: WordBlocks,
        prev_df: DataFrame,
        length: int,
        pass_idx: int,
        n_passes: int,
    ) -> DataFrame:
        """Return responses for one key range of this length. Shards are range partitions, so sorted keys are sliced."""
        n_shards = math.ceil(blocks.size / n_passes)
        shard_width = -(-(1 << 62) // (n_shards * n_passes)) << 1
        key_start, key_end = (
            2 * shard_width * n_shards * i for i in (pass_idx, pass_idx + 1)
        )

        def emit_partial_counts(
            block: pa.RecordBatch, responses: pa.RecordBatch
        ) -> Columns:
            texts = _TokenizedTexts.of(block, self)
            raw_counts = texts.counted(responses)
            weights = (
                raw_counts
                if length == self.order
                else texts.owned(responses, length + 1)
            )
            keys = texts.keys(length)
            positions = np.flatnonzero(
                (keys >= np.uint64(key_start))
                & (keys <= np.uint64(min(key_end, 1 << 64) - 1))
            )
            keys, order, runs = sort_hashes(keys[positions])
            positions = positions[order]
            if length == self.order:
                counts = [_run_sums(raw_counts[positions], runs)]
            else:
                counts = _continuation_counts(
                    weights[positions], np.roll(weights, -1)[positions], runs
                )
            if length == 1:
                counts.append(_run_sums(raw_counts[positions], runs))
            shards = (keys >> np.uint64(1)) // np.uint64(shard_width)
            offsets = run_offsets(shards)
            keys = keys.view(np.int64)
            deltas = np.diff(keys, prepend=0)
            deltas[offsets[:-1]] = 0
            block_ids = np.full(len(offsets) - 1, block["block"][0].as_py())
            return (
                shards[offsets[:-1]],
                block_ids,
                keys[offsets[:-1]],
                encode_cells([deltas, *counts], offsets),
            )

        def aggregate_shard(messages: pa.RecordBatch) -> Columns:
            return _aggregate_counts(
                messages.sort_by("block"), length, folded=self.folds is not None
            )

        messages_df = map_groups(
            blocks.rows,
            ["block"],
            emit_partial_counts,
            _MESSAGES_SCHEMA,
            beside=prev_df,
        )
        sharded_df = messages_df.repartitionById(
            min(n_shards, blocks.n_buckets), "shard"
        )
        return map_groups(
            sharded_df, ["shard"], aggregate_shard, _RESPONSES_SCHEMA
        ).repartition(blocks.n_buckets, "block")


def estimate_discounts(counts_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count.

    Falls back to fixed discounts when there are too few n-grams for an estimate.
    """
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    discounts = {
        count: count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        for count in (1, 2, 3)
    }
    return (
        tuple(discounts.values())
        if min(discounts.values()) > 0
        else _FALLBACK_DISCOUNTS
    )


@dataclass(frozen=True)
class _TokenizedTexts:
    """A block's tokens and their folds as flat arrays, with each text between one start token and one end token."""

    tokens: np.ndarray
    offsets: np.ndarray
    folds: np.ndarray | None

    @classmethod
    def of(cls, block: pa.RecordBatch, model: KneserNey) -> _TokenizedTexts:
        words = unpack_words(block)
        documents = block["documents"].flatten()
        offsets = words.offsets + 2 * np.arange(len(words.offsets))
        tokens = np.zeros(offsets[-1], np.uint64)
        is_word = np.ones(offsets[-1], bool)
        is_word[offsets[:-1]] = is_word[offsets[1:] - 1] = False
        tokens[is_word] = model.tokens(words, documents)
        tokens <<= np.uint64(1)
        tokens[offsets[1:] - 1] = END
        texts = cls(
            tokens,
            offsets,
            model.folds and np.repeat(model.folds(documents) == 1, np.diff(offsets)),
        )
        return _DistinctNGrams.among(texts, model.order) if model.few_ngrams else texts

    def keys(self, length: int) -> np.ndarray:
        """Return the key of the n-gram ending at each position. N-grams with no words share a key across folds."""
        keys = self.tokens.copy()
        for _ in range(length - 1):
            np.add(keys[:-1] * _HASH_MULTIPLIER, self.tokens[1:], out=keys[1:])
            keys[self.offsets[:-1]] = START
        if self.folds is not None:
            keys |= self.folds & (keys > END)
        return keys

    def counted(self, responses: pa.RecordBatch) -> np.ndarray:
        """Return how many times to count the n-gram ending at each position."""
        is_training = np.ones(len(self.offsets) - 1, bool)
        held_out = _get_response_cells(responses, _LEFT_OUT, "owned")
        if len(held_out):
            is_training[decode_cells(held_out)[0][0]] = False
        counts = np.repeat(is_training, np.diff(self.offsets))
        counts[self.offsets[:-1]] = False
        return counts

    def owned(self, responses: pa.RecordBatch, length: int) -> np.ndarray:
        """Return the global count of each n-gram this block owns at one of its end positions, and 0 elsewhere."""
        (counts,), _ = decode_cells(_get_response_cells(responses, length, "owned"))
        order, runs = sort_hashes(self.keys(length))[1:]
        weights = np.zeros(len(self.tokens), counts.dtype)
        weights[order[runs[:-1]]] = counts
        return weights

    def perplexities(self, probabilities: np.ndarray) -> np.ndarray:
        """Compute each text's perplexity from the token probability at each position."""
        log_probs = np.log10(probabilities)
        log_probs[self.offsets[:-1]] = 0
        return 10 ** (-row_sums(log_probs, self.offsets) / (np.diff(self.offsets) - 1))


@dataclass(frozen=True)
class _DistinctNGrams(_TokenizedTexts):
    """``whole`` deduplicated to one short text per n-gram. ``ends`` maps each original position to its n-gram's end."""

    whole: _TokenizedTexts
    ends: np.ndarray

    @classmethod
    def among(cls, texts: _TokenizedTexts, length: int) -> _DistinctNGrams:
        encoded = pa.array(texts.keys(length)).dictionary_encode()
        indices = encoded.indices.to_numpy()
        representatives = np.zeros(len(encoded.dictionary), np.int64)
        representatives[indices] = np.arange(len(indices))
        starts = texts.offsets[
            texts.offsets.searchsorted(representatives, side="right") - 1, None
        ]
        positions = np.hstack(
            [
                starts,
                np.maximum(starts, representatives[:, None] + np.arange(1 - length, 1)),
            ]
        ).ravel()
        offsets = np.arange(0, len(positions) + 1, length + 1)
        folds = None if texts.folds is None else texts.folds[positions]
        return cls(
            texts.tokens[positions], offsets, folds, texts, (offsets[1:] - 1)[indices]
        )

    def counted(self, responses: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            self.ends[self.whole.counted(responses)], minlength=len(self.tokens)
        )

    def perplexities(self, probabilities: np.ndarray) -> np.ndarray:
        return self.whole.perplexities(probabilities[self.ends])


def _continuation_counts(
    left_counts: np.ndarray, right_counts: np.ndarray, runs: np.ndarray
) -> list[np.ndarray]:
    """Compute each n-gram's continuation statistics from the counts of its left and right extensions.

    They are additive across blocks and mostly 0: the number of predecessors, successors minus predecessors,
    successors seen twice, successors seen more than twice, and the sum of successor counts in excess of three each.
    """
    terms = (
        left_counts > 0,
        right_counts > 0,
        right_counts == 2,
        right_counts > 2,
        right_counts.clip(3) - 3,
    )
    predecessors, successors, *other_stats = (_run_sums(term, runs) for term in terms)
    return [predecessors, successors - predecessors, *other_stats]


def _aggregate_counts(messages: pa.RecordBatch, length: int, folded: bool) -> Columns:
    """Return the totals needed to score each key. The first block to send a key owns it and also receives its count."""
    counts, offsets = decode_cells(messages["cell"])
    keys = np.cumsum(counts.pop(0), dtype=np.int64)
    keys += np.repeat(
        messages["first_key"].to_numpy() - keys[offsets[:-1]], np.diff(offsets)
    )
    keys, order, runs = sort_hashes(keys.view(np.uint64))
    counts = [downcast_integers(_run_sums(values[order], runs)) for values in counts]
    owned_counts = np.zeros(len(order), counts[0].dtype)
    count_stats = _count_stats(counts[0])
    if length > 1:
        owned_counts[order[runs[:-1]]] = counts[0]
    fold_pairs = np.flatnonzero(keys[:-1] ^ keys[1:] == 1)

    def swap_folds(sums: np.ndarray) -> np.ndarray:
        swapped = sums * (keys <= END)
        swapped[fold_pairs], swapped[fold_pairs + 1] = (
            sums[fold_pairs + 1],
            sums[fold_pairs],
        )
        return swapped

    totals = list(map(swap_folds, counts) if folded else counts)
    if length == 1:
        totals[-1] = raw_counts = counts[-1].astype(np.int64)
        raw_counts[fold_pairs] = raw_counts[fold_pairs + 1] = (
            raw_counts[fold_pairs] + raw_counts[fold_pairs + 1]
        )
        count_stats += _count_stats(np.delete(raw_counts, fold_pairs))
    ranks = _dense_ranks(order, runs)
    cells = encode_cells(
        [values[ranks] for values in totals], offsets, by_first=True
    ), encode_cells([owned_counts], offsets)
    lengths = np.full(len(messages), length)
    stats_column = [count_stats, *[None] * (len(messages) - 1)]
    return messages["block"], lengths, messages["shard"], *cells, stats_column


def _count_stats(counts: np.ndarray) -> list[int]:
    return [
        *np.bincount(
            counts.clip(max=_COUNT_STATS_SIZE - 1), minlength=_COUNT_STATS_SIZE
        )[1:],
        counts.sum(dtype=np.int64),
    ]


def _compute_perplexities(
    texts: _TokenizedTexts,
    responses: pa.RecordBatch,
    stats_by_length: Mapping[int, Sequence[int]],
) -> list[np.ndarray]:
    def look_up_totals(length: int) -> tuple[np.ndarray, list[np.ndarray]]:
        ranks = _dense_ranks(*sort_hashes(texts.keys(length))[1:])
        return (
            ranks,
            decode_cells(_get_response_cells(responses, length, "cell"), by_first=True)[
                0
            ],
        )

    ngram_ids, totals = look_up_totals(1)
    unigram_perplexities = texts.perplexities(
        _unigram_probabilities(totals.pop(), stats_by_length[1][_COUNT_STATS_SIZE:])[
            ngram_ids
        ]
    )
    probabilities = _unigram_probabilities(
        totals[0], stats_by_length[1][:_COUNT_STATS_SIZE]
    )[ngram_ids]
    for length in sorted(stats_by_length)[1:]:
        context_ids, context_totals, discounts = (
            np.roll(ngram_ids, 1),
            totals,
            _discount_table(stats_by_length[length]),
        )
        ngram_ids, totals = look_up_totals(length)
        for start in range(0, len(ngram_ids), _POSITIONS_PER_BATCH):
            batch = slice(start, start + _POSITIONS_PER_BATCH)
            predecessors, successor_delta, n2, n3_plus, excess = (
                values[context_ids[batch]].astype(float) for values in context_totals
            )
            n1 = predecessors + successor_delta - n2 - n3_plus
            counts = totals[0][ngram_ids[batch]]
            context_count = n1 + 2 * n2 + 3 * n3_plus + excess
            backoff_mass = (
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
            )
            mass = (
                counts
                - discounts[counts.clip(max=3)]
                + backoff_mass * probabilities[batch]
            )
            probabilities[batch] = np.where(
                context_count > 0, mass / context_count.clip(1), probabilities[batch]
            )
    return [texts.perplexities(probabilities), unigram_perplexities]


def _unigram_probabilities(
    counts: np.ndarray, count_stats: Sequence[int]
) -> np.ndarray:
    """Compute unigram probabilities, spreading the discounted mass evenly over known tokens and the unknown token."""
    (n1, n2, *higher_buckets, total), discounts = count_stats, _discount_table(
        count_stats
    )
    counts_of_counts = [n1, n2, sum(higher_buckets)]
    return (
        counts
        - discounts[counts.clip(max=3)]
        + discounts[1:] @ counts_of_counts / (sum(counts_of_counts) + 1)
    ) / total


def _discount_table(count_stats: Sequence[int]) -> np.ndarray:
    return np.array([0, *estimate_discounts(dict(enumerate(count_stats[:4], start=1)))])


def _get_response_cells(
    responses: pa.RecordBatch, length: int, column: str
) -> pa.Array:
    """Return ``column`` from the shard responses for a block's n-grams of this length, in key order."""
    matching = responses.select(["shard", column]).filter(
        responses["length"].to_numpy() == length
    )
    return matching.sort_by("shard")[column]


def _dense_ranks(order: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank (run index) of the key at each original position."""
    is_run_boundary = np.zeros(len(order), bool)
    ranks = np.empty(len(order), np.int64)
    is_run_boundary[runs[1:-1]] = True
    ranks[order] = np.cumsum(is_run_boundary)
    return ranks


def _run_sums(values: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Sum the values in each run. Like ``row_sums``, but faster for very short rows."""
    sums = np.zeros(len(values) + 1, np.int64)
    sums[1:] = values
    return np.diff(np.cumsum(sums, out=sums)[runs])
