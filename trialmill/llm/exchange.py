"""Join corpus-wide statistics to documents without exploding to one row per token.

Documents are partitioned into blocks of a few megabytes, and 64-bit keys into the same number of shards. A block
sends each shard one sorted array of its distinct keys and receives the values in the same order. A hot key is
therefore sent only once per block, and no task holds more than one block or one shard.

A ``prepare`` function takes a batch of documents. It returns the keys to look up, and a callback that builds
the output columns from one value per key. It is called twice and must return the same keys both times.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.llm.arrays import pack, run_offsets, unpack
from trialmill.llm.tasks import (
    Columns,
    as_batch,
    map_batches,
    map_groups,
    map_partitions,
    store,
)

PrepareFn = Callable[
    [pa.RecordBatch], tuple[np.ndarray, Callable[[np.ndarray], Columns]]
]

# Spark session settings. They affect the execution plan, never the results.
BLOCK_BYTES = "spark.trialmill.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20
BROADCAST_BYTES = "spark.trialmill.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

# The high bits of sorted keys form runs, which only compress when stored separately from the random low bits.
_ENTRIES_SCHEMA = "top_bits binary, other_bits binary, payload binary"
_MESSAGES_SCHEMA = f"shard int, block int, {_ENTRIES_SCHEMA}"
_MAX_TASKS = 200_000
_ROW_BYTES = 64
_SORTED_BATCHES, _ARRAY_KEYS = 64, 8192
# Size limit of a table shard as a multiple of the block size. Lookups need far fewer temporary arrays than text does.
_BLOCKS_PER_SHARD = 4
_NO_BLOCK = -1
_DOCUMENT_KEY = ("doc_id", "text_hash")


def with_corpus_counts(
    docs_df: DataFrame,
    prepare: PrepareFn,
    schema: str,
    unit: Sequence[str] = _DOCUMENT_KEY,
) -> DataFrame:
    """Count each key from ``prepare`` across the whole corpus and pass the counts to its callback.

    Rows with the same values in the ``unit`` columns share a block, so callers must bound the size of these groups.
    """
    blocks_df, n_partitions = _assign_blocks(docs_df, unit=unit)

    def sum_counts(messages: pa.RecordBatch) -> Columns:
        keys, offsets = _unpack_keys(messages)
        key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            key_indices, unpack(messages["payload"], np.uint32)[0]
        ).astype(np.int64)
        return messages["shard"], messages["block"], pack(totals[key_indices], offsets)

    responses_df = _build_responses(
        _build_requests(blocks_df, prepare, n_partitions, counted=True),
        sum_counts,
        n_partitions,
    )
    return _apply_responses(blocks_df, responses_df, np.int64, prepare, schema)


@dataclass(frozen=True)
class SortedHashTable:
    """A lookup table from 64-bit hashes to ``width`` doubles, stored as arrays sorted by hash."""

    arrays: DataFrame
    width: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        extract_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
        width: int,
    ) -> SortedHashTable:
        """Build a table from the keys and values that ``extract_entries`` returns per batch. Keys must be globally unique.

        Many batches are sorted together, so each array spans few shards and is later split into few messages.
        """

        def build_sorted_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            while batch_entries := list(
                map(extract_entries, islice(batches, _SORTED_BATCHES))
            ):
                sorted_entries = _sort_by_key(*map(np.concatenate, zip(*batch_entries)))
                for start in range(0, len(sorted_entries[0]), _ARRAY_KEYS):
                    keys, values = (
                        array[start : start + _ARRAY_KEYS] for array in sorted_entries
                    )
                    offsets = [0, len(keys)]
                    yield [len(keys)], *_pack_keys(keys, offsets), pack(
                        values.astype(np.float64), offsets
                    )

        return cls(
            store(
                map_partitions(
                    df, build_sorted_arrays, f"size bigint, {_ENTRIES_SCHEMA}"
                ),
                "hashes",
            ),
            width,
        )

    def apply(self, docs_df: DataFrame, prepare: PrepareFn, schema: str) -> DataFrame:
        """Look up each key from ``prepare`` and pass the values to its callback. Missing keys get zeros.

        The table is broadcast if its measured size is within the threshold. Otherwise keys are shuffled to its shards.
        """
        spark = docs_df.sparkSession
        value_dtype = np.dtype((np.float64, (self.width,)))
        table_bytes = (self.arrays.agg(F.sum("size")).first()[0] or 0) * (
            8 + value_dtype.itemsize
        )

        def unpack_entries(arrays: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            return _sort_by_key(
                _unpack_keys(arrays)[0], unpack(arrays["payload"], value_dtype)[0]
            )

        if table_bytes <= int(
            spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES))
        ):
            broadcast_table = spark.sparkContext.broadcast(
                unpack_entries(as_batch(self.arrays.toArrow()))
            )

            def lookup_batch(batch: pa.RecordBatch) -> Columns:
                keys, finalize = prepare(batch)
                return finalize(_lookup_values(*broadcast_table.value, keys))

            return map_batches(docs_df, lookup_batch, schema)

        def lookup_in_shard(messages: pa.RecordBatch) -> Columns:
            is_table_entry = messages["block"].to_numpy() == _NO_BLOCK
            requests = messages.filter(~is_table_entry)
            keys, offsets = _unpack_keys(requests)
            return (
                requests["shard"],
                requests["block"],
                pack(
                    _lookup_values(
                        *unpack_entries(messages.filter(is_table_entry)), keys
                    ),
                    offsets,
                ),
            )

        blocks_df, n_partitions = _assign_blocks(
            docs_df, table_bytes=table_bytes // _BLOCKS_PER_SHARD
        )
        entries_df = map_batches(
            self.arrays,
            lambda arrays: _route_to_shards(
                *unpack_entries(arrays), _NO_BLOCK, n_partitions
            ),
            _MESSAGES_SCHEMA,
        )
        responses_df = _build_responses(
            entries_df.union(
                _build_requests(blocks_df, prepare, n_partitions, counted=False)
            ),
            lookup_in_shard,
            n_partitions,
        )
        return _apply_responses(blocks_df, responses_df, value_dtype, prepare, schema)


def _assign_blocks(
    docs_df: DataFrame, table_bytes: int = 0, unit: Sequence[str] = _DOCUMENT_KEY
) -> tuple[DataFrame, int]:
    """Return the documents partitioned by a new ``block`` column, and the block count (also the shard count).

    Blocks are assigned by content hash, so a retried task sees the same rows and duplicate texts are spread out.
    """
    spark = docs_df.sparkSession
    docs_bytes = (
        docs_df.agg(F.sum(F.octet_length("text").cast("bigint") + _ROW_BYTES)).first()[
            0
        ]
        or 0
    )
    min_blocks = math.ceil(
        max(docs_bytes, table_bytes)
        / int(spark.conf.get(BLOCK_BYTES, str(DEFAULT_BLOCK_BYTES)))
    )
    n_partitions = max(min_blocks, spark.sparkContext.defaultParallelism)
    blocks_df = docs_df.withColumn(
        "block", F.pmod(F.xxhash64(*unit), F.lit(n_partitions)).cast("int")
    )
    return _repartition_evenly(blocks_df, "block", n_partitions), n_partitions


def _repartition_evenly(
    df: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    """Repartition directly by id to balance tasks. Hash partitioning so few distinct values would cause skew."""
    return df.repartitionById(min(n_partitions, _MAX_TASKS), partition_col)


def _build_requests(
    blocks_df: DataFrame, prepare: PrepareFn, n_shards: int, counted: bool
) -> DataFrame:
    def build_block_requests(block: pa.RecordBatch) -> Columns:
        keys, counts = np.unique(prepare(block)[0], return_counts=True)
        payload = counts.astype(np.uint32) if counted else np.zeros((len(keys), 0))
        return _route_to_shards(keys, payload, block["block"][0].as_py(), n_shards)

    return map_groups(blocks_df, ["block"], build_block_requests, _MESSAGES_SCHEMA)


def _route_to_shards(
    keys: np.ndarray, payload: np.ndarray, block_id: int, n_shards: int
) -> Columns:
    """Build one message per shard. Shards are range-partitioned by key, so sorted keys only need slicing."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )
    offsets = run_offsets(shard_ids)
    return (
        shard_ids[offsets[:-1]],
        np.full(len(offsets) - 1, block_id),
        *_pack_keys(keys, offsets),
        pack(payload, offsets),
    )


def _build_responses(
    messages_df: DataFrame,
    process_shard: Callable[[pa.RecordBatch], Columns],
    n_partitions: int,
) -> DataFrame:
    shards_df = _repartition_evenly(messages_df, "shard", n_partitions)
    return _repartition_evenly(
        map_groups(
            shards_df, ["shard"], process_shard, "shard int, block int, payload binary"
        ),
        "block",
        n_partitions,
    )


def _apply_responses(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    dtype: DTypeLike,
    prepare: PrepareFn,
    schema: str,
) -> DataFrame:
    def finalize_block(block: pa.RecordBatch, responses: pa.RecordBatch) -> Columns:
        keys, finalize = prepare(block)
        values, _ = unpack(responses.sort_by("shard")["payload"], dtype)
        return finalize(values[np.unique(keys, return_inverse=True)[1]])

    return map_groups(blocks_df, ["block"], finalize_block, schema, beside=responses_df)


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    key_parts = keys.astype("<u8").view("<u2").reshape(-1, 4)
    return pack(key_parts[:, 3], offsets), pack(key_parts[:, :3], offsets)


def _unpack_keys(entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    (high_bits, offsets), (low_bits, _) = (
        unpack(entries[name], "<u2") for name in ("top_bits", "other_bits")
    )
    return (
        np.column_stack([low_bits.reshape(-1, 3), high_bits]).view("<u8").ravel(),
        offsets,
    )


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order]


def _lookup_values(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return np.zeros((len(query_keys), values.shape[1]))
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where((keys[indices] == query_keys)[:, None], values[indices], 0.0)
