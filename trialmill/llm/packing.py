"""Pack documents into training sequences by best-fit decreasing, splitting only those that exceed the capacity.

Chunks of equal length are interchangeable, so the packing plan for a corpus depends only on its histogram of chunk
lengths. The plan's size is bounded by the capacity, not by the corpus. Spark then numbers the chunks by descending
length and looks up each one's position in the plan. The result matches a single sequential run over all chunks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
)
from trialmill.llm.documents import select_texts
from trialmill.llm.encoding import EncodingConfig
from trialmill.llm.tasks import Columns, map_batches, store
from trialmill.operators.ordering import number_rows


def chunk_documents(
    docs: DataFrame, encoding: EncodingConfig, capacity: int
) -> DataFrame:
    """Tokenize each document and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` in the document, ``length`` and ``ids`` (binary,
    four little-endian bytes per token id). A null or empty text yields only the end token. Every row is treated as
    a document, even with a null or duplicate id. Other columns are ignored.
    """
    encode = encoding.for_tasks(docs.sparkSession)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encode(batch["text"])
        n_chunks = -(-np.diff(offsets) // capacity)
        doc_index = offsets_to_row_indices(lengths_to_offsets(n_chunks))
        chunk_index = concat_ranges(np.zeros_like(n_chunks), n_chunks)
        bounds = np.append(offsets[doc_index] + chunk_index * capacity, len(ids))
        return (
            batch["doc_id"].take(doc_index),
            chunk_index,
            chunk_index * capacity,
            np.diff(bounds),
            pack(ids.astype("<u4"), bounds),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_texts(docs).drop("text_hash"), chunk_batch, schema)


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in it, replacing columns with those names.

    Only ``length`` is required. Values outside 1 to ``capacity``, or nulls, raise ``ValueError``. Sequences have no
    gaps. Rows of equal length are ordered by a hash of their columns. Empty input produces no sequences.
    """
    chunks = chunks.drop("sequence_id", "offset")
    sort_keys = {
        "slack": capacity - F.col("length"),
        "tie": F.xxhash64("*"),
        "serial": F.monotonically_increasing_id(),
    }
    keyed_df = store(
        chunks.select(
            F.struct("*").alias("row"),
            *[key.alias(name) for name, key in sort_keys.items()],
        ),
        "pieces",
    )
    valid_length = F.when(F.col("row.length").between(1, capacity), F.col("row.length"))
    counts = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = chunks.sparkSession.sparkContext.broadcast(plan_best_fit(counts, capacity))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_position(row_numbers: pa.Array) -> pa.Array:
        row_numbers = row_numbers.to_numpy()
        step = plan.value[
            np.searchsorted(plan.value[:, 0], row_numbers, side="right") - 1
        ]
        first_chunk, first_bin, per_bin, used, size = step.T
        bin_offset, slot = np.divmod(row_numbers - first_chunk, per_bin)
        return pa.StructArray.from_arrays(
            [first_bin + bin_offset, used + slot * size], ["sequence_id", "offset"]
        )

    packed_df = number_rows(keyed_df, list(sort_keys), "number", start=0).select(
        "row", lookup_position("number").alias("place")
    )
    return packed_df.select("row.*", "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ordered ``doc_ids`` and ``offsets`` of its chunks."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Plan best-fit decreasing bin packing for ``counts[length]`` chunks of each length, numbered longest first.

    Each result row fills consecutive bins identically: (first chunk, first bin, chunks per bin, space already
    used, length). A bin that receives a chunk remains the best fit while another fits, followed by bins that had the
    same free space, so one search covers them all. Each length adds at most three runs of equally full bins.
    """
    bins = OpenBins(capacity)
    steps = []
    n_chunks = 0
    n_bins = 0
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            if (free_space := bins.tightest(length)) is None:
                free_space = capacity
                n_new_bins = -(-remaining // (capacity // length))
                bins.add(free_space, range(n_bins, n_bins := n_bins + n_new_bins))
            run = bins.take(free_space)
            per_bin = min(free_space // length, remaining)
            filled = run[: remaining // per_bin]
            bins.add(free_space, run[len(filled) :])
            bins.add(free_space - per_bin * length, filled)
            steps.append(
                (n_chunks, filled.start, per_bin, capacity - free_space, length)
            )
            n_chunks = n_chunks + per_bin * len(filled)
            remaining = remaining - per_bin * len(filled)
    return np.array(steps, np.int64).reshape(-1, 5)


class OpenBins:
    """Runs of consecutive bins indexed by free space, with a segment tree of the maximum free space in each range."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None if no bin fits, in one tree descent."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def add(self, free_space: int, run: range) -> None:
        """Add a run of bins with the given free space. Full bins are not tracked."""
        if free_space and run:
            self._runs[free_space].append(run)
            self._refresh(free_space)

    def take(self, free_space: int) -> range:
        """Remove and return a run of bins with the given free space."""
        run = self._runs[free_space].pop()
        self._refresh(free_space)
        return run

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
