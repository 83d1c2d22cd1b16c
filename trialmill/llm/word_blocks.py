"""Tokenize a corpus once and store it in bucketed blocks, so statistics can be joined without shuffling the words."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialmill.llm.arrays import lengths_to_offsets
from trialmill.llm.exchange import BLOCK_BYTES, DEFAULT_BLOCK_BYTES
from trialmill.llm.number_cells import decode_cells, encode_cells
from trialmill.llm.tasks import Columns, map_partitions, sparing_disk
from trialmill.llm.words import TokenizedTexts, split_words
from trialmill.sources.scratch import bucketed_table

# Block size multiplier: dictionary-encoded words need far fewer temporary arrays than raw text does.
_TEXT_BLOCKS = 3
_ROW_BYTES = 256
_BLOCKS_PER_BUCKET, _MAX_BUCKETS = 3, 100_000


@dataclass(frozen=True)
class WordBlocks:
    """``rows`` is bucketed by ``block`` and holds ``vocabulary``, ``indices``, ``lengths`` and ``documents``.

    ``size`` is the corpus size measured in full blocks.
    """

    rows: DataFrame
    size: int
    n_buckets: int

    @property
    def documents(self) -> DataFrame:
        """One row per document, with its ``block``, position in the block (``place``) and metadata columns."""
        exploded_df = self.rows.select(
            "block", F.posexplode("documents").alias("place", "document")
        )
        return exploded_df.select("block", "place", "document.*")


@contextmanager
def word_blocks(
    docs: DataFrame,
    describe: Callable[[pa.RecordBatch, TokenizedTexts], Columns],
    schema: str,
) -> Iterator[WordBlocks]:
    """Tokenize ``text`` into a temporary table, with metadata columns from ``describe`` that match ``schema``."""
    spark = docs.sparkSession
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))
    block_bytes = _TEXT_BLOCKS * int(
        spark.conf.get(BLOCK_BYTES, str(DEFAULT_BLOCK_BYTES))
    )
    text_bytes = (
        docs.agg(F.sum(F.octet_length("text").cast("bigint") + _ROW_BYTES)).first()[0]
        or 1
    )
    n_blocks = math.ceil(text_bytes / block_bytes)
    n_buckets = min(
        max(n_blocks // _BLOCKS_PER_BUCKET, spark.sparkContext.defaultParallelism),
        2 * n_blocks,
        _MAX_BUCKETS,
    )

    def tokenize_next_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[TokenizedTexts, pa.Array]]:
        bytes_read = 0
        while bytes_read < block_bytes and (batch := next(batches, None)) is not None:
            bytes_read += batch["text"].nbytes + _ROW_BYTES * batch.num_rows
            words = split_words(batch["text"])
            columns = [
                pa.array(col, field.type)
                for col, field in zip(describe(batch, words), fields, strict=True)
            ]
            yield words, pa.StructArray.from_arrays(columns, fields=fields)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block_id = TaskContext.get().partitionId() << 32
        while parts := list(tokenize_next_block(batches)):
            words, metadata = zip(*parts)
            yield [block_id], *_pack_words(words), _to_single_list_array(
                pa.concat_arrays(metadata)
            )
            block_id += 1

    block_schema = f"block bigint, vocabulary string, indices binary, lengths binary, documents array<struct<{schema}>>"
    with bucketed_table(spark, block_schema, "block", n_buckets) as table:
        with sparing_disk(spark):
            map_partitions(docs, build_blocks, block_schema).write.insertInto(table)
        yield WordBlocks(spark.table(table), n_blocks, n_buckets)


def unpack_words(block: pa.RecordBatch) -> TokenizedTexts:
    """Decode one row of ``WordBlocks.rows`` into tokenized texts."""
    ((indices,), _), ((lengths,), _) = decode_cells(block["indices"]), decode_cells(
        block["lengths"]
    )
    vocabulary = (
        pc.split_pattern(block["vocabulary"], " ").flatten()
        if len(indices)
        else pa.array([], pa.string())
    )
    return TokenizedTexts(vocabulary, indices, lengths_to_offsets(lengths))


def _pack_words(parts: Sequence[TokenizedTexts]) -> Columns:
    """Dictionary-encode words by descending frequency, then by value, so ids and vocabulary both compress well."""
    merged = pc.dictionary_encode(pa.concat_arrays([part.distinct for part in parts]))
    starts = lengths_to_offsets([len(part.distinct) for part in parts])
    indices = np.concatenate(
        [
            merged.indices.to_numpy()[start:][part.indices]
            for part, start in zip(parts, starts)
        ]
    )
    frequencies = pa.table({"uses": np.bincount(indices), "word": merged.dictionary})
    order = pc.sort_indices(
        frequencies, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    ids_and_lengths = ranks[indices], np.concatenate([part.counts for part in parts])
    vocabulary = pc.binary_join(
        _to_single_list_array(merged.dictionary.take(order).cast(pa.string())), " "
    )
    return vocabulary, *[
        encode_cells([values], [0, len(values)]) for values in ids_and_lengths
    ]


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
