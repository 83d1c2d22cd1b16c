"""Storage of a corpus as one array of token ids in ``doc_id`` order, sharded for parallel reads and writes.

Each shard has two files. ``NAME.ids`` contains only the little-endian token ids, so a trainer can memory-map it.
``NAME.index`` contains a header followed by the document offsets and document ids, both Elias-Fano encoded.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialmill.llm import files
from trialmill.llm.arrays import lengths_to_offsets, pack, run_offsets
from trialmill.llm.documents import select_texts
from trialmill.llm.elias_fano import EliasFano
from trialmill.llm.encoding import EncodeFn, EncodingConfig
from trialmill.llm.tasks import BATCH_BYTES, Columns, map_partitions
from trialmill.sources.files import Folder

# Header fields: magic bytes, bytes per token id, number of null document ids, minimum document id.
_HEADER = struct.Struct("<8sBIq")
_MAGIC = b"TOKIDX01"
_DOCUMENTS_PER_READ = 1 << 14


def write_token_files(
    docs: DataFrame, output_dir: str, encoding: EncodingConfig, shard_ids: int = 1 << 27
) -> DataFrame:
    """Tokenize every document, write the token ids to a new ``output_dir``, and return one row per shard.

    A null or empty text encodes to just the end-of-text id. Texts are never split across shards, and a shard is
    closed once it has at least ``shard_ids`` tokens. Every row is written: null document ids sort first, and ties
    are broken by text hash. Empty input produces no shards. Other columns are ignored.
    """
    output_dir = files.require_empty_folder(docs.sparkSession, output_dir)
    encode = encoding.for_tasks(docs.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_index, first_batch in enumerate(batches):
            shard_name = files.task_file_name("tokens", shard_index)
            n_docs, n_tokens = _write_shard(
                f"{output_dir}/{shard_name}",
                chain([first_batch], batches),
                encode,
                shard_ids,
            )
            yield [shard_name], [n_docs], [n_tokens]

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    return files.write_manifest(
        map_partitions(
            sorted_docs, write_partition, "shard string, n_docs bigint, n_ids bigint"
        ),
        output_dir,
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every document in ``input_dir`` as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column with four little-endian bytes per token id.
    """
    input_dir = Folder(spark, input_dir).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, offsets, token_ids in TokenShard(
                f"{input_dir}/{row['shard']}"
            ).scan():
                yield doc_ids, row["start"] + offsets[:-1], np.diff(offsets), pack(
                    token_ids.astype("<u4"), offsets - offsets[0]
                )

    # An unpartitioned window is safe here because there is only one row per shard.
    start_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shards = files.read_manifest(spark, input_dir).select(
        "shard", start_offset.alias("start")
    )
    repartitioned = shards.repartition(max(shards.count(), 1))
    return map_partitions(
        repartitioned,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenShard:
    """Random-access reader for one shard's documents. ``path_prefix`` is its file path without the extension."""

    def __init__(self, path_prefix: str) -> None:
        self._ids = f"{path_prefix}.ids"
        with files.open_file(f"{path_prefix}.index") as index_file:
            magic, bytes_per_id, self._without_id, self._lowest_id = _HEADER.unpack(
                index_file.read(_HEADER.size)
            )
            if magic != _MAGIC:
                raise ValueError(f"{path_prefix}.index is not a token index")
            self._bounds = EliasFano.read(index_file)
            self._doc_ids = EliasFano.read(index_file)
        self._dtype = np.dtype(f"<u{bytes_per_id}")

    def __len__(self) -> int:
        return self._bounds.size - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index ``number`` in the shard."""
        return self._read(*self._bounds.select([number, number + 1]).tolist())

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the ``doc_id`` of the document at each of ``indices``."""
        has_id = indices >= self._without_id
        doc_ids = np.zeros(len(indices), np.int64)
        doc_ids[has_id] = (
            self._doc_ids.select(indices[has_id] - self._without_id).view(np.int64)
            + self._lowest_id
        )
        return pa.array(doc_ids, mask=~has_id)

    def scan(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in batches of (document ids, offsets within the shard, token ids)."""
        for first_index in range(0, len(self), _DOCUMENTS_PER_READ):
            indices = np.arange(
                first_index, min(first_index + _DOCUMENTS_PER_READ, len(self)) + 1
            )
            offsets = self._bounds.select(indices).astype(np.int64)
            for start, end in pairwise(
                run_offsets(offsets[1:] * self._dtype.itemsize // BATCH_BYTES)
            ):
                yield self.doc_ids(indices[start:end]), offsets[
                    start : end + 1
                ], self._read(offsets[start], offsets[end])

    def _read(self, start: int, end: int) -> np.ndarray:
        with files.open_file(self._ids) as stream:
            data = stream.read_at(
                (end - start) * self._dtype.itemsize, start * self._dtype.itemsize
            )
        return np.frombuffer(data, self._dtype, end - start)


def _write_shard(
    path_prefix: str,
    batches: Iterable[pa.RecordBatch],
    encode: EncodeFn,
    target_tokens: int,
) -> tuple[int, int]:
    """Write batches until the shard reaches ``target_tokens``, and return its document and token counts."""
    lengths, doc_ids, n_tokens = [], [], 0
    with files.create_file(f"{path_prefix}.ids") as stream:
        for batch in batches:
            token_ids, offsets = encode(batch["text"])
            stream.write(token_ids)
            lengths.append(np.diff(offsets))
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            if (n_tokens := n_tokens + len(token_ids)) >= target_tokens:
                break
    lengths = np.concatenate(lengths)
    doc_ids = np.concatenate(doc_ids)
    min_doc_id = doc_ids[0] if len(doc_ids) else 0
    with files.create_file(f"{path_prefix}.index") as index_file:
        index_file.write(
            _HEADER.pack(
                _MAGIC, token_ids.itemsize, len(lengths) - len(doc_ids), min_doc_id
            )
        )
        index_file.write(EliasFano.encode(lengths_to_offsets(lengths)).to_bytes())
        index_file.write(
            EliasFano.encode((doc_ids - min_doc_id).view(np.uint64)).to_bytes()
        )
    return len(lengths), n_tokens
