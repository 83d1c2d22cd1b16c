"""Named queries that each apply one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialmill.llm.classifier import Classifier
from trialmill.llm.decontamination import find_leaks
from trialmill.llm.encoding import EncodingConfig, resolve_tokenizer_path
from trialmill.llm.extraction import extract_main_text
from trialmill.llm.fill_in_middle import apply_fim, restore_texts
from trialmill.llm.importance import rank_by_importance
from trialmill.llm.licenses import scan_licenses
from trialmill.llm.likelihood import score_documents
from trialmill.llm.near_duplicates import cluster_duplicates
from trialmill.llm.packing import chunk_documents, pack_chunks
from trialmill.llm.quality import assess_quality
from trialmill.llm.token_counts import count_tokens
from trialmill.llm.token_files import read_token_files, write_token_files
from trialmill.llm.warc import read_archives, write_archives
from trialmill.sources.scratch import new_scratch_path

# Vocabulary files, relative to ``TOKENIZER_DIR``.
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_id_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the documents to token files, read them back, and return each document's offset, length and checksum."""
    target = target or new_scratch_path(spark, "tokens")
    encoding = EncodingConfig(resolve_tokenizer_path(BYTE_BPE), end_id=0)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), target, encoding)
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that appear in each document, verbatim or lightly edited."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).drop("text_hash")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each document with its exact duplicates and near-duplicates."""
    return cluster_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's highest-scoring subword segmentation."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), resolve_tokenizer_path(PIECES)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return each chunk's position and checksum."""
    return build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return the sequence packing layout for ``docs``, with each chunk's token ids replaced by a checksum."""
    chunks = chunk_documents(
        docs,
        EncodingConfig(resolve_tokenizer_path(WORD_BPE), end_id=1),
        SEQUENCE_LENGTH,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a subword model, holding out one seventh of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECES),
        is_held_out,
    )


def warc_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each record's metadata."""
    target = target or new_scratch_path(spark, "warc")
    write_archives(read_corpus_table(spark, data_dir, "pages"), target)
    return read_archives(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the heuristic rules and its language's perplexity bounds."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_removed_chars")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the documents and return digests of the output and restored texts."""
    metadata_columns = (
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
    )
    return restore_texts(
        apply_fim(read_corpus_table(spark, data_dir, "documents")),
        keep=metadata_columns,
    ).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier, holding out one third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = Classifier.fit(
        docs,
        labels.filter(~is_held_out).select("doc_id", F.col("quality").alias("label")),
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "margin"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark, then draw and rank a 10% weighted sample."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(docs, benchmark).drop("text_hash")
