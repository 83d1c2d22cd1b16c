"""Build packed training sequences from raw documents: quality filtering, deduplication, decontamination, packing.

Each stage takes a Spark session, the previous stage's output, and the data directory. The three filter stages
return input rows unchanged, with all columns. The quality filter drops null and empty texts, repeated rows count
as duplicates, null ids and languages pass through, and empty input produces empty output. Deduplication keeps
the lowest id. Very long texts are evaluated without truncation, and packing splits them into several chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialmill.llm.decontamination import drop_contaminated
from trialmill.llm.near_duplicates import drop_near_duplicates
from trialmill.llm.quality import drop_low_quality
from trialmill.llm.queries import build_packing_layout, read_corpus_table
from trialmill.llm.tasks import store
from trialmill.sources.store import open_store, publish


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the heuristic rules or fall outside their language's perplexity range."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Outputs are written to scratch space, or published to the store at ``target`` if given. With a store, an
    interrupted run resumes after its last completed stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    snapshot = open_store(spark, target) if target else None
    if snapshot and snapshot.notes.get("source", sf_dir) != sf_dir:
        raise ValueError(f"{target} holds the results for {snapshot.notes['source']}")
    for name, stage in STAGES:
        if snapshot and name not in snapshot.names:
            snapshot = publish(
                target, {name: stage(spark, docs, sf_dir)}, source=sf_dir
            )
        docs = (
            snapshot.table(name)
            if snapshot
            else store(stage(spark, docs, sf_dir), name)
        )
    return docs
