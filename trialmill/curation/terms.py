"""Resolve, apply, extend and generate the dictionary of condition terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.functions.text import empty_to_null, fold, keep_alphanumeric
from trialmill.loading.dimension import add_canonical_ids, remap_links
from trialmill.model import CONDITIONS_SCHEMA
from trialmill.operators.columns import conform_to_schema
from trialmill.operators.dedup import keep_first
from trialmill.operators.edit_distance import find_fuzzy_matches
from trialmill.operators.graph import follow_chains
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Snapshot, open_store

CORRECTIONS = "condition_corrections"


def resolve_chains(terms: DataFrame) -> DataFrame:
    """Follow each term's replacement chain and classify it as ``valid``, ``resolved``, ``dead_end`` or ``loop``."""
    chains = follow_chains(terms.select("term", "replaced_by").toDF("node", "target"))
    outcome = (
        F.when(F.col("hops") == 0, "valid")
        .when(F.col("hops") > 0, "resolved")
        .otherwise(F.col("outcome"))
    )
    return chains.select(
        F.col("node").alias("term"),
        outcome.alias("outcome"),
        F.col("root").alias("final_term"),
        F.col("hops").cast("int"),
    )


def standardize_terms(df: DataFrame, column: str, terms: DataFrame) -> DataFrame:
    """Add the ``standard_name`` of ``column`` and a ``verdict``: valid, corrected, unresolved or unknown."""
    outcome = F.col("outcome")
    verdict = (
        F.when(outcome.isNull(), "unknown")
        .when(outcome == "valid", "valid")
        .when(outcome == "resolved", "corrected")
        .otherwise("unresolved")
    )
    return (
        df.withColumn("term", fold(column))
        .join(resolve_chains(terms), "term", "left")
        .select(
            *df.columns,
            verdict.alias("verdict"),
            F.coalesce("final_term", "term").alias("standard_name"),
        )
    )


def standardize_conditions(
    conditions: DataFrame, links: DataFrame, terms: DataFrame, target: str
) -> Snapshot:
    """Publish conditions deduplicated by standard name, the remapped links, and ``condition_corrections``.

    The lowest id of each standard name is canonical. The corrections map every old id to that ``kept_id``.
    """
    standardized = standardize_terms(
        conditions.withColumnRenamed("condition_name", "written_name"),
        "written_name",
        terms,
    )
    renamed = materialize(
        standardized.withColumnRenamed("standard_name", "condition_name"),
        "standard-names",
    )
    draft = open_store(conditions.sparkSession, target).edit()
    corrections = draft.write(CORRECTIONS, add_canonical_ids(renamed))
    canonical_conditions = conform_to_schema(
        corrections.filter(F.col("id") == F.col("kept_id")), CONDITIONS_SCHEMA
    )
    draft.write_all(
        {
            "conditions": canonical_conditions,
            "study_conditions": remap_links(links, corrections),
        }
    )
    return draft.commit()


def summarize_corrections(standardized: Snapshot, old_links: DataFrame) -> DataFrame:
    """Return each original condition with its verdict and its study counts before and after standardization."""
    counts_before = old_links.groupBy(F.col("condition_id").alias("id")).agg(
        F.count("*").alias("studies_before")
    )
    grouped_links = standardized.table("study_conditions").groupBy(
        F.col("condition_id").alias("kept_id")
    )
    joined = salted_join(
        standardized.table(CORRECTIONS),
        grouped_links.agg(F.count("*").alias("studies_after")),
        ["kept_id"],
        ["id"],
        "left",
    )
    return (
        joined.join(counts_before, "id", "left")
        .select(
            "id",
            "written_name",
            "verdict",
            "condition_name",
            "studies_before",
            "studies_after",
        )
        .toDF(
            "id",
            "condition_name",
            "verdict",
            "standard_name",
            "studies_before",
            "studies_after",
        )
        .fillna(0)
    )


def suggest_corrections(
    conditions: DataFrame, terms: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each name not in the dictionary, count the valid terms within ``max_distance`` and suggest the nearest."""
    names = conditions.select(fold("condition_name").alias("text")).distinct()
    unknown_names = materialize(
        names.join(terms, F.col("text") == F.col("term"), "left_anti"), "unknown-names"
    )
    matches = find_fuzzy_matches(
        unknown_names, terms.filter(F.isnull("replaced_by")), max_distance
    )
    best_matches = keep_first(
        matches, ["text"], ["distance", "term"], candidates=F.count("*")
    )
    return (
        unknown_names.join(best_matches, "text", "left")
        .select("text", F.coalesce("candidates", F.lit(0)), "term", "distance")
        .toDF("condition_name", "candidates", "suggestion", "distance")
    )


def draft_dictionary(mentions: DataFrame) -> DataFrame:
    """Map names that differ only in spacing or punctuation to their most frequent spelling."""
    mention_counts = mentions.groupBy(F.col("condition_name").alias("term")).agg(
        F.count("*").alias("mentions")
    )
    match_key = F.coalesce(empty_to_null(keep_alphanumeric("term")), "term")
    terms = materialize(mention_counts.withColumn("core", match_key), "terms")
    groups = terms.groupBy("core").agg(
        F.min_by("term", F.struct(-F.col("mentions"), "term")).alias("preferred"),
        F.count("*").alias("spellings"),
    )
    return salted_join(terms, groups, ["core"], ["term"]).select(
        "term",
        F.nullif(F.col("preferred"), F.col("term")).alias("replaced_by"),
        "mentions",
        "spellings",
    )
