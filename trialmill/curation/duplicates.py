"""Detect and deduplicate studies that were registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.studies import title_words
from trialmill.functions.text import digest, empty_to_null, fold
from trialmill.model import DESCRIPTIVE_COLUMNS, DUPLICATE_KEY
from trialmill.operators.dedup import keep_first, find_duplicate_keys
from trialmill.operators.graph import connected_components
from trialmill.operators.ordering import sequence_within_groups
from trialmill.operators.set_similarity import find_similar_sets
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize

SURVIVOR_RULES = ("oldest", "newest", "most_complete")


def deduplicate(studies: DataFrame, rule: str) -> DataFrame:
    """Keep one study per title and organisation, selected by the survivorship ``rule``."""
    return keep_first(studies, DUPLICATE_KEY, _survivor_order(rule)).select(
        *studies.columns
    )


def summarize_survivors(studies: DataFrame) -> DataFrame:
    """Return the surviving study and the ``dropped`` count for each duplicate group and survivorship rule."""
    survivor_exprs = [
        F.min_by(
            F.struct(F.lit(rule).alias("rule"), "study_key", "start_date"),
            F.struct(*_survivor_order(rule)),
        )
        for rule in SURVIVOR_RULES
    ]
    return (
        find_duplicate_keys(studies, DUPLICATE_KEY, picks=F.array(*survivor_exprs))
        .select(*DUPLICATE_KEY, "count", F.inline("picks"))
        .select(
            "rule",
            "study_key",
            *DUPLICATE_KEY,
            "start_date",
            (F.col("count") - 1).alias("dropped"),
        )
    )


def number_versions(studies: DataFrame) -> DataFrame:
    """Number the registrations of each title and organisation by start date, with nulls last."""
    registrations = studies.select(
        "study_key",
        *DUPLICATE_KEY,
        "start_date",
        F.isnull("start_date").alias("undated"),
    )
    order_by = ["undated", "start_date", "study_key"]
    return sequence_within_groups(
        registrations, DUPLICATE_KEY, order_by, carry=["study_key", "start_date"]
    ).select(
        "study_key",
        F.col("first.study_key").alias("first_study_key"),
        F.col("position").cast("int").alias("version_no"),
        F.col("group_size").alias("versions"),
        "start_date",
        F.datediff("start_date", "previous.start_date").alias("days_since_previous"),
    )


def duplicate_clusters(studies: DataFrame) -> DataFrame:
    """Cluster each organisation's studies that are transitively linked by equal brief titles or equal full titles.

    Studies that share a title collapse into one node, identified by their lowest key, so duplicates add no edges.
    A study forms an edge when its brief title and full title map to two different nodes.
    """
    organization = empty_to_null(fold("org_name"))
    title_keys = [
        digest(F.lit(name), organization, empty_to_null(fold(name)))
        for name in ("brief_title", "full_title")
    ]
    study_titles = materialize(
        studies.select(
            "study_key", F.explode(F.array(*title_keys)).alias("title")
        ).dropna(),
        "titles",
    )
    duplicate_titles = find_duplicate_keys(
        study_titles, ["title"], node=F.min("study_key")
    )
    edges = salted_join(
        study_titles, duplicate_titles, ["title"], ["study_key"]
    ).groupBy("study_key")
    edges = materialize(
        edges.agg(F.min("node").alias("a"), F.max("node").alias("b")), "title-links"
    )

    components = connected_components(edges).withColumnRenamed("node", "a")
    members = edges.join(components, "a", "left").select(
        "study_key", F.coalesce("component", "a").alias("cluster")
    )
    clusters = members.groupBy("cluster").agg(
        F.min("study_key").alias("lowest"), F.count("*").alias("size")
    )
    clustered = salted_join(members, clusters, ["cluster"], ["study_key"])
    return studies.join(clustered, "study_key", "left").select(
        "study_key",
        F.coalesce("lowest", "study_key").alias("cluster_key"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def similar_titles(studies: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs of studies within an organisation that share at least ``threshold`` of their title words."""
    tokenized = studies.select("study_key", "org_name", title_words()).toDF(
        "id", "scope", "words"
    )
    return find_similar_sets(tokenized, threshold).toDF(
        "study_key_a", "study_key_b", "similarity"
    )


def _survivor_order(rule: str) -> list[Column]:
    is_undated = F.isnull("start_date")
    start_day = F.unix_date("start_date")
    if rule == "oldest":
        return [is_undated, start_day, F.col("study_key")]
    if rule == "newest":
        return [is_undated, -start_day, F.col("study_key")]
    if rule == "most_complete":
        return [
            sum(
                F.isnull(name).cast("int")
                for name in (*DESCRIPTIVE_COLUMNS, "enrollment")
            ),
            F.col("study_key"),
        ]
    raise ValueError(f"the rule must be one of {SURVIVOR_RULES}, not {rule!r}")
