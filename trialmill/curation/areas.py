"""Cluster the long tail of free-text conditions into a small number of research areas for reporting.

1. Names that differ only in punctuation map to one topic, and rare misspellings map to a far more frequent name.
2. Topics are connected by edges for shared studies, words and medical suffixes. Edge weight decreases as more
   topics share the feature, so long lists and words such as "disease" matter only when there is no other signal.
   Topics that differ by a local edit get the heaviest edges, but keep their own names and counts.
3. Topics are merged along their heaviest edges until each cluster reaches its minimum share of all links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialmill.curation.spelling import (
    DESIGNATOR,
    differ_by_local_edit,
    resolve_misspellings,
    find_similar_spellings,
)
from trialmill.functions.text import APOSTROPHE, empty_to_null, without_accents, words
from trialmill.model import Warehouse
from trialmill.operators.graph import grow_clusters
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_counts,
)

# Fallback area for topics that are not connected to enough other topics.
UNGROUPED = "other conditions"

# Suffixes that indicate the disease type: pain, blood, inflammation, tumour, process, disorder, growth, nutrition.
MEDICAL_SUFFIXES = ("algia", "emia", "itis", "oma", "osis", "pathy", "plasia", "trophy")

# Words that only qualify a disease. Splitting on commas turns them into standalone names, as in "diabetes, type 2".
QUALIFIERS = """acquired acute adult advanced benign childhood chronic congenital diffuse early familial focal grade
    hereditary idiopathic infantile juvenile late malignant metastatic mild moderate non onset pediatric primary
    recurrent refractory relapsed seasonal secondary severe stage type unspecified""".split()

# A name is only treated as a misspelling of another that has at least this many times as many studies.
MISSPELLING_RATIO = 10

_NAMES_IN_LABEL = 3

# Weights are scaled to integers so that their sums, and hence the areas, do not depend on row order.
_EDGE_WEIGHT_SCALE = 1_000_000


def research_areas(
    warehouse: Warehouse, max_areas: int = 200, min_area_mass: int = 50
) -> DataFrame:
    """Return one row per ``condition_name`` with its ``topic``, ``number_of_studies`` and research area.

    An area's mass is its name count plus its link count. Each area needs at least ``1 / max_areas`` of the total
    mass, so there are at most ``max_areas`` besides ``UNGROUPED``. It also needs at least ``min_area_mass``, which
    prevents a small warehouse from getting one area per topic. ``area_id`` ranks areas by descending study count,
    ``area_name`` lists the top disease topics, and ``area_conditions`` and ``area_studies`` give the size.
    """
    valid_links = warehouse.named_links().join(
        warehouse.studies.select("study_key"), "study_key"
    )
    links = materialize(valid_links.distinct(), "named-links")
    names, similar_pairs = _with_topics(warehouse.conditions, links)
    names, totals = materialize_with_counts(names, "topics", mass=F.sum(_node_weight()))
    topics, study_topics = materialize_all(
        topics=names.groupBy("topic").agg(F.sum(_node_weight()).alias("mass")),
        members=links.join(names, "condition_name")
        .select("study_key", "topic")
        .distinct(),
    )
    study_edges, word_edges = materialize_all(
        studies=_build_cooccurrence_edges(study_topics, topics),
        words=_build_shared_word_edges(topics),
    )

    nodes = topics.toDF("node", "mass").union(
        word_edges.select("b", F.lit(1)).distinct()
    )
    min_mass = max(totals["mass"] / max_areas, min_area_mass)
    edges = study_edges.union(word_edges).union(
        _build_spelling_edges(similar_pairs, topics)
    )
    clusters = materialize(
        grow_clusters(nodes, edges, min_mass).withColumnRenamed("node", "topic"),
        "clusters",
    )
    eligible_topics = clusters.join(topics, "topic", "left_semi").filter(
        (F.col("mass") >= min_mass) & _is_disease_topic()
    )
    areas = eligible_topics.select(
        "component", F.col("component").alias("area")
    ).distinct()
    topic_areas = (
        clusters.join(F.broadcast(areas), "component", "left")
        .select("topic", "area")
        .fillna("")
    )
    assignments = materialize(names.join(topic_areas, "topic"), "placed-names")
    return assignments.join(
        F.broadcast(_describe_areas(assignments, links)), "area"
    ).select(
        "condition_name",
        "topic",
        "number_of_studies",
        "area_id",
        "area_name",
        "area_conditions",
        "area_studies",
    )


def _node_weight() -> Column:
    """Return a name's study count plus one, so that unused names have a non-zero weight."""
    return F.col("number_of_studies") + 1


def _with_topics(
    conditions: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the names with ``number_of_studies`` and a normalized ``topic``, and the pairs of similar spellings."""
    normalized_name = F.array_join(
        words(F.regexp_replace(without_accents("condition_name"), APOSTROPHE, "")), " "
    )
    name_counts = (
        links.unionByName(conditions.select("condition_name"), allowMissingColumns=True)
        .groupBy("condition_name")
        .agg(F.count("study_key").alias("number_of_studies"))
        .withColumn("text", F.coalesce(empty_to_null(normalized_name), F.lit("?")))
    )
    names, spellings = materialize_all(
        names=name_counts,
        texts=name_counts.groupBy("text").agg(F.sum(_node_weight()).alias("uses")),
    )
    similar_pairs = find_similar_spellings(spellings)
    topics = resolve_misspellings(
        spellings, similar_pairs, MISSPELLING_RATIO
    ).withColumnRenamed("meant", "topic")
    return names.join(topics, "text").drop("text"), similar_pairs


def _is_disease_topic() -> Column:
    return F.exists(
        words(F.regexp_replace("topic", DESIGNATOR, " ")),
        lambda word: ~word.isin(QUALIFIERS),
    )


def _build_spelling_edges(similar_pairs: DataFrame, topics: DataFrame) -> DataFrame:
    """Connect topics that differ by a local edit, weighted by a multiple of the more frequent topic's usage count."""
    weight = (MISSPELLING_RATIO * _EDGE_WEIGHT_SCALE * F.col("term_uses")).alias(
        "weight"
    )
    edges = (
        similar_pairs.filter(differ_by_local_edit("text", "term"))
        .select("text", "term", weight)
        .toDF("a", "b", "weight")
    )
    for endpoint in "ab":
        edges = edges.join(topics.toDF(endpoint, "mass"), endpoint, "left_semi")
    return edges.select("a", "b", "weight")


def _build_cooccurrence_edges(study_topics: DataFrame, topics: DataFrame) -> DataFrame:
    """Connect a study's topics to its most specific (least studied) topic, giving n - 1 edges for n topics."""
    most_specific = F.min_by("topic", F.struct("mass", "topic")).alias("b")
    studies = (
        study_topics.join(topics, "topic")
        .groupBy("study_key")
        .agg(most_specific, _edge_weight())
        .dropna()
    )
    edges = salted_join(study_topics, studies, ["study_key"], ["topic"])
    return edges.filter(F.col("topic") != F.col("b")).select(
        F.col("topic").alias("a"), "b", "weight"
    )


def _build_shared_word_edges(topics: DataFrame) -> DataFrame:
    """Connect each topic to an auxiliary node for every word and suffix that it shares with other topics."""
    suffixes = F.regexp_extract_all(
        "topic", F.lit(rf"\B({'|'.join(MEDICAL_SUFFIXES)})\b")
    )
    terms = topics.select(
        "topic", F.explode(F.array_union(F.split("topic", " "), suffixes)).alias("term")
    )
    edges = terms.select("topic", F.concat(F.lit("#"), "term")).toDF("a", "b")
    return salted_join(
        edges, edges.groupBy("b").agg(_edge_weight()).dropna(), ["b"], ["a"]
    ).select("a", "b", "weight")


def _edge_weight() -> Column:
    """Return an aggregate expression for the weight of each edge in a group, or null for a single-row group."""
    return F.ceil(F.try_divide(F.lit(_EDGE_WEIGHT_SCALE), F.count("*") - 1)).alias(
        "weight"
    )


def _describe_areas(assignments: DataFrame, links: DataFrame) -> DataFrame:
    topics = (
        assignments.filter(_is_disease_topic())
        .groupBy("area", "topic")
        .agg(F.sum(_node_weight()).alias("mass"))
    )
    rank = F.row_number().over(
        Window.partitionBy("area").orderBy(F.desc("mass"), "topic")
    )
    top_topics = topics.withColumn("place", rank).filter(
        F.col("place") <= _NAMES_IN_LABEL
    )
    label = F.array_join(F.sort_array(F.collect_list("leader"))["topic"], " / ")
    return (
        links.join(assignments, "condition_name")
        .select("area", "study_key")
        .distinct()
        .unionByName(
            assignments.select("area", "condition_name"), allowMissingColumns=True
        )
        .unionByName(
            top_topics.select("area", F.struct("place", "topic").alias("leader")),
            allowMissingColumns=True,
        )
        .groupBy("area")
        .agg(
            F.when(F.col("area") == "", UNGROUPED).otherwise(label).alias("area_name"),
            F.count("condition_name").alias("area_conditions"),
            F.count("study_key").alias("area_studies"),
        )
        .withColumn(
            "area_id",
            F.row_number().over(Window.orderBy(F.desc("area_studies"), "area")),
        )
    )
