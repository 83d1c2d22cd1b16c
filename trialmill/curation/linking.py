"""Record linkage for studies within and across the API, the XML downloads and the external database.

Registry ids are missing or mistyped too often to rely on, so records are linked by content. The ids are not used
for matching, so they provide an independent measure of linkage accuracy.
"""

from __future__ import annotations

import logging
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.dates import readable_date
from trialmill.functions.text import empty_to_null, fold, keep_alphanumeric, strip
from trialmill.ingest.api import parse_responses
from trialmill.ingest.xml_files import parse_downloads
from trialmill.model import (
    DATE,
    INT,
    LONG,
    TEXT,
    WAREHOUSE_COLUMN_MAPPING,
    build_schema,
)
from trialmill.operators.columns import conform_to_schema
from trialmill.operators.graph import connected_components
from trialmill.operators.linkage import (
    BlockingRule,
    FieldComparison,
    compute_pairwise_metrics,
    score_pairs,
)
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Snapshot, open_store

log = logging.getLogger(__name__)

MEMBERSHIP = "record_studies"
WEIGHTS = "match_weights"
ACCURACY = "linkage_accuracy"
LINKED_RECORDS = "linked_records"

RECORD_KEY = ("source", "source_id", "item_no")
SOURCE_RECORD_SCHEMA = build_schema(
    source=TEXT,
    source_id=LONG,
    item_no=INT,
    registry_id=TEXT,
    **dict.fromkeys(
        [
            "brief_title",
            "full_title",
            "org_name",
            "overall_status",
            "study_type",
            "phase",
        ],
        TEXT,
    ),
    start_date=DATE,
    completion_date=DATE,
    enrollment=INT,
)

_TRAILING_PARENTHETICAL = r"\([^()]*+\)\s*+\z"


def source_records(
    responses: DataFrame, downloads: DataFrame, records: DataFrame
) -> DataFrame:
    """Conform the records of all three sources to ``SOURCE_RECORD_SCHEMA`` and union them, keeping duplicates."""
    api = parse_responses(responses).withColumnsRenamed(
        {"response_id": "source_id", "entry_no": "item_no"}
    )
    xml = parse_downloads(downloads).withColumnsRenamed(
        {"file_id": "source_id", "trial_no": "item_no"}
    )
    xml = xml.withColumnsRenamed(WAREHOUSE_COLUMN_MAPPING).withColumn(
        "start_date", readable_date("start_date")
    )
    sources = {
        "api": api.filter(F.isnull("reason")),
        "xml": xml.filter(F.isnull("reason")),
        "database": records.withColumnRenamed("record_id", "source_id"),
    }
    conformed = [
        conform_to_schema(
            df, SOURCE_RECORD_SCHEMA, source=F.lit(name), item_no=F.lit(1)
        )
        for name, df in sources.items()
    ]
    return reduce(DataFrame.union, conformed).withColumn(
        "registry_id", empty_to_null(strip("registry_id"))
    )


def link_records(
    records: DataFrame, target: str, min_probability: float = 0.9
) -> Snapshot:
    """Publish the record-to-study mapping as ``record_studies``, with ``match_weights`` and ``linkage_accuracy``.

    Records belong to the same study if their content is equal, or if they are transitively connected by pairs that
    score at least ``min_probability``. A study's ``study_ref`` is the lowest ``source:source_id:item_no`` of its
    records. A record that has no title and lacks a sponsor or start date has no blocking key and stays unlinked.
    ``linked_records`` also includes the records' content.
    """
    comparison_columns = _comparison_columns()
    comparisons = _fields()
    blocking_rules = _blocking_rules()
    record_ref = F.concat_ws(":", *RECORD_KEY)
    has_blocking_key = reduce(
        operator.or_, [rule.key.isNotNull() for rule in blocking_rules]
    )
    node_id = F.unhex(
        F.md5(
            F.when(
                has_blocking_key, F.to_json(F.struct(*comparison_columns))
            ).otherwise(record_ref)
        )
    )
    normalized = records.withColumn(
        "as_given", F.struct(*SOURCE_RECORD_SCHEMA.names)
    ).withColumns(comparison_columns)
    normalized = materialize(normalized.withColumn("node", node_id), "source-records")
    versions = materialize(
        normalized.groupBy("node", *comparison_columns).agg(
            F.min(record_ref).alias("study_ref")
        ),
        "versions",
    )

    linkage = score_pairs(versions, comparisons, blocking_rules)
    components = connected_components(
        linkage.pairs.filter(F.col("probability") >= min_probability)
    )
    clustered = versions.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clustered = materialize(
        clustered.select("node", "component", "study_ref"), "version-groups"
    )
    study_refs = clustered.groupBy("component").agg(
        F.min("study_ref").alias("study_ref")
    )
    node_studies = salted_join(
        clustered.drop("study_ref"), study_refs, ["component"], ["node"]
    )
    linked_records = salted_join(normalized, node_studies, ["node"], RECORD_KEY).select(
        "as_given.*", "study_ref"
    )

    draft = open_store(records.sparkSession, target).edit()
    membership = draft.write(LINKED_RECORDS, linked_records).select(
        *RECORD_KEY, "registry_id", "study_ref"
    )
    draft.write_all({MEMBERSHIP: membership, WEIGHTS: linkage.weights})
    accuracy = draft.write(
        ACCURACY,
        compute_pairwise_metrics(draft.table(MEMBERSHIP), "study_ref", "registry_id"),
    ).first()
    log.info(
        "against the registry ids, precision is %s and recall %s",
        accuracy["precision"],
        accuracy["recall"],
    )
    return draft.commit()


def _comparison_columns() -> dict[str, Column]:
    def normalize(text: Column | str) -> Column:
        return empty_to_null(keep_alphanumeric(F.lower(text)))

    return {
        "brief_title": F.coalesce(
            normalize(F.regexp_replace("brief_title", _TRAILING_PARENTHETICAL, "")),
            normalize("brief_title"),
        ),
        "full_title": F.md5(normalize("full_title")),
        "org_name": normalize("org_name"),
        **{
            name: empty_to_null(fold(name))
            for name in ("overall_status", "study_type", "phase")
        },
        **{
            name: F.col(name)
            for name in ("start_date", "completion_date", "enrollment")
        },
    }


def _fields() -> list[FieldComparison]:
    """Build the field comparisons, allowing for typos in text and for dates with only month precision."""
    text_levels = operator.eq, lambda left, right: F.levenshtein(left, right, 2) >= 0
    date_levels = operator.eq, lambda left, right: F.trunc(left, "month") == F.trunc(
        right, "month"
    )
    levels_by_field = {
        "brief_title": text_levels,
        "org_name": text_levels,
        "start_date": date_levels,
        "completion_date": date_levels,
    }
    return [
        FieldComparison(name, levels_by_field.get(name, [operator.eq]))
        for name in _comparison_columns()
    ]


def _blocking_rules() -> list[BlockingRule]:
    """Build blocking rules so that records that differ in any single field are still compared."""
    sponsor_and_month = F.concat(
        F.trunc("start_date", "month").cast("string"), F.col("org_name")
    )
    title_rules = [
        BlockingRule(F.col(name), [name]) for name in ("brief_title", "full_title")
    ]
    return [*title_rules, BlockingRule(sponsor_and_month, ["org_name", "start_date"])]
