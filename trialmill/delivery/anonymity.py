"""Publish a k-anonymous copy of a table, in which no record can be singled out by its quasi-identifiers.

Pseudonyms hide names, but a sponsor, two dates and an enrollment can still identify a study. Quasi-identifiers are
therefore generalized to the bounds of an equivalence class of at least k similar records. Retained columns are
unchanged, so a class whose records all share a status still discloses it. ``DiversityConstraint`` prevents that by
enforcing l-diversity.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmill.operators.constraints import (
    enforce_constraints,
    find_primary_key_violations,
)
from trialmill.operators.diversity import diverse_groups
from trialmill.operators.mondrian import assign_mondrian_groups
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize
from trialmill.sources.store import Snapshot, open_store

log = logging.getLogger(__name__)

ANONYMIZED_TABLE = "anonymous_registry"

QUASI_IDENTIFIER_COLUMNS = ("org_name", "start_date", "completion_date", "enrollment")


class DiversityConstraint(NamedTuple):
    """Requires at least ``min_values`` distinct non-null values of the retained ``column`` in every class."""

    min_values: int
    column: str = "overall_status"


class AnonymizationResult(NamedTuple):
    """The ``published`` snapshot, and the ``records`` with their keys, which only the data owner should see."""

    published: Snapshot
    records: DataFrame


def anonymize(
    records: DataFrame,
    min_class_size: int,
    target: str,
    key: str = "record_id",
    identifying: Sequence[str] = QUASI_IDENTIFIER_COLUMNS,
    keep: Sequence[str] = ("overall_status",),
    diversity: DiversityConstraint | None = None,
) -> AnonymizationResult:
    """Publish ``anonymous_registry`` with only the class bounds and ``keep`` columns, sorted by those columns.

    Equivalence classes are validated against the written files before the commit makes them visible. The
    ``anonymity`` commit metadata holds the record count, mean information loss and smallest class size.
    """
    enforce_constraints(
        {f"{key}:primary_key": find_primary_key_violations(records, [key])}
    )
    generalized = materialize(
        generalize(records, min_class_size, key, identifying, keep, diversity),
        "classes",
    )
    bound_cols = [
        f"{name}_{suffix}" for name in identifying for suffix in ("low", "high")
    ]
    draft = open_store(records.sparkSession, target).edit()
    written = draft.write(
        ANONYMIZED_TABLE,
        generalized.select(*bound_cols, *keep).orderBy(*bound_cols, *keep),
    )
    classes = written.groupBy(*bound_cols)
    violations = {
        f"{ANONYMIZED_TABLE}:class_size": classes.count().filter(
            F.col("count") < min_class_size
        )
    }
    if diversity:
        distinct_counts = classes.agg(F.count_distinct(diversity.column).alias("count"))
        violations[f"{ANONYMIZED_TABLE}:diversity"] = distinct_counts.filter(
            F.col("count") < diversity.min_values
        )
    enforce_constraints(violations)
    metrics = generalized.agg(F.count("*"), F.avg("loss"), F.min("class_size")).first()
    report = dict(zip(("records", "mean_loss", "smallest_class"), metrics))
    log.info("anonymised: %s", report)
    return AnonymizationResult(draft.commit(anonymity=report), generalized)


def generalize(
    records: DataFrame,
    min_class_size: int,
    key: str,
    identifying: Sequence[str],
    keep: Sequence[str],
    diversity: DiversityConstraint | None = None,
) -> DataFrame:
    """Return each record's ``key``, ``_low`` and ``_high`` class bounds, ``keep``, ``class_size`` and ``loss``.

    Nulls sort first. Groups with the same bounds form one equivalence class. Information loss is the fraction of
    all records within the bounds, averaged over the quasi-identifiers. The result is empty if there are too few
    records or distinct values to form a single class.
    """
    if min_class_size < 1:
        raise ValueError("a class needs at least one record")
    if diversity and diversity.column not in keep:
        raise ValueError(f"{diversity.column} is not kept, so it needs no diversity")
    records = records.select(key, *identifying, *keep)
    members = materialize(
        records.join(
            assign_mondrian_groups(records, key, identifying, min_class_size), key
        ),
        "members",
    )
    if diversity:
        group_mapping = diverse_groups(
            members,
            diversity.column,
            diversity.min_values,
            min_class_size,
            len(identifying),
        )
        merged = (
            members.join(group_mapping, "part")
            .drop("part")
            .withColumnRenamed("merged_part", "part")
        )
        members = materialize(merged, "diverse-members")
    bound_aggs = {"low": F.min, "high": F.max}
    bounds = [
        agg_fn(F.struct(name))[name].alias(f"{name}_{suffix}")
        for name in identifying
        for suffix, agg_fn in bound_aggs.items()
    ]
    covered_count = sum(
        F.max(F.col("through")[i]) - F.min(F.col("below")[i])
        for i in range(len(identifying))
    )
    loss = covered_count / max(len(identifying) * members.count(), 1)
    groups = (
        members.groupBy("part")
        .agg(F.struct(*bounds), F.count("*"), loss)
        .toDF("part", "bounds", "size", "loss")
    )
    groups = materialize(groups.filter(F.col("size") >= min_class_size), "groups")
    classes = salted_join(
        groups,
        groups.groupBy("bounds").agg(F.sum("size").alias("class_size")),
        ["bounds"],
        ["part"],
    )
    return salted_join(members, classes, ["part"], [key]).select(
        key, "bounds.*", *keep, "class_size", "loss"
    )
