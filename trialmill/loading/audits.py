"""Audits that report the rows, values and names a load would drop, merge or reject from an export."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.dates import count_date_parts, readable_date
from trialmill.functions.studies import export_cell
from trialmill.functions.text import (
    condition_names,
    count_items,
    fingerprint,
    is_empty,
    join_flagged_names,
    recode,
    strip,
)
from trialmill.loading.export import (
    EXPECTED_STATUSES,
    IDENTITY_COLUMNS,
    LEGACY_RULES,
    STANDARD_RULES,
    STATUS_RECODES,
    LoadRules,
    build_keyed_rows,
)
from trialmill.model import (
    EXPORT_COLUMNS,
    EXPORT_COLUMN_MAPPING,
    RECORD_COLUMNS,
    STATUSES,
)
from trialmill.operators.constraints import (
    broken_rules,
    find_rule_violations,
    find_unexpected_values,
)
from trialmill.operators.dedup import keep_first
from trialmill.operators.skew import salted_join
from trialmill.quality.rules import build_study_rules
from trialmill.session import iter_row_chunks
from trialmill.sources.scratch import materialize

log = logging.getLogger(__name__)

KEY_STRATEGIES = {"documented": STANDARD_RULES, "as_coded": LEGACY_RULES}


def find_constraint_violations(export_df: DataFrame) -> DataFrame:
    """Return every study constraint violation in the export, with the rule and the offending value."""
    return find_rule_violations(
        build_keyed_rows(export_df), build_study_rules(), ["src_row"]
    )


def find_unexpected_statuses(export_df: DataFrame) -> DataFrame:
    """Return unexpected raw statuses after deduplication, and whether the warehouse accepts them anyway."""
    deduped_df = keep_first(
        build_keyed_rows(export_df).select("study_key", "src_row", "overall_status"),
        ["study_key"],
        ["src_row"],
    )
    is_accepted = F.coalesce(F.col("overall_status").isin(*STATUSES), F.lit(False))
    return find_unexpected_values(
        deduped_df, "overall_status", EXPECTED_STATUSES
    ).withColumn("table_accepts", is_accepted)


def log_unexpected_statuses(unexpected_df: DataFrame) -> None:
    """Log the number of rows with an unexpected status and the count per status, most frequent first."""
    total = unexpected_df.agg(F.sum("number_of_rows")).scalar().alias("total")
    for rows in iter_row_chunks(
        unexpected_df.select("*", total).orderBy(
            F.desc("number_of_rows"), "overall_status"
        )
    ):
        counts = ", ".join(
            f"{row.overall_status!r}: {row.number_of_rows}" for row in rows
        )
        log.warning(
            "%d rows have an unexpected overall_status (%s)", rows[0].total, counts
        )


def reconcile_row_counts(export_df: DataFrame) -> DataFrame:
    """Return a single-row summary of the row counts at each load stage, from read to accepted.

    Rows are compared by content hash to avoid shuffling text.
    """
    status = F.col("overall_status")
    validated_df = (
        build_keyed_rows(export_df)
        .withColumns(
            {
                "content": F.unhex(F.sha2(F.to_json(F.struct(*RECORD_COLUMNS)), 256)),
                "recoded": status.isin(*STATUS_RECODES),
                "overall_status": recode(status, STATUS_RECODES),
            }
        )
        .withColumns(
            {
                "strict": status.isin(*STATUSES),
                "accepted": broken_rules(build_study_rules()).isNull(),
            }
        )
    )
    variants_df = validated_df.groupBy(
        "study_key", "content", "recoded", "strict", "accepted"
    ).agg(F.min("src_row").alias("src_row"), F.count("*").alias("equal_rows"))
    deduped_df = keep_first(
        variants_df.drop("content"),
        ["study_key"],
        ["src_row"],
        rows=F.sum("equal_rows"),
    )
    return deduped_df.agg(
        F.sum("rows").alias("rows_read"),
        F.count("*").alias("rows_unique"),
        F.sum(F.col("equal_rows") - 1).alias("exact_repeats"),
        F.count_if("recoded").alias("statuses_recoded"),
        F.count_if("strict").alias("rows_strict"),
        F.count_if("accepted").alias("rows_accepted"),
    ).fillna(0)


def audit_null_coercions(
    export_df: DataFrame,
    columns: Sequence[str] = EXPORT_COLUMNS,
    date_columns: Sequence[str] = ("start_date",),
) -> DataFrame:
    """Count nulls per column by cause: empty in the source, a null token, or unparseable in ``date_columns``."""

    def classify_value(name: str) -> Column:
        n_parts = count_date_parts(name) if name in date_columns else F.lit(3)
        return (
            F.when(is_empty(name), "source")
            .when(export_cell(name).isNull(), "token")
            .when(n_parts.isNull(), "coerced")
            .when(n_parts < 3, "incomplete")
            .otherwise("whole")
        )

    def count_outcomes(*outcomes: str) -> Column:
        return F.sum(
            F.when(F.col("outcome").isin(*outcomes), F.col("count")).otherwise(0)
        )

    patterns_df = export_df.groupBy(
        *[classify_value(name).alias(name) for name in columns]
    ).count()
    outcomes_df = _pad_missing_columns(
        patterns_df.unpivot("count", list(columns), "column_name", "outcome"), columns
    )
    return outcomes_df.groupBy("column_name").agg(
        count_outcomes("source").alias("source_nulls"),
        count_outcomes("token").alias("token_nulls"),
        count_outcomes("coerced").alias("coerced_nulls"),
        count_outcomes("whole", "incomplete").alias("kept"),
        count_outcomes("incomplete").alias("incomplete_dates"),
    )


def profile_columns(
    export_df: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Profile each column: non-null and distinct counts, length range, counts by type, and most frequent value."""
    value, count = F.col("value"), F.col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    cleaned_df = export_df.select(*[export_cell(name).alias(name) for name in columns])
    frequencies_df = (
        cleaned_df.unpivot([], None, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    return (
        _pad_missing_columns(frequencies_df, columns)
        .groupBy("column_name")
        .agg(
            count_where(value.isNotNull()).alias("filled"),
            F.count(value).alias("distinct_values"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            count_where(value.rlike(r"\A-?[0-9]+\z")).alias("integer_values"),
            count_where(readable_date(value).isNotNull()).alias("date_values"),
            F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value))).alias(
                "top_value"
            ),
            F.coalesce(F.max(count), F.lit(0)).alias("top_count"),
        )
    )


def dropped_duplicates(export_df: DataFrame) -> DataFrame:
    """Return each dropped duplicate, the columns that differ from the kept row, and the number of conditions lost."""
    record = F.struct(*RECORD_COLUMNS).alias("cells")
    keyed_df = materialize(
        build_keyed_rows(export_df).select("study_key", "src_row", record), "keyed-rows"
    )
    first_rows_df = keep_first(
        keyed_df, ["study_key"], ["src_row"], copies=F.count("*")
    ).filter(F.col("copies") > 1)
    pairs_df = salted_join(
        keyed_df,
        first_rows_df.toDF("study_key", "kept_src_row", "kept", "copies"),
        ["study_key"],
        ["src_row"],
    )
    duplicate = F.col("cells")
    original = F.col("kept")
    differing_columns = join_flagged_names(
        {
            export_name: ~duplicate[name].eqNullSafe(original[name])
            for name, export_name in EXPORT_COLUMN_MAPPING.items()
        }
    )
    duplicate_names, original_names = (
        condition_names(F.coalesce(row["conditions"], F.lit("")))
        for row in (duplicate, original)
    )
    return pairs_df.filter(F.col("src_row") != F.col("kept_src_row")).select(
        "src_row",
        "study_key",
        "kept_src_row",
        differing_columns.alias("differing_columns"),
        count_items(F.array_except(duplicate_names, original_names)).alias(
            "lost_conditions"
        ),
    )


def find_key_collisions(
    export_df: DataFrame, strategies: Mapping[str, LoadRules] = KEY_STRATEGIES
) -> DataFrame:
    """Return the keys shared by more than one study under each key strategy."""

    def build_key(rules: LoadRules) -> Column:
        return fingerprint(
            [F.col(name) if name else F.lit("") for name in rules.key_columns],
            rules.key_length,
        )

    keys = [
        F.struct(F.lit(name).alias("recipe"), build_key(rules).alias("study_key"))
        for name, rules in strategies.items()
    ]
    return (
        build_keyed_rows(export_df)
        .groupBy(*IDENTITY_COLUMNS)
        .count()
        .select(F.inline(F.array(*keys)), "org_name", "count")
        .groupBy("recipe", "study_key")
        .agg(
            F.sum("count").alias("number_of_rows"),
            F.count("*").alias("identities"),
            F.count_distinct(F.coalesce("org_name", F.lit(""))).alias("organizations"),
        )
        .filter(F.col("identities") > 1)
    )


def audit_condition_splits(export_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Report condition list tokens dropped as too short, and dictionary terms that get split at a comma."""

    def collect_phrases(problem: str, extract: Callable[[Column], Column]) -> Column:
        phrases = F.array_distinct(F.flatten(F.transform("runs", extract)))
        return F.struct(F.lit(problem).alias("problem"), phrases.alias("phrases"))

    def find_short_tokens(tokens: Column) -> Column:
        return F.transform(
            F.filter(tokens, lambda token: F.length(token).between(1, 2)),
            lambda token: F.lower(token),
        )

    def build_bigrams(tokens: Column) -> Column:
        return F.transform(
            tokens,
            lambda token, i: F.lower(
                F.concat(token, F.lit(", "), F.get(tokens, i + 1))
            ),
        )

    token_groups = F.transform(
        F.split("conditions", r"\|"),
        lambda segment: F.transform(F.split(segment, ","), strip),
    )
    counts_df = (
        build_keyed_rows(export_df)
        .select("src_row", token_groups.alias("runs"))
        .select(
            "src_row",
            F.inline(
                F.array(
                    collect_phrases("too_short", find_short_tokens),
                    collect_phrases("broken_term", build_bigrams),
                )
            ),
        )
        .select("src_row", "problem", F.explode("phrases").alias("phrase"))
        .dropna()
        .groupBy("problem", "phrase")
        .agg(
            F.count("*").alias("number_of_rows"),
            F.min("src_row").alias("first_src_row"),
        )
    )
    joined_df = counts_df.join(
        terms_df.select("term"), F.col("phrase") == F.col("term"), "left"
    )
    return joined_df.filter(
        (F.col("problem") == "too_short") | F.col("term").isNotNull()
    ).drop("term")


def _pad_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column, so that a column with no values is still reported."""
    names_df = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF("column_name")
    return df.unionByName(names_df, allowMissingColumns=True)
