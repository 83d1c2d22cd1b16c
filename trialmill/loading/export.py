"""Clean a raw export into one typed, validated row per study.

An export is a DataFrame of string columns, named with any variant of the export's headers, plus a unique
``src_row`` of any sortable type that defines the row order.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.functions.dates import count_date_parts, readable_date
from trialmill.functions.studies import export_cell
from trialmill.functions.text import (
    condition_names,
    fingerprint,
    missing_to_null,
    recode,
)
from trialmill.loading.splitting import split_by_dictionary
from trialmill.model import (
    KEY_LENGTH,
    RECORD_COLUMNS,
    STATUSES,
    WAREHOUSE_COLUMN_MAPPING,
)
from trialmill.operators.columns import (
    normalize_headers,
    normalize_column_names,
    require_columns,
)
from trialmill.operators.constraints import RowRule, broken_rules
from trialmill.operators.dedup import keep_first
from trialmill.quality.rules import build_study_rules
from trialmill.sources.csv_io import ABSENT_FIELDS_COLUMN, OVERLONG_COLUMN, is_overlong
from trialmill.sources.scratch import materialize

log = logging.getLogger(__name__)

# The natural key of a study, since an export has no registry id.
IDENTITY_COLUMNS = ("brief_title", "full_title", "org_name", "start_date")

# Maps each rare status to the common status it is stored as.
STATUS_RECODES = {
    "ENROLLING_BY_INVITATION": "RECRUITING",
    "WITHHELD": "UNKNOWN",
    "TEMPORARILY_NOT_AVAILABLE": "SUSPENDED",
    "AVAILABLE": "APPROVED_FOR_MARKETING",
}

# Statuses that load without a warning. The warehouse also accepts AVAILABLE.
EXPECTED_STATUSES = tuple(status for status in STATUSES if status != "AVAILABLE")


@dataclass(frozen=True)
class LoadRules:
    """Options for parsing an export. The options are independent of each other.

    Attributes:
        key_columns: Columns hashed into the study key. None is a placeholder for a part that is always empty.
        key_length: Key length in hex digits. Increase it beyond roughly 100 million studies, where 64-bit
            keys risk colliding; keys of different lengths do not match each other.
        renames: Mapping from normalized headers to warehouse column names.
        status_recodes: Mapping from source statuses to stored statuses.
        na_is_phase: Whether ``NA`` in the phase column is a valid value rather than a null token.
        single_date_form: Only parse dates that have the same format as the first date in the export.
        strict_statuses: Filter out studies with an unexpected status, without counting them as rejected.
        list_delimiters: The characters that separate conditions.
        min_name_length: Minimum condition name length. Shorter names are dropped.
        date_forms: Spark patterns, such as ``M/d/yyyy``, for start dates that are not in the default formats.
        dictionary: Lookup table of ``term`` values never split in a condition list, even if they contain commas.
    """

    key_columns: Sequence[str | None] = IDENTITY_COLUMNS
    key_length: int = KEY_LENGTH
    renames: Mapping[str, str] = field(default_factory=WAREHOUSE_COLUMN_MAPPING.copy)
    status_recodes: Mapping[str, str] = field(default_factory=STATUS_RECODES.copy)
    na_is_phase: bool = True
    single_date_form: bool = False
    strict_statuses: bool = False
    list_delimiters: str = ",|"
    min_name_length: int = 3
    date_forms: Sequence[str] = ()
    dictionary: DataFrame | None = None

    def condition_names(self, column: Column | str = "conditions") -> Column:
        """Split a condition list into names, without using the dictionary."""
        return condition_names(column, self.list_delimiters, self.min_name_length)


STANDARD_RULES = LoadRules()

# Reproduces the legacy loader for reconciling with a warehouse it built: the organization was omitted from
# the key, the "Phases" header was not recognized, AVAILABLE was not recoded, and mixed date formats were nulled.
LEGACY_RULES = LoadRules(
    key_columns=("brief_title", "full_title", None, "start_date"),
    renames={
        old: new for old, new in WAREHOUSE_COLUMN_MAPPING.items() if old != "phases"
    },
    status_recodes={
        old: new for old, new in STATUS_RECODES.items() if old != "AVAILABLE"
    },
    na_is_phase=False,
    single_date_form=True,
)


def build_keyed_rows(
    export_df: DataFrame, rules: LoadRules = STANDARD_RULES
) -> DataFrame:
    """Return each row with its ``study_key`` and twelve string columns, under warehouse names and null if missing.

    A column missing from the export is null and contributes an empty string to the key. The same applies to a
    column missing from a row's source file, if the export lists it in ``src_absent``.
    """
    renamed_df = normalize_headers(export_df, rules.renames)
    require_columns(renamed_df, ["src_row"])
    clean_value = export_cell if rules.na_is_phase else missing_to_null

    def build_key_part(name: str | None) -> Column:
        if name not in renamed_df.columns:
            return F.lit("")
        is_absent = (
            F.array_contains(ABSENT_FIELDS_COLUMN, name)
            if ABSENT_FIELDS_COLUMN in renamed_df.columns
            else F.lit(False)
        )
        return F.when(is_absent, "").otherwise(clean_value(name))

    key_parts = list(map(build_key_part, rules.key_columns))
    null_string = F.lit(None).cast("string")
    columns = [
        (clean_value(name) if name in renamed_df.columns else null_string).alias(name)
        for name in RECORD_COLUMNS
    ]
    return renamed_df.select(
        "src_row",
        fingerprint(key_parts, rules.key_length).alias("study_key"),
        *columns,
        is_overlong(renamed_df),
    )


def clean_rows(export_df: DataFrame, rules: LoadRules = STANDARD_RULES) -> DataFrame:
    """Recode, cast and validate each row independently. ``broken_rules`` is null for valid rows."""
    present_columns = normalize_column_names(export_df.columns, rules.renames)
    if missing_columns := [
        name for name in RECORD_COLUMNS if name not in present_columns
    ]:
        log.warning(
            "the export lacks the columns %s, which stay empty",
            ", ".join(missing_columns),
        )
    typed_df = build_keyed_rows(export_df, rules).withColumns(
        {
            "overall_status": recode("overall_status", rules.status_recodes),
            "written_start_date": F.col("start_date"),
            "start_date": readable_date("start_date", rules.date_forms),
        }
    )
    violations = broken_rules(
        [
            *build_study_rules(),
            RowRule("record", "too_many_fields", F.col(OVERLONG_COLUMN)),
        ]
    )
    return typed_df.withColumn("broken_rules", violations).drop(OVERLONG_COLUMN)


def deduplicate_rows(
    export_df: DataFrame,
    rules: LoadRules = STANDARD_RULES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key from ``clean_rows``, with the key's row count in ``copies``.

    Pass only the ``columns`` you need to avoid shuffling the rest.
    """
    cleaned_df = clean_rows(export_df, rules)
    if rules.single_date_form:
        cleaned_df = _enforce_first_date_format(cleaned_df)
    if columns is not None:
        cleaned_df = cleaned_df.select("study_key", "src_row", "broken_rules", *columns)
    return keep_first(cleaned_df, ["study_key"], ["src_row"], copies=F.count("*"))


def get_accepted_studies(
    export_df: DataFrame, columns: Sequence[str], rules: LoadRules = STANDARD_RULES
) -> DataFrame:
    """Return the deduplicated rows accepted for loading. A later duplicate never replaces a rejected first row."""
    required_columns = list(dict.fromkeys([*columns, "overall_status"]))
    return (
        deduplicate_rows(export_df, rules, required_columns)
        .filter(classify_load_outcome(rules) == "accepted")
        .select("study_key", *columns)
    )


def classify_load_outcome(rules: LoadRules) -> Column:
    """Classify a deduplicated row as ``accepted``, ``rejected``, or ``filtered`` out by ``strict_statuses``."""
    is_expected = F.coalesce(
        F.col("overall_status").isin(*EXPECTED_STATUSES), F.lit(False)
    )
    return (
        F.when(F.lit(rules.strict_statuses) & ~is_expected, "filtered")
        .when(F.col("broken_rules").isNotNull(), "rejected")
        .otherwise("accepted")
    )


def explode_conditions(
    studies_df: DataFrame, rules: LoadRules = STANDARD_RULES
) -> DataFrame:
    """Explode each study's condition list into rows of ``study_key`` and ``condition_name``."""
    if rules.dictionary is not None:
        split_options = rules.list_delimiters, rules.min_name_length
        names_df = split_by_dictionary(
            studies_df, "study_key", rules.dictionary, *split_options
        )
        return materialize(names_df.select("study_key", "condition_name"), "listed")
    return studies_df.select(
        "study_key", F.explode(rules.condition_names()).alias("condition_name")
    )


def extract_condition_mentions(
    export_df: DataFrame, rules: LoadRules = STANDARD_RULES
) -> DataFrame:
    """Return one ``condition_name`` per name in each export row, including duplicate rows."""
    keyed_by_row_df = build_keyed_rows(export_df, rules).withColumn(
        "study_key", F.col("src_row")
    )
    return explode_conditions(keyed_by_row_df, rules).select("condition_name")


def _enforce_first_date_format(df: DataFrame) -> DataFrame:
    """Null out dates whose format differs from the first date after deduplication, unless that one is unparseable."""
    deduped_df = keep_first(
        df.select("study_key", "src_row", "written_start_date"),
        ["study_key"],
        ["src_row"],
    )
    n_parts = count_date_parts("written_start_date")
    expected_parts = (
        deduped_df.dropna(subset="written_start_date")
        .agg(F.min_by(n_parts, "src_row"))
        .scalar()
    )
    return df.withColumn(
        "start_date",
        F.when(n_parts == F.coalesce(expected_parts, n_parts), F.col("start_date")),
    )
