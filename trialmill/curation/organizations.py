"""Resolve all spellings of a sponsor's name to one standard name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.curation.spelling import (
    match_spellings_by_context,
    resolve_misspellings,
    find_similar_spellings,
)
from trialmill.functions import ColumnOrName
from trialmill.functions.text import (
    APOSTROPHE,
    digest,
    empty_to_null,
    fold,
    recode,
    strip,
    without_accents,
    words,
)
from trialmill.model import INT, TEXT, build_schema
from trialmill.operators.columns import conform_to_schema
from trialmill.operators.skew import salted_join
from trialmill.session import run_concurrently
from trialmill.sources.scratch import materialize

# Common abbreviations in sponsor names.
ABBREVIATIONS = {
    "assn": "association",
    "assoc": "association",
    "centre": "center",
    "coll": "college",
    "ctr": "center",
    "dept": "department",
    "fdn": "foundation",
    "gen": "general",
    "grp": "group",
    "hosp": "hospital",
    "inst": "institute",
    "intl": "international",
    "labs": "laboratories",
    "med": "medical",
    "natl": "national",
    "pharm": "pharmaceuticals",
    "pharma": "pharmaceuticals",
    "pharmaceutical": "pharmaceuticals",
    "st": "saint",
    "univ": "university",
}

# Articles, prepositions and conjunctions, which are used inconsistently in names.
STOP_WORDS = (
    "the",
    "of",
    "and",
    "for",
    "de",
    "la",
    "le",
    "der",
    "die",
    "das",
    "und",
    "et",
)

# Legal forms, which are ignored at the end of a name.
LEGAL_FORMS = (
    "ab ag as bv co company corp corporation gmbh inc incorporated limited llc llp ltd nv plc pty sa sas spa srl"
).split()

# A name is only treated as a misspelling of another that has at least this many times as many records.
MISSPELLING_RATIO = 5

_MENTION_SCHEMA = build_schema(org_name=TEXT, brief_title=TEXT, is_study=INT)
_TRAILING_ACRONYM = r" \(\p{Lu}{3,8}\)\z"
_TRAILING_LEGAL_FORMS = rf"( ({'|'.join(LEGAL_FORMS)})){{1,3}}\z"


def match_key(name: ColumnOrName) -> Column:
    """Normalize a name, ignoring case, accents, punctuation, stop words, legal form and a trailing bracketed acronym."""
    cleaned = F.regexp_replace(
        strip(name), f"{_TRAILING_ACRONYM}|{APOSTROPHE}|[./]", ""
    )
    tokens = F.filter(
        words(without_accents(cleaned)), lambda word: ~word.isin(*STOP_WORDS)
    )
    expanded = F.array_join(
        F.transform(tokens, lambda word: recode(word, ABBREVIATIONS)), " "
    )
    return F.coalesce(
        empty_to_null(F.regexp_replace(expanded, _TRAILING_LEGAL_FORMS, "")), fold(name)
    )


def resolve_organizations(studies: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per raw ``org_name`` in the warehouse or the registry, with its ``standard_name``.

    The standard name is the organisation's most frequent spelling, trimmed. ``match`` describes how a spelling
    relates to it: ``standard``, ``variant`` (the same ``match_key``) or ``misspelling``. ``studies`` and
    ``registry_records`` are counts per spelling; ``spellings`` and ``organization_studies`` are per organisation.

    A name is a misspelling if it is far less frequent than a similar name. It is also a misspelling, regardless of
    length, if it is absent from the warehouse and a similar name occurs with the same ``brief_title``.
    """
    sources = studies.withColumn("is_study", F.lit(1)), records.withColumn(
        "is_study", F.lit(0)
    )
    mentions = DataFrame.union(
        *[conform_to_schema(df, _MENTION_SCHEMA) for df in sources]
    ).dropna(subset="org_name")
    name_counts = mentions.groupBy("org_name").agg(
        F.count("*").alias("uses"), F.sum("is_study").alias("studies")
    )
    spellings = materialize(
        name_counts.withColumn("text", match_key("org_name")), "sponsor-spellings"
    )
    keys = spellings.groupBy("text").agg(
        F.sum("uses").alias("uses"), (F.sum("studies") > 0).alias("trusted")
    )
    keys = materialize(keys, "sponsor-keys")
    sponsor_titles = (
        mentions.select(
            "org_name", digest(empty_to_null(fold("brief_title"))).alias("context")
        )
        .dropna()
        .distinct()
    )
    contexts = (
        salted_join(sponsor_titles, spellings, ["org_name"], ["context"])
        .select("text", "context")
        .distinct()
    )
    similar_pairs, context_matches = run_concurrently(
        studies.sparkSession,
        lambda: find_similar_spellings(keys, MISSPELLING_RATIO),
        lambda: materialize(
            match_spellings_by_context(keys, materialize(contexts, "sponsor-titles")),
            "confirmed",
        ),
    )
    resolved = spellings.join(
        resolve_misspellings(keys, similar_pairs, MISSPELLING_RATIO, context_matches),
        "text",
    )

    is_misspelled = F.col("text") != F.col("meant")
    is_single_case = (F.col("org_name") == F.upper("org_name")) | (
        F.col("org_name") == F.lower("org_name")
    )
    sort_key = F.struct(
        is_misspelled, -F.col("uses"), is_single_case, F.length("org_name"), "org_name"
    )
    organizations = resolved.groupBy("meant").agg(
        strip(F.min_by("org_name", sort_key)).alias("standard_name"),
        F.count("*").alias("spellings"),
        F.sum("studies").alias("organization_studies"),
    )
    match_type = F.when(F.col("org_name") == F.col("standard_name"), "standard").when(
        is_misspelled, "misspelling"
    )
    return salted_join(resolved, organizations, ["meant"], ["org_name"]).select(
        "org_name",
        "standard_name",
        match_type.otherwise("variant").alias("match"),
        "studies",
        (F.col("uses") - F.col("studies")).alias("registry_records"),
        "spellings",
        "organization_studies",
    )


def match_reports_to_sponsors(studies: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each report's raw ``org_name``, its resolved ``standard_name`` and that sponsor's study count.

    A sponsor with no studies is not in the warehouse, or is too misspelled to correct safely, and needs manual review.
    """
    name_mapping = resolve_organizations(studies, reports).select(
        "org_name", "standard_name", "match", "organization_studies"
    )
    attributed = reports.join(
        materialize(name_mapping, "sponsor-names"), "org_name", "left"
    )
    return attributed.select("report_id", *name_mapping.columns).fillna(
        0, "organization_studies"
    )
