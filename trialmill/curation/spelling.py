"""Dictionary-free spelling correction that distinguishes misspellings from similar but distinct names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialmill.operators.edit_distance import find_fuzzy_matches
from trialmill.operators.graph import follow_chains
from trialmill.operators.skew import salted_join
from trialmill.sources.scratch import materialize

# Below these text and word lengths, a one-letter edit usually produces a different valid name. Low frequency alone
# does not indicate a misspelling there, so those cases rely on ``match_spellings_by_context``.
MIN_LENGTH, MIN_WORD_LENGTH = 8, 5

# Numbers, Roman numerals and single letters, as in "site 2", "stage iii" and "hepatitis b".
DESIGNATOR = r"(?U)\p{Nd}+|\b(?:[ivx]+|\p{L})\b"


def find_similar_spellings(spellings: DataFrame, min_ratio: float = 1) -> DataFrame:
    """Pair each ``text`` with every more frequent ``term`` within two edits, including ``uses`` and ``term_uses``.

    ``spellings`` has one row per distinct ``text``, with its frequency in ``uses``. A term must be at least
    ``min_ratio`` times as frequent as the text. Texts with different designators are never paired.
    """
    eligible = spellings.filter(F.length("text") >= MIN_LENGTH).select("text", "uses")
    frequent_terms = eligible.filter(F.col("uses") >= min_ratio).toDF(
        "term", "term_uses"
    )
    matches = find_fuzzy_matches(
        eligible, frequent_terms, max_distance=2, scope=_extract_designators
    )
    candidates = (
        matches.filter(F.col("text") != F.col("term"))
        .join(eligible, "text")
        .join(frequent_terms, "term")
    )
    is_term_preferred = (
        _frequency_sort_key("term", "term_uses") < _frequency_sort_key("text", "uses")
    ) & (F.col("term_uses") >= min_ratio * F.col("uses"))
    return materialize(candidates.filter(is_term_preferred), "look-alikes")


def match_spellings_by_context(spellings: DataFrame, contexts: DataFrame) -> DataFrame:
    """Match each ``text``, of any length, to a similar, more frequent ``target`` that co-occurs with it.

    ``contexts`` has one row per distinct ``text`` and ``context``, such as the study a name appears in. The target
    must occur in at least half of the text's contexts. A text that ``spellings`` marks as ``trusted`` is never
    corrected, and wins frequency ties.
    """
    untrusted = spellings.filter(~F.col("trusted"))
    terms = spellings.toDF(*[f"term_{name}" for name in spellings.columns])
    terms = terms.withColumnRenamed("term_text", "term")
    matches = (
        find_fuzzy_matches(untrusted, terms, max_distance=2, scope=_extract_designators)
        .join(untrusted, "text")
        .join(terms, "term")
    )
    is_term_preferred = F.col("term_uses") + F.col("term_trusted").cast("int") > F.col(
        "uses"
    )
    candidates = materialize(
        matches.filter(is_term_preferred).select(
            "text", "term", "term_uses", "distance"
        ),
        "suspects",
    )
    term_contexts = contexts.select(
        F.col("text").alias("term"), "context", F.lit(True).alias("shared")
    )
    return (
        salted_join(contexts, candidates, ["text"], ["context"])
        .join(term_contexts, ["term", "context"], "left")
        .groupBy(*candidates.columns)
        .agg(F.count("shared").alias("shared"), F.count("*").alias("contexts"))
        .filter(2 * F.col("shared") >= F.col("contexts"))
        .groupBy("text")
        .agg(
            F.min_by(
                "term",
                F.struct(
                    -F.col("shared"),
                    "distance",
                    _frequency_sort_key("term", "term_uses"),
                ),
            ).alias("target")
        )
    )


def resolve_misspellings(
    spellings: DataFrame,
    similar_spellings: DataFrame,
    min_ratio: float,
    confirmed: DataFrame | None = None,
) -> DataFrame:
    """Map each ``text`` in ``spellings`` to its correct spelling, ``meant``, using ``find_similar_spellings`` pairs.

    Texts are compared word by word, unless they differ only in spacing. A word of at least ``MIN_WORD_LENGTH`` may
    have one typo: a deletion, insertion, substitution or adjacent transposition. Each typo multiplies the required
    frequency of the correction by ``min_ratio``. A word that also occurs in other names is only corrected if they
    use its correction ``min_ratio`` times as often. A ``confirmed`` target takes precedence over these rules.
    """
    words = spellings.select(
        F.explode(F.array_distinct(_words("text"))).alias("word"), "uses"
    )
    word_counts = materialize(
        words.groupBy("word").agg(F.sum("uses").alias("uses")), "word-uses"
    )
    only_spacing_differs = F.replace("text", F.lit(" ")) == F.replace(
        "term", F.lit(" ")
    )
    word_pairs = F.zip_with(
        _words("text"),
        _words("term"),
        lambda a, b: F.struct(a.alias("wrong"), b.alias("right")),
    )
    changed_words = F.when(
        ~only_spacing_differs,
        F.filter(word_pairs, lambda pair: ~pair.wrong.eqNullSafe(pair.right)),
    )
    other_uses = F.col("wrong_uses") - F.col("uses"), F.col("right_uses") - F.col(
        "term_uses"
    )
    is_typo = _is_single_typo("wrong", "right") & (
        other_uses[0] * min_ratio <= other_uses[1]
    )
    corrections = (
        similar_spellings.select("*", F.inline_outer(changed_words))
        .join(word_counts.toDF("wrong", "wrong_uses"), "wrong", "left")
        .join(word_counts.toDF("right", "right_uses"), "right", "left")
        .groupBy("text", "term", "uses", "term_uses")
        .agg(
            F.count("*").alias("slips"),
            F.every(only_spacing_differs | is_typo.eqNullSafe(True)).alias("plausible"),
        )
        .filter(
            F.col("plausible")
            & (F.col("term_uses") >= F.col("uses") * F.pow(min_ratio, "slips"))
        )
        .groupBy("text")
        .agg(
            F.min_by(
                "term", F.struct("slips", _frequency_sort_key("term", "term_uses"))
            ).alias("target")
        )
    )
    if confirmed is not None:
        corrections = corrections.join(confirmed, "text", "left_anti").unionByName(
            confirmed
        )
    edges = spellings.join(corrections, "text", "left").select(
        F.col("text").alias("node"), "target"
    )
    return (
        follow_chains(materialize(edges, "misspellings"))
        .select("node", "root")
        .toDF("text", "meant")
    )


def differ_by_local_edit(left_col: str, right_col: str) -> Column:
    """Check whether two strings are one edit apart, or have equal length and differ in just two adjacent letters."""
    diff_mask = F.zip_with(
        F.split(left_col, ""),
        F.split(right_col, ""),
        lambda a, b: F.when(a == b, "=").otherwise("x"),
    )
    adjacent_pair_differs = (F.length(left_col) == F.length(right_col)) & F.array_join(
        diff_mask, ""
    ).rlike("^=*xx=*$")
    return (F.levenshtein(left_col, right_col, 1) == 1) | adjacent_pair_differs


def _is_single_typo(word_col: str, correction_col: str) -> Column:
    is_anagram = F.sort_array(F.split(word_col, "")) == F.sort_array(
        F.split(correction_col, "")
    )
    is_single_edit = (F.levenshtein(word_col, correction_col, 1) == 1) | (
        is_anagram & differ_by_local_edit(word_col, correction_col)
    )
    return (F.length(correction_col) >= MIN_WORD_LENGTH) & is_single_edit


def _frequency_sort_key(text: str, count_col: str) -> Column:
    return F.struct((-F.col(count_col)).alias("rarity"), F.col(text).alias("text"))


def _words(text: str) -> Column:
    return F.split(text, " ")


def _extract_designators(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(DESIGNATOR), 0)
