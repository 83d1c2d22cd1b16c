"""Tests for dictionary-based list splitting, checked against a brute-force reference implementation."""

from __future__ import annotations

from random import Random

from tests.brute_force import split_conditions_exhaustively
from tests.support import assert_rows, rows_of
from tests.worked_export import write_export
from trialmill.loading.export import STANDARD_RULES, LoadRules, explode_conditions
from trialmill.loading.splitting import split_by_dictionary
from trialmill.loading.warehouse import load_csv
from trialmill.operators.skew import HOT_KEY_ROWS_CONF
from trialmill.sources.tables import read_table


def test_long_and_overlapping_terms_match_brute_force(table, configure):
    configure({HOT_KEY_ROWS_CONF: "200"})
    rng = Random(1)
    tokens = ["a", "bb", "ccc", "dddd"]
    terms = {
        "a",
        "ccc",
        "a,bb",
        "A, bb",
        "bb, ",
        *(", ".join(rng.choices(tokens, k=n)) for n in [2, 3, 3, 4, 5] * 8),
    }
    values = [
        "".join(
            rng.choice([*tokens * 6, " A", ""]) + rng.choice([*",,,,,,,,|", " ,\t"])
            for _ in range(length)
        )
        for length in list(range(14)) * 60
    ]
    conditions_df = table(enumerate(values), "row int, conditions string")
    dictionary_df = table(zip([*terms, "a"]), "term string")
    expected = [
        (row_id, *condition)
        for row_id, value in enumerate(values)
        for condition in split_conditions_exhaustively(value, terms)
    ]
    assert_rows(split_by_dictionary(conditions_df, "row", dictionary_df), expected)


def test_resolves_long_chain_of_overlapping_matches(table):
    conditions_df = table([(1, "la," * 3001)], "row int, conditions string")
    names_df = split_by_dictionary(
        conditions_df, "row", table([("la, la",), ("la",)], "term string")
    )
    assert_rows(names_df, [(1, "la, la", True, 2), (1, "la", True, 1)])


def test_empty_dictionary_matches_standard_split(spark, folder, table):
    conditions_df = read_table(
        spark, folder("awkward"), "trials_raw"
    ).withColumnRenamed("src_row", "study_key")
    rules = LoadRules(dictionary=table([], "term string"))
    assert_rows(
        explode_conditions(conditions_df, rules),
        rows_of(explode_conditions(conditions_df, STANDARD_RULES)),
    )


def test_load_does_not_split_dictionary_terms(spark, table, tmp_path, target):
    rules = LoadRules(dictionary=table([("lymphoma, b-cell",)], "term string"))
    snapshot = load_csv(
        spark, str(write_export(tmp_path / "export.csv")), target, rules
    )
    names = {
        name
        for (name,) in rows_of(snapshot.table("conditions").select("condition_name"))
    }
    assert {"lymphoma, b-cell", "gout"} <= names and "b-cell" not in names
