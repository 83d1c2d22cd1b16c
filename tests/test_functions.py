"""Column expressions."""

from __future__ import annotations

import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from trialmill.functions import dates, numbers, text


@pytest.fixture
def apply(table):
    def to_values(function, values, kind="string"):
        results = table(zip(values), f"value {kind}").select(function("value"))
        return [result for (result,) in rows_of(results)]

    return to_values


def test_white_space_is_what_python_strips():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }


def test_strip_leaves_inner_and_zero_width_spaces(apply):
    padded = f"{text.WHITE_SPACE}a \t b{text.WHITE_SPACE}"
    assert apply(text.strip, [padded, "\u200ba", text.WHITE_SPACE, None]) == [
        "a \t b",
        "\u200ba",
        "",
        None,
    ]


def test_only_exact_tokens_are_missing(apply):
    near_misses = [" NA", "na", "none"]
    assert (
        apply(text.missing_to_null, [*text.MISSING_TOKENS, *near_misses])
        == [None] * 19 + near_misses
    )
    assert apply(
        lambda cell: text.missing_to_null(cell, keep=["NA"]), ["NA", "N/A"]
    ) == ["NA", None]


def test_headers_are_normalised_alike_as_names_and_as_data(apply):
    written = [
        " Brief Title\xa0",
        "Standard  Age",
        "study.type",
        "BRIEF_TITLE",
        "\u0130\U0001d6fc",
        "",
    ]
    expected = ["brief_title", "standard__age", "study_type", "brief_title", "i__", ""]
    assert (
        list(map(text.header_name, written))
        == apply(text.header_cell, written)
        == expected
    )


def test_fingerprints_have_known_values(table):
    rows = [
        (
            "Test Study",
            "Test Study Full",
            "ACME Pharma",
            "2020-01-01",
            "c64274b775fc714c",
        ),
        (
            "Test Study",
            "Test Study Full",
            "ACME Pharma",
            "2021-01-01",
            "71267f9ca9db1b09",
        ),
        ("Test Study", "Test Study Full", "", "2020-01-01", "40a67f141060ec19"),
        ("Test Study", None, "", None, "cba85cd8c4dae388"),
    ]
    keys = table(rows, "a string, b string, c string, d string, key string").select(
        text.fingerprint([*map(F.col, "abcd")])
    )
    assert rows_of(keys) == [row[-1:] for row in rows]


def test_condition_names(apply):
    lists = [
        "Diabetes, asthma|Cold,  x ",
        "A, bb, ccc",
        "Gout|\xa0GOUT\t",
        "\u0130b",
        " ",
        None,
    ]
    assert apply(text.condition_names, lists) == [
        ["diabetes", "asthma", "cold"],
        ["ccc"],
        ["gout"],
        [],
        [],
        None,
    ]
    assert apply(
        lambda cell: text.condition_names(cell, ";^-", 2), ["MS;a,b^c-de"]
    ) == [["ms", "a,b", "de"]]
    assert apply(lambda cell: text.split_and_strip(cell, ","), ["A|b, c,,A|b"]) == [
        ["A|b", "c", "A|b"]
    ]


def test_joining_nothing_gives_null(apply):
    arrays = [["a", None, "b"], [""], [None], [], None]
    assert apply(
        lambda items: text.join_items(items, "|"), arrays, "array<string>"
    ) == ["a|b", "", None, None, None]


def test_digest_tells_where_one_text_ends(table):
    rows = table([("ab", "c"), ("a", "bc"), ("a", None)], "a string, b string")
    first, second, third = rows_of(rows.select(text.digest(F.col("a"), F.col("b"))))
    assert first != second and third == (None,)


def test_accents_are_removed_from_latin_letters_only(apply):
    written = ["H\xf4pital", "\u0130ZM\u0130R", "Stra\xdfe", "e\u0301", "\u0419"]
    assert apply(text.without_accents, written) == [
        "hopital",
        "izmir",
        "strasse",
        "e",
        "\u0439",
    ]


def test_readable_dates(apply):
    readable = {
        "2021-01-31": date(2021, 1, 31),
        "2004-10": date(2004, 10, 1),
        "2004-2-3": date(2004, 2, 3),
    }
    readable |= {
        "1916": date(1916, 1, 1),
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
    }
    unreadable = [
        "notadate",
        None,
        "2021-02-29",
        " 2021",
        "2021\n",
        "2021-01-01 10:00",
        "1677-09-21",
        "2262-04-12",
    ]
    assert apply(dates.readable_date, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_timestamp_arithmetic_ignores_the_session_time_zone(table):
    skipped_in_new_york = datetime(2026, 3, 8, 2, 30, 0, 250_000)
    rows = table(
        [(datetime(2026, 3, 8, 4), skipped_in_new_york)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    computed = rows.select(
        dates.seconds_between("a", "b"),
        dates.hour_start("b"),
        dates.timestamp_ntz_literal(skipped_in_new_york),
    )
    assert rows_of(computed) == [
        (Decimal("-5399.75"), datetime(2026, 3, 8, 2), skipped_in_new_york)
    ]


def test_percentages_round_half_away_from_zero(table):
    pairs = [
        (part, whole)
        for whole in (3, 8, 800, 20_000, 2 * 10**13)
        for part in (0, 1, 201, -201, 10**9, 10**9 - 1)
    ]
    expected = [
        (float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for part, whole in pairs
    ]
    computed = table([*pairs, (0, 0)], "part bigint, whole bigint").select(
        numbers.percentage("part", "whole")
    )
    assert rows_of(computed) == [*expected, (None,)]
