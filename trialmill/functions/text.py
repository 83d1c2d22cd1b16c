"""Helpers for trimming, normalizing and splitting text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialmill.functions import ColumnOrName, as_column, quoted

# Unicode whitespace, plus the four separator control characters U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value tokens written by spreadsheets and statistics packages.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

APOSTROPHE = "['\u2019]"

_INVALID_HEADER_CHAR = "[^a-z0-9_]"
_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing Unicode whitespace; ``trim`` removes only U+0020."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: ColumnOrName) -> Column:
    """Strip and lower-case text, for comparisons that ignore case and surrounding whitespace."""
    return F.lower(strip(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def is_empty(text: ColumnOrName) -> Column:
    """Check for null or an empty string. Whitespace-only strings are not empty."""
    return as_column(text).isNull() | (as_column(text) == "")


def missing_to_null(column: str, keep: Collection[str] = ()) -> Column:
    """Replace values that exactly match a missing-value token with null, except those listed in ``keep``."""
    # A SQL expression needs one JVM call for the whole list, whereas isin would make several per token.
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS if token not in keep)
    return F.when(F.expr(f"{quoted(column)} NOT IN ({tokens})"), F.col(quoted(column)))


def header_name(written: str) -> str:
    """Normalize a header: strip, lower-case, and replace each character outside ``[a-z0-9_]`` with an underscore."""
    return re.sub(_INVALID_HEADER_CHAR, "_", written.strip(WHITE_SPACE).lower())


def header_cell(written: ColumnOrName) -> Column:
    """Apply the ``header_name`` normalization to headers stored in a column."""
    return F.regexp_replace(fold(written), _INVALID_HEADER_CHAR, "_")


def recode(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches using a small, fixed mapping; all other values pass through."""
    value = as_column(text)
    return F.coalesce(
        *[F.when(value == old, new) for old, new in replacements.items()], value
    )


def fingerprint(parts: Sequence[Column], length: int = 16) -> Column:
    """Return the first ``length`` hex digits of the MD5 of the pipe-joined ``parts``, encoding null as ``nan``."""
    joined = F.concat_ws("|", *[F.coalesce(part, F.lit("nan")) for part in parts])
    return F.substring(F.md5(joined), 1, length)


def digest(*texts: Column) -> Column:
    """Hash ``texts`` to a compact 16-byte shuffle key; return null if any input is null."""
    return F.unhex(F.md5(F.concat(*[F.md5(text) for text in texts])))


def without_accents(text: ColumnOrName) -> Column:
    """Lower-case text and replace each accented Latin letter with its base letter."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x250))
    }
    ascii_mapping = {
        letter: base for letter, base in base_letters.items() if base.isascii()
    }
    translated = F.lower(
        F.translate(text, "".join(ascii_mapping), "".join(ascii_mapping.values()))
    )
    return F.replace(
        F.regexp_replace(translated, r"[\u0300-\u036f]", ""), F.lit("\xdf"), F.lit("ss")
    )


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lower-cased alphanumeric words, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_LETTER_OR_DIGIT}]+"), 0)


def keep_alphanumeric(text: ColumnOrName) -> Column:
    """Remove all characters except letters and digits."""
    return F.regexp_replace(text, f"[^{_LETTER_OR_DIGIT}]+", "")


def truncate_with_ellipsis(text: ColumnOrName, length: int) -> Column:
    """Truncate text to ``length`` characters for report labels, always appending an ellipsis."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def split_and_strip(text: ColumnOrName, delimiters: str, min_length: int = 1) -> Column:
    """Split text on any of ``delimiters``, strip each token, and drop those shorter than ``min_length``."""
    tokens = F.transform(F.split(text, f"[{re.escape(delimiters)}]"), strip)
    return F.filter(tokens, lambda token: F.length(token) >= min_length)


def condition_names(
    text: ColumnOrName, delimiters: str = ",|", min_length: int = 3
) -> Column:
    """Return the distinct lower-cased names in a delimited list of conditions.

    The length filter runs first, because lower-casing can make a string longer.
    """
    return F.array_distinct(
        F.transform(
            split_and_strip(text, delimiters, min_length), lambda name: F.lower(name)
        )
    )


def count_items(items: ColumnOrName) -> Column:
    """Return the size of an array as a bigint, or 0 for null."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")


def join_items(items: ColumnOrName, separator: str) -> Column:
    """Join an array's non-null items; return null if it has none."""
    return F.when(F.array_max(items).isNotNull(), F.array_join(items, separator))


def join_flagged_names(flags: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose flag is true, or null if there are none."""
    return empty_to_null(
        F.concat_ws(",", *[F.when(flags[name], name) for name in sorted(flags)])
    )
