"""Splitting and typing CSV that is held in a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialmill.functions import ColumnOrName, as_column

# The kinds of cell from narrow to wide, and the type that a column of each kind is stored as.
CELL_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "number": "double",
    "text": "string",
}

# Possessive quantifiers keep matching linear and off the stack, however long a field is.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+{_UNQUOTED_CONTENT}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNTERMINATED_QUOTE = rf'(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'


def split_records(body: ColumnOrName) -> Column:
    """The records of a whole file, without byte-order mark and empty lines."""
    return F.regexp_extract_all(
        F.regexp_replace(body, r"\A\ufeff", ""), F.lit(_RECORD), 0
    )


def extract_header(body: ColumnOrName) -> Column:
    """The first of ``body_records``, found without splitting the rest; null if there is none."""
    return F.nullif(
        F.regexp_extract(body, rf"\A\ufeff?+(?:\r?\n)*+({_RECORD})", 1), F.lit("")
    )


def is_truncated(body: ColumnOrName) -> Column:
    """Whether a whole file ends inside a quoted field."""
    return as_column(body).rlike(
        rf'\A\ufeff?+(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+[,\n])*+"{_QUOTED_CONTENT}\z'
    )


def ends_inside_quotes(line: ColumnOrName, begins_inside: bool) -> Column:
    """Whether a quoted field is open at the end of ``line``. A quote opens one only as its first character."""
    pattern = (
        rf'\A{_QUOTED_CONTENT}(?:\z|"[^,]*+,{_UNTERMINATED_QUOTE})'
        if begins_inside
        else rf"\A{_UNTERMINATED_QUOTE}"
    )
    return F.when(
        as_column(line).contains('"'), as_column(line).rlike(pattern)
    ).otherwise(begins_inside)


def split_raw_fields(record: ColumnOrName) -> Column:
    """The fields of one record, still quoted."""
    matched = F.regexp_extract_all(
        F.concat(F.lit(","), as_column(record)), F.lit(f",({_FIELD})"), 1
    )
    return F.when(as_column(record).contains('"'), matched).otherwise(
        F.split(record, ",")
    )


def is_well_formed_record(line: ColumnOrName, width: int) -> Column:
    """Whether a line, taken by itself, is a record of ``width`` fields in which every quote is in its proper place."""
    field = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
    return as_column(line).rlike(
        rf"\A(?!\r?\z)(?:{field},){{{width - 1}}}+{field}\r?\z"
    )


def unquote(field: Column) -> Column:
    """The text of a written field. Whatever follows its closing quote is kept as it is."""
    inside, after = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT})"(.*)', group)
        for group in (1, 2)
    )
    return (
        F.when(~field.startswith('"'), field)
        .when(
            F.locate('"', field, 2) == F.length(field),
            field.substr(F.lit(2), F.length(field) - 2),
        )
        .when(
            field.rlike(rf'\A"{_QUOTED_CONTENT}"'),
            F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after),
        )
        .otherwise(field)
    )


def parse_fields(record: ColumnOrName) -> Column:
    """The unquoted fields of one record."""
    return F.transform(split_raw_fields(record), unquote)


def widest_type(value: Column) -> Column:
    """Aggregate: the first of ``CELL_TYPES`` that fits every value, untrimmed. Null fits all."""
    kinds = list(CELL_TYPES)
    width = (
        F.when(value.rlike(r"\A[+-]?[0-9]{1,18}\z"), kinds.index("integer"))
        .when(value.rlike(r"\A[+-]?[0-9]++(\.[0-9]++)?\z"), kinds.index("number"))
        .when(value.isNotNull(), kinds.index("text"))
    )
    return F.get(F.lit(kinds), F.coalesce(F.max(width), F.lit(kinds.index("empty"))))
