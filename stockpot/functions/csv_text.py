"""Column expressions for parsing CSV text stored in a column.

Spark's CSV reader works on paths and applies one header to all files, and ``from_csv`` takes a single record.
Input files arrive as table rows, each with its own header, so they are parsed with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.functions.text import find_all

# Strings treated as null when they match the entire field.
NA_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive groups prevent backtracking. The inner quantifiers are greedy because Java has a fast path only for those.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]+|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_DECIMAL_PATTERN = (
    r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"
)


def record_fields(record: Column) -> Column:
    """Split a record, given without its line terminator, into fields. Quotes are preserved."""
    return find_all(F.concat(F.lit(","), record), f",({_FIELD_PATTERN})", 1)


def parse_header(text: Column) -> Column:
    """Return the fields of the first record with quotes preserved, or an empty array if there are no records."""
    return F.flatten(
        F.transform(
            F.array_remove(F.array(F.regexp_extract(text, _RECORD_PATTERN, 1)), ""),
            record_fields,
        )
    )


def parse_records(text: Column) -> Column:
    """Return the records after the header as arrays of fields with quotes preserved. Empty lines are skipped."""
    records = F.filter(
        find_all(text, _RECORD_PATTERN, 1),
        lambda record, index: (index > 0) & (record != ""),
    )
    return F.transform(records, record_fields)


def is_truncated(record: Column) -> Column:
    """Check whether a record ends inside a quoted field."""
    return F.try_element_at(record, F.lit(-1)).rlike(rf'\A"{_QUOTED_CONTENT_PATTERN}\z')


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    # Fast path: most quoted fields have no inner quotes, so slicing the bytes avoids regex matching and decoding.
    stripped = F.substring(field.cast("binary"), 2, F.octet_length(field) - 2).cast(
        "string"
    )
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return (
        F.when(~field.startswith('"'), field)
        .when(field.endswith('"') & ~stripped.contains('"'), stripped)
        .otherwise(F.concat(unescaped, F.regexp_extract(field, pattern, 2)))
    )


def null_if_missing(value: Column) -> Column:
    """Convert empty strings and missing-value markers such as ``NA`` to null."""
    return F.when(
        ~F.array_contains(F.split(F.lit(",".join(NA_VALUES)), ","), value), value
    )


def parse_decimal(value: Column) -> Column:
    """Cast the value to double if it is a decimal number, otherwise return null."""
    return F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))
