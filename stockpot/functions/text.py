"""Unicode-aware helpers for string columns."""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character classes, without the enclosing brackets. Java's built-in \s and \w match only ASCII, and its regex
# engine matches explicitly listed characters much faster than ranges.
SPACE_CHAR_CLASS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\p{Z}"
WORD_CHAR_CLASS = r"\p{L}\p{N}_"
_CASED_CHAR_CLASS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def fold(text: Column | str) -> Column:
    """Normalize user input by trimming and lowercasing it."""
    return F.lower(trim(text))


def coalesce_text(text: Column | str, default: str = "") -> Column:
    """Replace null with a default string."""
    return F.coalesce(text, F.lit(default))


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of a regex."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal, possibly empty. It is sent to the JVM as one JSON value instead of per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    return F.regexp_replace(
        text, f"[{SPACE_CHAR_CLASS}](?:[{SPACE_CHAR_CLASS}]++|(?<! ))", " "
    )


def title_case(text: Column | str) -> Column:
    """Capitalize every run of cased letters, so that ``tart-mini`` becomes ``Tart-Mini``."""
    runs = find_all(text, f"[{_CASED_CHAR_CLASS}]+|[^{_CASED_CHAR_CLASS}]+")
    return F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")


def render(template: str, **fields: Column) -> Column:
    """Fill ``{name}`` placeholders from ``fields``, falling back to the column of that name. Nulls render as empty."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(fields.get(name, name))
    return F.concat_ws("", *parts)


def format_decimal(number: Column | str, decimal_places: int) -> Column:
    """Format a number to fixed decimal places, with half-even rounding and no thousands separators."""
    return F.call_function("format_number", number, F.lit(f"{0:.{decimal_places}f}"))


def format_integer(number: Column) -> Column:
    """Format a number as an integer, truncating toward zero. Null renders as ``?``."""
    return F.coalesce(
        number.try_cast("bigint").cast("string"), format_decimal(number, 0), F.lit("?")
    )
