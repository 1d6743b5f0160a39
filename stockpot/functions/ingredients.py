"""Column expressions for parsing ingredient text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.functions.text import SPACE_CHAR_CLASS, find_all, render

# A leading number is treated as a quantity when followed by one of these units.
UNITS = (
    "teaspoon",
    "tablespoon",
    "cup",
    "ounce",
    "oz",
    "lb",
    "pound",
    "clove",
    "large",
    "small",
    "medium",
)

# Preparation notes that follow an ingredient after a comma and are not ingredients themselves.
PREPARATION_TERMS = (
    "chopped",
    "coarsely chopped",
    "cored",
    "crushed",
    "diced",
    "divided",
    "finely chopped",
    "freshly ground",
    "grated",
    "ground",
    "halved",
    "melted",
    "minced",
    "peeled",
    "plus more",
    "room temperature",
    "sliced",
    "smashed",
    "thinly sliced",
    "trimmed",
)

_STRING_LITERAL_PATTERN = (
    r"""(?:'(?:[^'\\\r\n]++|\\[^\r\n])*+'|"(?:[^"\\\r\n]++|\\[^\r\n])*+")"""
)
_LIST_LITERAL_PATTERN = (
    rf"\A\s*+\[\s*+(?:{_STRING_LITERAL_PATTERN}\s*+(?:,\s*+|(?=\])))*+\]\s*+\z"
)
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_STRING_PART_PATTERN = (
    _SURROGATE_PAIR_PATTERN
    + r"""|\\u\p{XDigit}{4}|\\x\p{XDigit}{2}|\\[\\'"nrt]?|[^\\]+"""
)
_ESCAPES = {r"\\": "\\", r"\'": "'", r"\"": '"', r"\n": "\n", r"\r": "\r", r"\t": "\t"}


def _build_item_pattern(tidy: bool) -> str:
    """Build a regex that matches a comma followed by an ingredient item, capturing the item in group 1."""
    whitespace = f"[{SPACE_CHAR_CLASS}]*+"
    unit_suffix = rf"s?\.?(?![^,{SPACE_CHAR_CLASS}])" if tidy else ""
    quantity = f"[0-9]++(?:/[0-9]++)?{whitespace}(?:{'|'.join(UNITS)}){unit_suffix}"
    preparation_note = rf"(?:{'|'.join(PREPARATION_TERMS)}){whitespace}(?:,|\z)"
    return f",{whitespace}(?:{quantity})?+{whitespace}(?!{preparation_note})([^,]*[^,{SPACE_CHAR_CLASS}])"


def parse_ingredient_items(
    ingredients: Column | str = "ingredients", tidy: bool = False
) -> Column:
    """Parse ingredient text into lowercase items, preserving order and duplicates. Null gives an empty array.

    Quotes, one leading quantity per item and standalone preparation notes are removed. By default, list brackets
    are kept and units match without a word boundary, so ``2 cups flour`` gives ``s flour``. With ``tidy``, brackets
    are also removed and units match only as whole words, so it gives ``flour``.
    """
    text = render(",{text}", text=ingredients)
    for character in "'\"[]" if tidy else "'\"":
        text = F.replace(text, F.lit(character))
    return find_all(F.lower(text), _build_item_pattern(tidy), 1)


def to_item_set(items: Column) -> Column:
    """Deduplicate items and sort them by code point, so that equal sets compare as equal arrays."""
    return F.sort_array(F.array_distinct(items))


def _unescape_part(part: Column) -> Column:
    code_bytes = F.unhex(F.regexp_replace(part, r"\\[ux]", ""))
    escape_map = F.create_map(
        *(F.lit(text) for pair in _ESCAPES.items() for text in pair)
    )
    return (
        F.when(part.rlike(r"\A\\u[dD][89a-fA-F]..\z"), "\N{REPLACEMENT CHARACTER}")
        .when(part.startswith("\\u"), F.decode(code_bytes, "UTF-16BE"))
        .when(part.startswith("\\x"), F.decode(code_bytes, "ISO-8859-1"))
        .otherwise(F.coalesce(F.try_element_at(escape_map, part), part))
    )


def _parse_string_literal(literal: Column) -> Column:
    body = F.substring(literal, 2, F.length(literal) - 2)
    unescaped = F.array_join(
        F.transform(find_all(body, _STRING_PART_PATTERN), _unescape_part), ""
    )
    return F.when(literal.contains("\\"), unescaped).otherwise(body)


def parse_list_literal(text: Column) -> Column:
    """Parse a list literal such as ``['rice', "cook's salt"]`` into a string array, or return null if invalid."""
    return F.when(
        text.rlike(_LIST_LITERAL_PATTERN),
        F.transform(find_all(text, _STRING_LITERAL_PATTERN), _parse_string_literal),
    )
