"""Format recipes as single strings for model input and output, and repair malformed model output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.functions.text import (
    SPACE_CHAR_CLASS,
    WORD_CHAR_CLASS,
    find_all,
    render,
    trim,
)

TITLE = "TITLE:"
INGREDIENTS = "INGREDIENTS:"
INSTRUCTIONS = "INSTRUCTIONS:"
UNKNOWN_TITLE = "Unknown"
EMPTY_SECTION = "None"

# Group 1 captures an item: a single-quoted span, or a run of words followed by a comma or the end of the line.
# Other runs are consumed without capturing, so the regex engine does not retry the match from each of their words.
_WORD_BOUNDARY_PATTERN = f"(?:(?<=[{WORD_CHAR_CLASS}])(?![{WORD_CHAR_CLASS}])|(?<![{WORD_CHAR_CLASS}])(?=[{WORD_CHAR_CLASS}]))"
_WORD_RUN_PATTERN = f"{_WORD_BOUNDARY_PATTERN}[{WORD_CHAR_CLASS}{SPACE_CHAR_CLASS},-]+"
_ITEM_PATTERN = rf"('[^']*'|{_WORD_RUN_PATTERN}(?=[{SPACE_CHAR_CLASS}]*,|[{SPACE_CHAR_CLASS}]*\z))|{_WORD_RUN_PATTERN}"


def format_recipe_text(separator: str = "\n", **fields: Column) -> Column:
    """Concatenate the title, ingredients and instructions, each prefixed with its marker. Nulls render as empty."""
    sections = (
        f"{TITLE} {{title}}",
        f"{INGREDIENTS} {{ingredients}}",
        f"{INSTRUCTIONS} {{instructions}}",
    )
    return render(separator.join(sections), **fields)


def starts_with_title(text: Column) -> Column:
    """Return whether the text starts with the title marker, ignoring leading whitespace. False for null."""
    return F.coalesce(text.rlike(rf"\A[{SPACE_CHAR_CLASS}]*+{TITLE}"), F.lit(False))


def is_malformed(text: Column) -> Column:
    """Return whether any of the three markers is missing. True for null."""
    has_all_markers = (
        text.contains(TITLE) & text.contains(INGREDIENTS) & text.contains(INSTRUCTIONS)
    )
    return ~F.coalesce(has_all_markers, F.lit(False))


def distinct_lines(text: Column) -> Column:
    """Return the distinct non-blank lines, untrimmed, in order of first occurrence."""
    return F.array_distinct(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CHAR_CLASS}]"))
    )


def _strip_marker(line: Column, marker: str) -> Column:
    return trim(F.replace(line, F.lit(marker)))


def extract_title(lines: Column) -> Column:
    """Return the first non-placeholder title in the trimmed lines, falling back to ``UNKNOWN_TITLE``."""
    titles = F.transform(
        F.filter(lines, lambda line: line.startswith(TITLE)),
        lambda line: _strip_marker(line, TITLE),
    )
    return F.coalesce(
        F.get(F.array_remove(titles, UNKNOWN_TITLE), 0), F.lit(UNKNOWN_TITLE)
    )


def split_sections(lines: Column) -> Column:
    """Group trimmed lines into sections, starting a new one at each section marker. Title lines are dropped."""
    body = F.array_join(F.filter(lines, lambda line: ~line.startswith(TITLE)), "\n")
    return F.split(body, f"\n(?={INGREDIENTS}|{INSTRUCTIONS})")


def _extract_section_lines(sections: Column, marker: str) -> Column:
    def split_lines(section: Column) -> Column:
        lines = F.split(section, "\n")
        return F.transform(
            lines,
            lambda line, index: F.when(
                index == 0, _strip_marker(line, marker)
            ).otherwise(line),
        )

    return F.flatten(
        F.transform(
            F.filter(sections, lambda section: section.startswith(marker)), split_lines
        )
    )


def extract_ingredients(sections: Column) -> Column:
    """Return the distinct items from all ingredient sections as a comma-separated string."""
    matches = F.flatten(
        F.transform(
            _extract_section_lines(sections, INGREDIENTS),
            lambda line: find_all(line, _ITEM_PATTERN, 1),
        )
    )
    items = F.transform(
        matches,
        lambda match: F.when(
            match.startswith("'"), F.btrim(match, F.lit("'"))
        ).otherwise(trim(match)),
    )
    return F.regexp_replace(
        F.array_join(F.array_distinct(F.array_remove(items, "")), ", "),
        r"\A\z",
        EMPTY_SECTION,
    )


def extract_instructions(sections: Column) -> Column:
    """Return the lines from all instruction sections, joined with spaces."""
    has_instructions = F.exists(
        sections, lambda section: section.startswith(INSTRUCTIONS)
    )
    joined = F.array_join(
        F.array_remove(_extract_section_lines(sections, INSTRUCTIONS), ""), " "
    )
    return F.when(has_instructions, joined).otherwise(EMPTY_SECTION)
