"""Validation, null handling and text cleaning for recipes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions.recipe_text import UNKNOWN_TITLE, format_recipe_text
from stockpot.functions.text import (
    SPACE_CHAR_CLASS,
    WORD_CHAR_CLASS,
    collapse_whitespace,
)
from stockpot.operators.partitioning import filter_without_pushdown

REQUIRED_COLUMNS = ("title", "ingredients", "instructions", "image_name")

# Defaults for null text values, and for text columns that are missing from the schema.
PLACEHOLDERS = {
    "title": "No title available",
    "ingredients": "No ingredients available",
    "instructions": "No instructions available",
}
MISSING_COLUMN_DEFAULTS = {
    "title": UNKNOWN_TITLE,
    "ingredients": "",
    "instructions": "",
}

# Cleaned text with at most this many characters is too short for training.
SHORT_INGREDIENTS_LENGTH = 10
SHORT_INSTRUCTIONS_LENGTH = 20


def count_nulls(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Count nulls in a single pass, returning one ``column_name, null_rows, total_rows`` row per column."""
    counts_df = df.agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in columns),
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    return counts_df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, null_rows)", "total_rows"
    )


def fill_placeholders(recipes_df: DataFrame) -> DataFrame:
    """Fill null titles, ingredients and instructions with placeholder text."""
    return recipes_df.fillna(
        {
            name: text
            for name, text in PLACEHOLDERS.items()
            if name in recipes_df.columns
        }
    )


def add_missing_columns(recipes_df: DataFrame) -> DataFrame:
    """Add missing text columns with default values, so that rows can be formatted as recipes."""
    missing_columns = {
        name: F.lit(text)
        for name, text in MISSING_COLUMN_DEFAULTS.items()
        if name not in recipes_df.columns
    }
    return recipes_df.withColumns(missing_columns)


def is_complete() -> Column:
    """Return a predicate that is true when all required columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def is_long_enough() -> Column:
    """Return a predicate that is true when the cleaned ingredients and instructions are long enough for training."""
    return F.expr(
        f"length(ingredients) > {SHORT_INGREDIENTS_LENGTH} AND length(instructions) > {SHORT_INSTRUCTIONS_LENGTH}"
    )


def normalize_recipe_text(recipes_df: DataFrame) -> DataFrame:
    """Strip list syntax and symbols from ingredients, and collapse whitespace in instructions."""
    return recipes_df.withColumns(
        {
            "ingredients": F.regexp_replace(
                "ingredients", f"[^{WORD_CHAR_CLASS}{SPACE_CHAR_CLASS},.-]", ""
            ),
            "instructions": collapse_whitespace("instructions"),
        }
    )


def clean_recipes(recipes_df: DataFrame) -> DataFrame:
    """Keep complete recipes that are long enough after normalization, and add the training ``text`` column."""
    valid_df = filter_without_pushdown(
        normalize_recipe_text(recipes_df.filter(is_complete())), is_long_enough()
    )
    return valid_df.withColumn("text", format_recipe_text(" "))
