"""Post-processing of raw model output. Input rows have an ``image_path`` and a ``text``, which is null on failure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions import recipe_text as layout
from stockpot.functions.paths import file_name, file_stem
from stockpot.functions.text import render, title_case, trim

# Generic phrases that models emit regardless of the image, and the dishes for which they are plausible.
GENERIC_LINE = "baking sheet"
GENERIC_RECIPE_PHRASES = ("baking sheet", "preheat oven")
OVEN_DISHES = ("turkey", "pork", "shrimp")

DEFAULT_TEMPLATE = "default"
FALLBACK_NOTICE = "[SIMULATED]\n"
FAILURE_NOTICE = "Error: Failed to generate recipe for {image_path}"

Templates = Sequence[tuple[str, str]]


def _lowercase_file_name() -> Column:
    return F.lower(file_name("image_path"))


def _is_oven_dish() -> Column:
    return _lowercase_file_name().rlike("|".join(OVEN_DISHES))


def _first_matching_template(templates: Templates) -> Column:
    """Return the text of the first template whose keyword occurs in the file name."""
    name = _lowercase_file_name()
    return F.coalesce(
        *(F.when(name.contains(keyword), text) for keyword, text in templates),
        F.expr("string(NULL)"),
    )


def filter_useful_lines() -> Column:
    """Return the lines of ``text``, excluding blank, duplicate and generic lines."""
    lines = layout.distinct_lines(F.col("text"))
    return F.filter(
        lines, lambda line: ~F.lower(line).contains(GENERIC_LINE) | _is_oven_dish()
    )


def restructure(generations_df: DataFrame, templates: Templates) -> DataFrame:
    """Add ``recipe``: the filtered lines reformatted as a title, deduplicated ingredients and instructions.

    If a template's keyword occurs in the file name, that template's title is used.
    """
    template_titles = [
        (keyword, text.split("\n")[0].replace(f"{layout.TITLE} ", ""))
        for keyword, text in templates
    ]
    recipe = layout.format_recipe_text(
        title=F.coalesce(
            _first_matching_template(template_titles),
            layout.extract_title(F.col("_lines")),
        ),
        ingredients=layout.extract_ingredients(F.col("_sections")),
        instructions=layout.extract_instructions(F.col("_sections")),
    )
    return (
        generations_df.withColumn("_lines", F.transform(filter_useful_lines(), trim))
        .withColumn("_sections", layout.split_sections(F.col("_lines")))
        .withColumn("recipe", F.when(F.isnotnull("text"), recipe))
        .drop("_lines", "_sections")
    )


def repair_recipes(generations_df: DataFrame, templates: Templates) -> DataFrame:
    """Add the restructured ``recipe`` and ``is_fallback``. Failed or generic output gets a labelled template."""
    default_text = next(
        (text for keyword, text in templates if keyword == DEFAULT_TEMPLATE), None
    )
    if default_text is None:
        raise ValueError(
            f"The templates need one with the keyword '{DEFAULT_TEMPLATE}'"
        )
    is_generic = (
        F.lower("recipe").rlike("|".join(GENERIC_RECIPE_PHRASES)) & ~_is_oven_dish()
    )
    fallback = F.concat(
        F.lit(FALLBACK_NOTICE),
        F.coalesce(_first_matching_template(templates), F.lit(default_text)),
    )
    return (
        restructure(generations_df, templates)
        .withColumn("is_fallback", F.isnull("text") | is_generic)
        .withColumn(
            "recipe", F.when(F.col("is_fallback"), fallback).otherwise(F.col("recipe"))
        )
    )


def enforce_titles(generations_df: DataFrame) -> DataFrame:
    """Add ``recipe`` and a ``status`` of kept, titled or failed. Missing titles are derived from the file name."""
    text = F.col("text")
    status = (
        F.when(text.isNull(), "failed")
        .when(layout.starts_with_title(text), "kept")
        .otherwise("titled")
    )
    default_title = title_case(
        F.replace(file_stem("image_path"), F.lit("_"), F.lit(" "))
    )
    recipe = (
        F.when(F.expr("status = 'failed'"), render(FAILURE_NOTICE))
        .when(
            F.expr("status = 'titled'"),
            render(layout.TITLE + " {name}\n{text}", name=default_title),
        )
        .otherwise(text)
    )
    return generations_df.withColumn("status", status).withColumn("recipe", recipe)


def with_titled_text(generations_df: DataFrame) -> DataFrame:
    """Prepend a title to ``text`` where it is missing. Failed generations stay null."""
    titled_df = enforce_titles(generations_df).withColumn(
        "text", F.expr("if(text IS NULL, NULL, recipe)")
    )
    return titled_df.select(generations_df.columns)
