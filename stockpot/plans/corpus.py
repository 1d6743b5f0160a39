"""Jobs that profile, clean and search the recipe table, and join it to the image files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.cards import render_recipe_card
from stockpot.operators import catalog, cleaning, titles
from stockpot.operators.batches import SMALL_TRAINING
from stockpot.operators.partitioning import repartition_if_small
from stockpot.operators.pictures import with_readable_flag
from stockpot.sources.tables import Tables

__all__ = [
    "null_profile",
    "fill_missing",
    "clean_recipe_text",
    "stage_counts",
    "resolve_image_paths",
    "recipes_with_images",
    "recipes_missing_images",
    "join_images_normalized",
    "search_titles",
    "match_first_title",
    "render_recipe_cards",
]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required recipe column."""
    return cleaning.count_nulls(Tables(spark, data_dir).read("recipes"))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes that have an image name, with missing text fields filled with placeholders."""
    recipes = Tables(spark, data_dir).read("recipes").dropna(subset="image_name")
    return cleaning.fill_placeholders(recipes).select(
        "recipe_id", *cleaning.REQUIRED_COLUMNS
    )


def clean_recipe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete and very short recipes, clean the rest and render each as one training string."""
    recipes = repartition_if_small(Tables(spark, data_dir).read("recipes"), "recipe_id")
    return cleaning.clean_recipes(recipes).select(
        "recipe_id", "ingredients", "instructions", "text"
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipes remaining after each stage of the small model's data preparation."""
    tables = Tables(spark, data_dir)
    files = tables.read("image_files").select("path", "content")
    referenced_images = catalog.resolve_referenced_images(
        files, tables.read("recipes"), ("path",)
    )
    checked_images = with_readable_flag(
        repartition_if_small(files.join(referenced_images, "path"), "path")
    )
    recipes = cleaning.normalize_recipe_text(
        repartition_if_small(tables.read("recipes"), "recipe_id")
    ).select(
        "recipe_id",
        "image_name",
        cleaning.is_complete().alias("complete"),
        (cleaning.is_complete() & cleaning.is_long_enough()).alias("cleaned"),
    )
    stage_exprs = {
        "read": "count(*)",
        "complete": "count_if(complete)",
        "cleaned": "count_if(cleaned)",
        "matched": "count_if(cleaned AND readable IS NOT NULL)",
        "readable": "count_if(cleaned AND readable)",
        "sampled": f"bigint(bround(count_if(cleaned AND readable) * {SMALL_TRAINING.sample_share}))",
    }
    return (
        catalog.join_on_image_key(recipes, checked_images, "left")
        .selectExpr(f"array({', '.join(stage_exprs.values())}) AS counts")
        .select(
            "counts", F.posexplode(F.lit(list(stage_exprs))).alias("index", "stage")
        )
        .selectExpr(
            "index + 1 AS stage_no",
            "stage",
            "counts[index] AS remaining",
            "counts[greatest(0, index - 1)] - counts[index] AS dropped",
        )
    )


def resolve_image_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each recipe's image name to the first matching .jpg, .jpeg or .png file, or null if there is none."""
    tables = Tables(spark, data_dir)
    return catalog.with_image_path(
        tables.read("recipes").select("recipe_id", "image_name"),
        tables.read("image_files"),
    )


def _load_named_recipes(tables: Tables) -> DataFrame:
    recipes = (
        tables.read("recipes")
        .select("recipe_id", "title", "image_name")
        .dropna(subset="image_name")
    )
    return catalog.with_image_path(
        cleaning.fill_placeholders(recipes),
        tables.read("image_files"),
        try_bare_name=True,
    )


def recipes_with_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes whose image name matches a file, either as is or with an extension appended."""
    return _load_named_recipes(Tables(spark, data_dir)).filter("image_path IS NOT NULL")


def recipes_missing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes that have an image name but no matching file."""
    return (
        _load_named_recipes(Tables(spark, data_dir))
        .filter("image_path IS NULL")
        .drop("image_path")
    )


def join_images_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join recipes to images on a normalized key that ignores case, spacing, punctuation, extension and directory."""
    tables = Tables(spark, data_dir)
    matched = catalog.join_on_image_key(
        tables.read("recipes"), catalog.build_folder_index(tables.read("image_files"))
    )
    return matched.select("recipe_id", "image_key", "image_path", "candidates")


def search_titles(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = titles.DISH_KEYWORDS
) -> DataFrame:
    """For each term, return all recipes whose title contains it, ignoring case."""
    return titles.match_title_terms(
        Tables(spark, data_dir).read("recipes"), terms
    ).select("term", "recipe_id", "title")


def match_first_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first matching recipe for each title search request, or null if there is no match."""
    tables = Tables(spark, data_dir)
    requests = tables.requests("time", "similar_title").select(
        "request_id", "kind", "title_term"
    )
    return titles.with_first_match(requests, tables.read("recipes"))


def render_recipe_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every titled recipe as a text card with its ingredients, instructions, quantities and image."""
    tables = Tables(spark, data_dir)
    recipes = repartition_if_small(
        tables.read("recipes").filter("title IS NOT NULL"), "recipe_id"
    )
    return catalog.with_image_path(recipes, tables.read("image_files")).select(
        "recipe_id", render_recipe_card().alias("card")
    )
