"""Jobs that parse and count ingredients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.ingredients import parse_list_literal
from stockpot.operators import ingredients
from stockpot.operators.partitioning import repartition_if_small
from stockpot.sources.tables import Tables

__all__ = [
    "parse_ingredients",
    "parse_ingredients_tidy",
    "decode_ingredient_lists",
    "ingredient_counts",
    "top_ingredients",
    "top_ingredients_approx",
]


def load_ingredient_texts(tables: Tables) -> DataFrame:
    """Load ``recipe_id, ingredients`` for all recipes, repartitioned for parallel parsing."""
    return repartition_if_small(
        tables.read("recipes").select("recipe_id", "ingredients"), "recipe_id"
    )


def parse_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each recipe's ingredients into lowercase items, stripping leading measurements and preparation notes."""
    return ingredients.explode_items(load_ingredient_texts(Tables(spark, data_dir)))


def parse_ingredients_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ingredients into items, also stripping list brackets and leftover plural unit suffixes."""
    return ingredients.explode_items(
        load_ingredient_texts(Tables(spark, data_dir)), tidy=True
    )


def decode_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ingredient list literals into arrays without evaluating them as code. Non-list values keep their raw text."""
    decoded = load_ingredient_texts(Tables(spark, data_dir)).withColumn(
        "entries", parse_list_literal(F.col("ingredients"))
    )
    return decoded.selectExpr(
        "recipe_id",
        "entries IS NOT NULL AS is_list",
        "entries",
        "if(entries IS NULL, ingredients, NULL) AS raw",
    )


def ingredient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's occurrence count, recipe count and first occurrence."""
    return ingredients.count_items(load_ingredient_texts(Tables(spark, data_dir)))


def top_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 25 most frequent items, breaking ties by first occurrence."""
    return ingredients.get_top_items(load_ingredient_texts(Tables(spark, data_dir)))


def top_ingredients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25 most frequent items with a sketch, for vocabularies too large to count exactly."""
    return ingredients.estimate_top_items(
        load_ingredient_texts(Tables(spark, data_dir))
    )
