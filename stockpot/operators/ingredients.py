"""Parse, count and rank ingredients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.ingredients import parse_ingredient_items
from stockpot.operators.ordering import top_n_rows

RANKING_SIZE = 25

# A frequent-items sketch of this size has an error below 1/4,000 of the total occurrence count.
SKETCH_ITEMS = 10_000

_FILLER_BUCKETS = 1000


def explode_items(recipes_df: DataFrame, tidy: bool = False) -> DataFrame:
    """Return one ``recipe_id, pos, item`` row per ingredient item. ``pos`` is 1-based."""
    items_df = recipes_df.select(
        "recipe_id",
        F.posexplode(parse_ingredient_items(tidy=tidy)).alias("index", "item"),
    )
    return items_df.selectExpr("recipe_id", "index + 1 AS pos", "item")


def parse_item_lists(recipes_df: DataFrame) -> DataFrame:
    """Select ``recipe_id`` and ``items``, parsing the ingredients if there is no ``items`` column."""
    return recipes_df.select(
        "recipe_id",
        (
            "items"
            if "items" in recipes_df.columns
            else parse_ingredient_items().alias("items")
        ),
    )


def count_items(recipes_df: DataFrame) -> DataFrame:
    """Compute each item's ``occurrences``, ``recipe_count`` and first occurrence. Supports streaming DataFrames."""
    return (
        parse_item_lists(recipes_df)
        # With an inner explode, Spark would parse the text two more times to filter out empty lists first.
        .selectExpr("*", "posexplode_outer(items) AS (index, item)")
        .filter("item IS NOT NULL")
        .withColumn("first_pos", F.expr("int(array_position(items, item))"))
        .groupBy("item")
        .agg(
            F.count("*").alias("occurrences"),
            F.expr("count_if(first_pos = index + 1) AS recipe_count"),
            F.min("recipe_id").alias("first_recipe_id"),
            F.min_by("first_pos", "recipe_id").alias("first_pos"),
        )
    )


def rank_items(counts_df: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Return the most frequent items with their rank in ``place``. Ties are broken by first occurrence."""
    return top_n_rows(
        counts_df, [-F.col("occurrences"), "first_recipe_id", "first_pos"], top_n
    )


def get_top_items(recipes_df: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Return the most frequent items as ``place, item, occurrences`` rows."""
    return rank_items(count_items(recipes_df).drop("recipe_count"), top_n).select(
        "place", "item", "occurrences"
    )


def estimate_top_items(
    recipes_df: DataFrame,
    top_n: int = RANKING_SIZE,
    max_items_tracked: int = SKETCH_ITEMS,
) -> DataFrame:
    """Return the approximate top items as ``place, item, estimate`` rows, with bounded memory and shuffle size.

    A sketch finds candidates whose frequency exceeds its error bound. If there are too few, the minimum item in each
    of 1,000 hash buckets is added as a fallback. A final pass counts the candidates.
    """
    items_df = explode_items(recipes_df).select("item")
    candidates = items_df.selectExpr(
        f"approx_top_k(item, {top_n}, {max_items_tracked}).item"
    ).first()[0]
    if len(candidates) < top_n:
        fallback_df = items_df.groupBy(F.pmod(F.hash("item"), _FILLER_BUCKETS)).agg(
            F.min("item").alias("item")
        )
        candidates += [row.item for row in fallback_df.collect()]
    counts_df = (
        items_df.filter(F.col("item").isin(candidates))
        .groupBy("item")
        .agg(F.count("*").alias("estimate"))
    )
    return top_n_rows(counts_df, [-F.col("estimate"), "item"], top_n)
