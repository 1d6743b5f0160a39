"""Ingredient similarity search jobs, both per request and across the whole corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.cards import render_recipe_card, render_similarity_report
from stockpot.operators import set_join, similarity
from stockpot.operators.catalog import get_recipe_details
from stockpot.operators.partitioning import skew_join
from stockpot.sources.reports import save_request_reports
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize

__all__ = [
    "similar_by_title",
    "similar_by_ingredients",
    "write_similarity_reports",
    "ingredient_jaccard",
    "recipe_families",
    "related_recipes_approx",
]

BY_TITLE = "similar_title"
BY_LIST = "similar_list"
REPORTS = "similarity_reports"


def _process_requests(
    tables: Tables, store: Store, top_n: int, *kinds: str
) -> tuple[DataFrame, DataFrame]:
    """Run a single search for all requests of the given kinds, write their reports, and return ``(matches, reports)``."""
    recipes = tables.read("recipes")
    query_dfs = (
        (
            similarity.build_queries_by_title(tables.requests(kind), recipes)
            if kind == BY_TITLE
            else similarity.build_queries_by_ingredients(tables.requests(kind))
        )
        for kind in kinds
    )
    matches = materialize(
        similarity.find_most_similar(
            reduce(DataFrame.unionByName, query_dfs), recipes, top_n
        )
    )

    # Add each request's target recipe at rank 0 so that it is rendered the same way as the matches.
    targets = matches.filter("coalesce(place, 1) = 1").selectExpr(
        "request_id", "target_id", "0", "target_id", "NULL"
    )
    report_rows = matches.union(targets).filter("recipe_id IS NOT NULL")
    details = get_recipe_details(recipes, tables.read("image_files"), report_rows)
    cards = details.select(
        "recipe_id", "title", "image_path", render_recipe_card().alias("card")
    )
    enriched = materialize(
        skew_join(report_rows, cards, "recipe_id", salt_by=["request_id"])
    )

    reports = (
        enriched.unionByName(
            tables.requests(*kinds).select("request_id"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(
            F.expr("max(card) FILTER (WHERE place = 0) AS target"),
            F.expr(
                "sort_array(collect_list(struct(place, card)) FILTER (WHERE place > 0)).card AS cards"
            ),
        )
        .select(
            "request_id",
            render_similarity_report(F.col("target"), F.col("cards")).alias("report"),
        )
    )
    save_request_reports(reports, store, REPORTS)
    columns = (
        "request_id",
        "place",
        "target_id",
        "recipe_id",
        "title",
        "similarity",
        "image_path",
    )
    return enriched.filter("place > 0").select(*columns), reports


def similar_by_title(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = similarity.NEIGHBOUR_COUNT,
) -> DataFrame:
    """For each title search, find and report the ``top_n`` recipes most similar to the first matching recipe.

    Recipes with the same title as that recipe are excluded.
    """
    matches, _ = _process_requests(
        Tables(spark, data_dir), Store(spark, output_dir), top_n, BY_TITLE
    )
    return matches


def similar_by_ingredients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = similarity.NEIGHBOUR_COUNT,
) -> DataFrame:
    """For each user-supplied ingredient list, find and report the ``top_n`` most similar recipes."""
    matches, _ = _process_requests(
        Tables(spark, data_dir), Store(spark, output_dir), top_n, BY_LIST
    )
    return matches.drop("target_id")


def write_similarity_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
    top_n: int = similarity.NEIGHBOUR_COUNT,
) -> DataFrame:
    """Write and return a report for every similarity request, including those with no matches."""
    tables = Tables(spark, data_dir, cook_requests=requests)
    _, reports = _process_requests(
        tables, Store(spark, output_dir), top_n, BY_TITLE, BY_LIST
    )
    return reports


def ingredient_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all recipe pairs with a Jaccard similarity of at least 3/5, among recipes with three or more items."""
    return set_join.find_similar_pairs(Tables(spark, data_dir).read("recipes"))


def recipe_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster recipes into families of variants: the connected components of the ingredient similarity graph."""
    return set_join.cluster_recipe_families(Tables(spark, data_dir).read("recipes"))


def related_recipes_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save up to three approximate nearest neighbours per recipe. Only those with similarity under 1/2 can be missed."""
    related = similarity.related_recipes(Tables(spark, data_dir).read("recipes"))
    return Store(spark, output_dir).save("related_recipes", related)
