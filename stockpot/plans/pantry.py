"""Pantry jobs that suggest a recipe based on four ingredients a user already has."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.cards import render_pantry_report
from stockpot.functions.ingredients import parse_ingredient_items
from stockpot.operators import pantry
from stockpot.operators.catalog import with_image_path
from stockpot.operators.ingredients import RANKING_SIZE, get_top_items, parse_item_lists
from stockpot.operators.partitioning import skew_join
from stockpot.plans.ingredients import load_ingredient_texts
from stockpot.sources.reports import save_request_reports
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize

__all__ = [
    "validate_pantries",
    "suggest_pantry_recipes",
    "shopping_list",
    "pantry_answer_table",
    "write_pantry_reports",
]

REPORTS = "pantry_reports"

_SUGGESTION_COLUMNS = (
    "request_id",
    "pantry",
    "status",
    "recipe_id",
    "title",
    "matches",
    "missing",
    "needed",
    "image_path",
)


class ItemCatalog(NamedTuple):
    """The ``ranking`` of the most frequent items and the parsed item lists of all ``recipes``.

    Only ranked items are valid pantry entries.
    """

    ranking: list[Row]
    recipes: DataFrame

    @property
    def listed(self) -> list[str]:
        """The item names in rank order."""
        return [row.item for row in self.ranking]


def build_item_catalog(tables: Tables) -> ItemCatalog:
    """Parse all ingredient lists, materialize them for downstream reuse, and rank the items by frequency."""
    recipes = materialize(parse_item_lists(load_ingredient_texts(tables)))
    return ItemCatalog(sorted(get_top_items(recipes).collect()), recipes)


def precompute_best_recipes(catalog: ItemCatalog) -> DataFrame:
    """Return the best recipe for every possible pantry ``mask``."""
    pantries = pantry.enumerate_pantries(catalog.recipes.sparkSession, catalog.listed)
    return pantry.find_best_recipes(pantries, catalog.recipes, catalog.listed)


def _match_pantries_to_recipes(
    tables: Tables, catalog: ItemCatalog
) -> tuple[DataFrame, DataFrame]:
    """Return each request's pantry and the full record of the best recipe for each distinct ``mask``."""
    request_pantries = pantry.build_pantries(tables.requests("pantry"), catalog.listed)
    pantries = request_pantries.select("request_id", "pantry", "status", "mask")
    # Safe to broadcast: there is at most one row for each of the 12,650 possible pantries.
    best_matches = F.broadcast(
        pantry.find_best_recipes(pantries, catalog.recipes, catalog.listed)
    )
    return pantries, tables.read("recipes").join(best_matches, "recipe_id").withColumn(
        "items", parse_ingredient_items()
    )


def _write_suggestion_reports(tables: Tables, store: Store) -> DataFrame:
    catalog = build_item_catalog(tables)
    pantries, best_recipes = _match_pantries_to_recipes(tables, catalog)
    best_recipes = with_image_path(
        materialize(best_recipes), tables.read("image_files")
    )
    suggestions = materialize(
        skew_join(pantries, best_recipes, "mask", "left", salt_by=["request_id"])
        .withColumn("needed", F.expr("sort_array(array_except(items, pantry))"))
        .withColumn(
            "report",
            F.when(
                F.expr("status = 'ok'"),
                render_pantry_report(catalog.ranking, RANKING_SIZE),
            ),
        )
        .select(*_SUGGESTION_COLUMNS, "report")
    )
    save_request_reports(suggestions.filter("status = 'ok'"), store, REPORTS)
    return suggestions


def validate_pantries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pantry entry against the 25 most frequent items, giving a reason for each rejected entry."""
    tables = Tables(spark, data_dir)
    return pantry.validate_entries(
        tables.requests("pantry"), build_item_catalog(tables).listed
    )


def suggest_pantry_recipes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each pantry request, suggest the recipe that matches the most of its four items and needs the fewest others.

    Requests with fewer than four valid entries are marked ``incomplete``. A text report is written for all others.
    """
    return _write_suggestion_reports(
        Tables(spark, data_dir), Store(spark, output_dir)
    ).drop("report")


def write_pantry_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Write and return a report for each pantry request with status ``ok``."""
    suggestions = _write_suggestion_reports(
        Tables(spark, data_dir, cook_requests=requests), Store(spark, output_dir)
    )
    return suggestions.filter("status = 'ok'").select("request_id", "report")


def shopping_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item of each suggested recipe, flagging whether it is already in the pantry."""
    tables = Tables(spark, data_dir)
    pantries, best_recipes = _match_pantries_to_recipes(
        tables, build_item_catalog(tables)
    )
    return (
        skew_join(pantries, best_recipes, "mask", salt_by=["request_id"])
        .selectExpr(
            "request_id", "recipe_id", "pantry", "posexplode(items) AS (index, item)"
        )
        .selectExpr(
            "request_id",
            "index + 1 AS pos",
            "recipe_id",
            "item",
            "array_contains(pantry, item) AS held",
        )
    )


def pantry_answer_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a lookup table with the suggested recipe for every valid pantry."""
    catalog = build_item_catalog(Tables(spark, data_dir))
    item_exprs = (
        f"items[{index}] AS item_{index + 1}" for index in range(pantry.PANTRY_SIZE)
    )
    lookup = precompute_best_recipes(catalog).withColumn(
        "items", pantry.decode_pantry_mask(catalog.listed)
    )
    return Store(spark, output_dir).save(
        "pantry_lookup",
        lookup.selectExpr(*item_exprs, "recipe_id", "matches", "missing"),
    )
