"""Meal planning jobs that build daily plans from calorie, protein, carb and fat targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.operators import meals
from stockpot.operators.meal_search import DEFAULT_ATTEMPTS, search_plans
from stockpot.operators.meal_swaps import improve_plans
from stockpot.sources.reports import save_rejects, save_request_reports
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize

__all__ = [
    "plan_meals",
    "score_meal_plans",
    "meal_plan_report",
    "meal_plan_groceries",
    "improve_meal_plans",
]

REPORTS_NAME = "meal_reports"


def _load_scored_drafts(tables: Tables) -> DataFrame:
    targets = meals.get_meal_targets(tables.requests("meal"))
    return meals.score_drafts(
        tables.read("plan_drafts"), targets, tables.read("recipes")
    )


def plan_meals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Search random plans of three to five recipes (5,000 by default) per meal request and report the selected plan.

    The first plan scoring under 10 is selected, falling back to the best score with ties broken by earliest attempt.
    Requests with a missing target are saved as rejects.
    """
    tables = Tables(spark, data_dir, cook_requests=requests)
    store = Store(spark, output_dir)
    requests = tables.requests("meal")
    recipes = tables.read("recipes")
    save_rejects(
        meals.get_incomplete_requests(requests), store, "rejected_meal_requests"
    )
    plans = materialize(
        search_plans(meals.get_meal_targets(requests), recipes, attempts)
    )
    save_request_reports(
        meals.build_plan_reports(plans, recipes, tables.read("image_files")),
        store,
        REPORTS_NAME,
    )
    return plans.selectExpr(
        "request_id", "attempt", "recipe_ids", *meals.TOTAL_COLUMNS, "score"
    )


def score_meal_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each draft plan by the weighted percentage deviation of its totals from the request's targets."""
    return _load_scored_drafts(Tables(spark, data_dir)).selectExpr(
        "request_id",
        "attempt",
        "size(recipe_ids) AS meals",
        *meals.TOTAL_COLUMNS,
        "score",
    )


def meal_plan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best draft plan for each request and compare its totals with the targets."""
    best_plans = meals.select_best_plans(_load_scored_drafts(Tables(spark, data_dir)))
    return best_plans.select("*", F.inline(meals.compare_totals_to_targets())).select(
        "request_id",
        "macro",
        "attempt",
        "recipe_ids",
        "total",
        "target",
        "difference",
        "percent_off",
        "direction",
    )


def meal_plan_groceries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grocery list for each request's selected draft plan."""
    tables = Tables(spark, data_dir)
    return meals.build_grocery_lists(
        meals.select_best_plans(_load_scored_drafts(tables)), tables.read("recipes")
    )


def improve_meal_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Improve each selected draft one meal at a time until it scores under 10 or no recipe lowers the score."""
    tables = Tables(spark, data_dir)
    return improve_plans(
        meals.select_best_plans(_load_scored_drafts(tables)), tables.read("recipes")
    )
