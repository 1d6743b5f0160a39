"""Jobs that estimate recipe preparation and cooking times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpot.functions.cards import render_time_report
from stockpot.operators import timing
from stockpot.operators.catalog import get_recipe_details
from stockpot.operators.partitioning import skew_join, repartition_if_small
from stockpot.operators.titles import with_first_match
from stockpot.sources.reports import save_request_reports
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize

__all__ = ["estimate_times", "answer_time_requests", "time_quantiles_approx"]

REPORTS = "time_reports"

_MINUTE_COLUMNS = ("prep_minutes", "cook_minutes", "total_minutes")


def _load_recipes_with_times(tables: Tables) -> DataFrame:
    return timing.with_times(repartition_if_small(tables.read("recipes"), "recipe_id"))


def estimate_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recipe's preparation, cooking and total minutes from its steps, time phrases and difficulty."""
    return _load_recipes_with_times(Tables(spark, data_dir)).select(
        "recipe_id", "step_count", *_MINUTE_COLUMNS
    )


def time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of total minutes for each difficulty level."""
    return timing.compute_time_quantiles(
        _load_recipes_with_times(Tables(spark, data_dir))
    )


def answer_time_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """For each time request, estimate the times of the first recipe with a matching title and write a report."""
    tables = Tables(spark, data_dir, cook_requests=requests)
    recipes = tables.read("recipes")
    matches = materialize(
        with_first_match(
            tables.requests("time").select("request_id", "title_term"), recipes
        )
    )
    recipe_times = timing.with_times(
        get_recipe_details(recipes, tables.read("image_files"), matches)
    )
    estimates = materialize(
        skew_join(
            matches, recipe_times, "recipe_id", "left", salt_by=["request_id"]
        ).select(
            "request_id",
            "recipe_id",
            "title",
            *_MINUTE_COLUMNS,
            "image_path",
            render_time_report().alias("report"),
        )
    )
    save_request_reports(estimates, Store(spark, output_dir), REPORTS)
    return estimates.drop("report")
