"""Preparation and cooking time estimates for recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions import timing
from stockpot.functions.text import coalesce_text


def with_times(recipes: DataFrame) -> DataFrame:
    """Add ``step_count``, ``prep_minutes``, ``cook_minutes`` and ``total_minutes``."""
    instructions = coalesce_text("instructions")
    return (
        recipes.withColumn("step_count", timing.step_count(instructions))
        .withColumn("prep_minutes", timing.prep_minutes(F.col("step_count")))
        .withColumn("cook_minutes", timing.cook_minutes(instructions))
        .withColumn(
            "total_minutes",
            F.expr("prep_minutes + cook_minutes")
            + timing.base_minutes(F.col("difficulty")),
        )
    )


def compute_time_quantiles(recipe_times: DataFrame) -> DataFrame:
    """Aggregate ``total_minutes`` by difficulty: exact count, min and max, and approximate p50, p90 and p99."""
    difficulty = F.lower("difficulty")
    return (
        recipe_times.groupBy(
            F.when(difficulty.isin(*timing.BASE_MINUTES), difficulty)
            .otherwise("other")
            .alias("difficulty")
        )
        .agg(
            F.count("total_minutes").alias("recipe_count"),
            F.min("total_minutes").alias("min_minutes"),
            F.max("total_minutes").alias("max_minutes"),
            F.percentile_approx("total_minutes", [0.5, 0.9, 0.99]).alias("quantiles"),
        )
        .filter("recipe_count > 0")
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )
