"""Jobs that repair generated recipes and write one report per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.cards import render_result_block
from stockpot.operators import repair
from stockpot.operators.partitioning import repartition_if_small
from stockpot.sources.reports import save_run_reports
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize

__all__ = [
    "dedupe_lines",
    "restructure_recipes",
    "run_inference",
    "run_inference_titled",
]


def _load_generations(tables: Tables) -> DataFrame:
    return repartition_if_small(tables.generations(), "generation_id")


def publish_reports(recipes: DataFrame, store: Store, *extra_columns: str) -> DataFrame:
    """Write one text report per run and return the ``recipe`` rows with their rendered ``block`` and ``extra_columns``."""
    block = render_result_block(F.col("recipe")).alias("block")
    results = materialize(
        recipes.select("generation_id", "run_id", *extra_columns, "recipe", block)
    )
    report_sections = results.selectExpr(
        "run_id", "generation_id AS position", "block AS text"
    )
    save_run_reports(report_sections, store, "inference_reports")
    return results


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blank, duplicate and generic lines from each generated text."""
    generations = Tables(spark, data_dir).generations().filter("text IS NOT NULL")
    return generations.withColumn("lines", repair.filter_useful_lines()).select(
        "generation_id",
        F.array_join("lines", "\n").alias("text"),
        F.size("lines").alias("line_count"),
    )


def restructure_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restructure each generated text into three lines: title, deduplicated ingredients and instructions."""
    tables = Tables(spark, data_dir)
    generations = _load_generations(tables).filter("text IS NOT NULL")
    return repair.restructure(generations, tables.keywords("template")).select(
        "generation_id", "recipe"
    )


def run_inference(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair generated texts, replace failed or generic ones with a flagged fallback template, and write the reports."""
    tables = Tables(spark, data_dir)
    repaired = repair.repair_recipes(
        _load_generations(tables), tables.keywords("template")
    )
    return publish_reports(repaired, Store(spark, output_dir), "is_fallback")


def run_inference_titled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill in missing titles of generated texts from their file names and write the reports."""
    return publish_reports(
        repair.enforce_titles(Tables(spark, data_dir).generations()),
        Store(spark, output_dir),
        "status",
    )
