"""Incremental jobs. Each processes the files that have arrived since its last run and returns its output table.

Checkpoints are stored under ``output_dir``, so pass the same directory on every run. To run a query continuously
instead, start the writers in :mod:`stockpot.streaming.queries` with a trigger of your choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpot.functions.pixels import NUM_POOLED_FEATURES
from stockpot.models.layers import Classifier
from stockpot.operators.partitioning import is_small_input
from stockpot.plans.classification import PIXEL_HEAD, picture_model
from stockpot.plans.pantry import precompute_best_recipes, build_item_catalog
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize
from stockpot.streaming import queries

__all__ = [
    "stream_recipe_upserts",
    "stream_top_ingredients",
    "stream_pantry_suggestions",
    "stream_image_predictions",
    "stream_epoch_losses",
    "stream_format_errors",
]


def _append(rows: DataFrame, store: Store, name: str) -> DataFrame:
    queries.run_available_now(queries.append_exactly_once(rows, store, name))
    return store.spark.read.schema(rows.schema).parquet(store.path(name))


def stream_recipe_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming CSV files into the recipe table, keeping the latest record for each title and image."""
    store = Store(spark, output_dir)
    queries.run_available_now(
        queries.upsert_recipes(Tables(spark, data_dir).stream("recipe_files"), store)
    )
    return queries.recipe_table(store).read()


def stream_top_ingredients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ranking of the 25 most frequent items as recipes arrive."""
    store = Store(spark, output_dir)
    queries.run_available_now(
        queries.rank_ingredients(Tables(spark, data_dir).stream("recipes"), store)
    )
    return queries.ingredient_ranking(store).select("place", "item", "occurrences")


def stream_pantry_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each incoming pantry request exactly once, using a precomputed lookup of all possible pantries."""
    tables = Tables(spark, data_dir)
    catalog = build_item_catalog(tables)
    suggestions = queries.pantry_answers(
        tables.stream("cook_requests"),
        catalog.listed,
        materialize(precompute_best_recipes(catalog)),
    )
    return _append(suggestions, Store(spark, output_dir), queries.PANTRY_ANSWERS)


def stream_image_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the dish in each image exactly once as files arrive in the image table.

    The first run saves its classifier and recipe lookup, and later runs reuse them unless ``model_dir`` is given. This
    keeps an image's prediction independent of which other images had arrived when the stream was restarted.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    if model_dir or not store.latest("stream_model"):
        weights, recipes = picture_model(tables, model_dir)
        classifier = Classifier.load(weights, PIXEL_HEAD, NUM_POOLED_FEATURES)
        store.save("stream_lookup", recipes.select("title", "recipe_id"))
        store.save("stream_model", weights)
    else:
        classifier = Classifier.load(
            store.load("stream_model"), PIXEL_HEAD, NUM_POOLED_FEATURES
        )
    image_files = tables.stream("image_files")
    if is_small_input(tables.read("image_files")):
        image_files = image_files.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return _append(
        queries.best_guesses(image_files, classifier, store.load("stream_lookup")),
        store,
        queries.PREDICTIONS,
    )


def stream_epoch_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update loss curves from live training logs, correcting them when a restarted run re-logs batches."""
    store = Store(spark, output_dir)
    queries.run_available_now(
        queries.track_losses(Tables(spark, data_dir).stream("batch_losses"), store)
    )
    return queries.loss_table(store).read()


def stream_format_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count failures and format errors in incoming model output per run and UTC day."""
    store = Store(spark, output_dir)
    queries.run_available_now(
        queries.track_format_errors(
            Tables(spark, data_dir).stream("generations"), store
        )
    )
    return queries.format_error_table(store).read()
