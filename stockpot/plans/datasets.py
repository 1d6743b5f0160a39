"""Jobs that label, sample, split and select recipes."""

from __future__ import annotations

import logging
from fractions import Fraction

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.operators import labels, sampling, selection
from stockpot.operators.catalog import (
    RECIPE_KEY,
    RECORD_KEY,
    filter_recipes_with_images,
)
from stockpot.operators.cleaning import REQUIRED_COLUMNS, count_nulls, fill_placeholders
from stockpot.operators.titles import DISH_KEYWORDS
from stockpot.plans.ingestion import ingest_records
from stockpot.sources.tables import Tables
from stockpot.storage import Store, materialize

__all__ = [
    "encode_labels",
    "one_hot_labels",
    "materialize_recipe_lookup",
    "sample_exact",
    "split_ordered",
    "split_random",
    "split_stratified",
    "split_summary",
    "prepare_classifier_data",
    "select_diverse",
    "select_for_inference",
    "select_named_targets",
]

logger = logging.getLogger(__name__)

VALIDATION_FRACTION = Fraction(1, 5)
CLASSIFIER_BATCH_SIZE = 16
EVALUATION_PICKS, INFERENCE_PICKS = 10, 5


def _build_examples(
    recipes: DataFrame, tables: Tables, key: tuple[str, ...] = RECIPE_KEY
) -> DataFrame:
    """Build classifier examples: rows with an image file and null text filled. Image names may include an extension."""
    filled_recipes = fill_placeholders(recipes.select(*key, *REQUIRED_COLUMNS))
    return filter_recipes_with_images(
        filled_recipes, tables.read("image_files"), try_bare_name=True, key=key
    )


def load_classifier_examples(tables: Tables) -> DataFrame:
    """Load classifier examples from the recipe table."""
    return _build_examples(tables.read("recipes"), tables)


def recipe_lookup(tables: Tables, store: Store) -> DataFrame:
    """Load the labelled examples from the store, building them if they do not exist yet."""

    def build_lookup() -> DataFrame:
        examples = load_classifier_examples(tables)
        label_dictionary, num_classes = labels.label_dictionary(examples)
        labels.require_examples(num_classes)
        return labels.with_labels(examples, label_dictionary, RECIPE_KEY)

    return store.reuse("recipe_lookup", build_lookup)


def encode_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the titles of recipes with images, from 0 in code point order, and save the dictionary."""
    examples = load_classifier_examples(Tables(spark, data_dir))
    label_dictionary, _ = labels.label_dictionary(
        examples, F.min("recipe_id").alias("first_recipe_id")
    )
    return Store(spark, output_dir).save("label_dictionary", label_dictionary)


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the title of each recipe with an image as a sparse vector."""
    examples = load_classifier_examples(Tables(spark, data_dir))
    label_dictionary, num_classes = labels.label_dictionary(examples)
    return labels.with_labels(examples, label_dictionary, RECIPE_KEY).selectExpr(
        "recipe_id",
        f"{num_classes}L AS width",
        "array(label) AS hot_indices",
        "array(1D) AS hot_values",
    )


def materialize_recipe_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the labelled table of recipes with images, or reuse it if a complete one already exists."""
    return recipe_lookup(Tables(spark, data_dir), Store(spark, output_dir))


def _load_recipe_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("recipes").select("recipe_id")


def sample_exact(
    spark: SparkSession, data_dir: str, fraction: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Draw a deterministic sample of exactly 60% of the recipes, rounded down."""
    return sampling.draw_sample(_load_recipe_ids(spark, data_dir), RECIPE_KEY, fraction)


def split_ordered(
    spark: SparkSession, data_dir: str, train_fraction: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Split the recipes in source order: the first 80% for training and the rest for validation."""
    return sampling.split_in_order(
        _load_recipe_ids(spark, data_dir), RECIPE_KEY, train_fraction
    )


def split_random(
    spark: SparkSession, data_dir: str, train_fraction: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Split the recipes at random: exactly 90%, rounded down, for training and the rest for validation."""
    return sampling.split_at_random(
        _load_recipe_ids(spark, data_dir), RECIPE_KEY, train_fraction
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the recipes with images, stratified by title. Titles that occur once stay in the training set."""
    examples = load_classifier_examples(Tables(spark, data_dir)).select(
        "recipe_id", "title"
    )
    return sampling.stratified_split(examples, RECIPE_KEY, "title", VALIDATION_FRACTION)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, title count and steps per epoch of the stratified training and validation sets."""
    examples = load_classifier_examples(Tables(spark, data_dir))
    quotas, num_classes = sampling.validation_quotas(
        examples.groupBy("title").count(), "title", VALIDATION_FRACTION
    )
    labels.require_two_classes(num_classes)
    return sampling.summarize_splits(quotas, CLASSIFIER_BATCH_SIZE)


def prepare_classifier_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a labelled, stratified classifier dataset from the input CSV files and the image directory.

    Saves the records, the quarantined files, the null counts, the label dictionary and the labelled table.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, output_dir)
    records = ingest_records(tables, store)
    store.save("missing_values", count_nulls(records))
    examples = materialize(
        _build_examples(records, tables, RECORD_KEY).drop("image_name")
    )
    label_dictionary, num_classes = labels.label_dictionary(examples)
    labels.require_examples(num_classes)
    labels.require_two_classes(num_classes)
    split_examples = sampling.stratified_split(
        examples, RECORD_KEY, "title", VALIDATION_FRACTION
    )
    labelled = labels.with_labels(
        split_examples, store.save("label_dictionary", label_dictionary), RECORD_KEY
    )
    return store.save(
        "labelled_records", labelled.select(*examples.columns, "label", "split")
    )


def _load_candidates(tables: Tables) -> DataFrame:
    return filter_recipes_with_images(
        tables.read("recipes"), tables.read("image_files")
    )


def select_diverse(
    spark: SparkSession, data_dir: str, picks: int = EVALUATION_PICKS
) -> DataFrame:
    """Select ten diverse recipes with images for evaluation: one per dish keyword, then random ones."""
    return selection.pick_by_keyword(
        _load_candidates(Tables(spark, data_dir)), DISH_KEYWORDS[:picks], picks
    )


def _is_unreadable_table_error(error: Exception, table: str) -> bool:
    """Return whether the error indicates a missing or corrupt table, as opposed to a cluster failure."""
    message = str(error)
    if isinstance(error, FileNotFoundError):
        return f"'{table}'" in message
    return any(
        "FAILED_READ_FILE" in line and f"/{table}.parquet" in line
        for line in message.splitlines()
    )


def select_for_inference(
    spark: SparkSession, data_dir: str, picks: int = INFERENCE_PICKS
) -> DataFrame:
    """Select five diverse images for recipe generation, falling back to random files if the recipes are unreadable."""
    try:
        return select_diverse(spark, data_dir, picks)
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        if not _is_unreadable_table_error(error, "recipes"):
            raise
        logger.warning(
            "The recipes cannot be read, so pictures are picked at random",
            exc_info=True,
        )
        return selection.pick_random_files(
            Tables(spark, data_dir).read("image_files"), picks
        )


def load_target_patterns(tables: Tables) -> list[str]:
    """Load the image name patterns of the fixed evaluation dishes."""
    return [pattern for pattern, _ in tables.keywords("target")]


def select_named_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fixed evaluation dishes by image name, padding to ten with random recipes that have images."""
    tables = Tables(spark, data_dir)
    return selection.pick_by_image_name(
        _load_candidates(tables), load_target_patterns(tables), EVALUATION_PICKS
    )
