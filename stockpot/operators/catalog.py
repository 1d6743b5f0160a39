"""Match recipes to image files.

Many recipes share one placeholder image, so every join here handles skew on the image name. The file side is
first deduplicated to one row per name, and file contents are excluded from joins that only need paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.paths import (
    IMAGE_EXTENSIONS,
    file_name,
    has_image_extension,
    image_key,
)
from stockpot.operators.partitioning import skew_join

RECIPE_KEY = ("recipe_id",)
RECORD_KEY = ("file_id", "record_no")


def list_images(files_df: DataFrame) -> DataFrame:
    """Return the path, name, extension, size and top-level flag of every file with an image extension."""
    return (
        files_df.filter(has_image_extension("path"))
        .withColumns(
            {
                "file_name": file_name("path"),
                "ext": F.lower(F.substring_index("path", ".", -1)),
            }
        )
        .selectExpr(
            "path",
            "file_name",
            "left(file_name, length(file_name) - length(ext) - 1) AS stem",
            "ext",
            "bigint(length(content)) AS size_bytes",
            "NOT contains(path, '/') AS top_level",
        )
    )


def with_image_path(
    recipes_df: DataFrame,
    files_df: DataFrame,
    try_bare_name: bool = False,
    key: tuple[str, ...] = RECIPE_KEY,
) -> DataFrame:
    """Add ``image_path``: the first exact match for ``image_name`` plus an extension, or null if there is none.

    If ``try_bare_name`` is set, the name is first tried without adding an extension.
    """
    suffixes = ("", *IMAGE_EXTENSIONS) if try_bare_name else IMAGE_EXTENSIONS
    suffixes_sql = f"array({', '.join(map(repr, suffixes))})"
    image_paths_df = (
        files_df.selectExpr("path", f"posexplode({suffixes_sql}) AS (priority, suffix)")
        .filter("endswith(path, suffix)")
        .groupBy(F.expr("left(path, length(path) - length(suffix)) AS image_name"))
        .agg(F.min("priority").alias("priority"))
        .selectExpr(
            "image_name", f"image_name || {suffixes_sql}[priority] AS image_path"
        )
    )
    return skew_join(
        recipes_df, image_paths_df, "image_name", "left", salt_by=key
    ).select(*recipes_df.columns, "image_path")


def filter_recipes_with_images(
    recipes_df: DataFrame,
    files_df: DataFrame,
    try_bare_name: bool = False,
    key: tuple[str, ...] = RECIPE_KEY,
) -> DataFrame:
    """Return the recipes for which :func:`with_image_path` finds a file."""
    return with_image_path(recipes_df, files_df, try_bare_name, key).filter(
        "image_path IS NOT NULL"
    )


def get_recipe_details(
    recipes_df: DataFrame, files_df: DataFrame, recipe_ids_df: DataFrame
) -> DataFrame:
    """Return the recipes whose ``recipe_id`` is in ``recipe_ids_df``, with ``image_path`` added."""
    return with_image_path(
        recipes_df.join(
            recipe_ids_df.select("recipe_id").distinct(), "recipe_id", "left_semi"
        ),
        files_df,
    )


def list_images_with_keys(files_df: DataFrame, path_col: str = "path") -> DataFrame:
    """Filter to files with an image extension and add an ``image_key`` derived from the file name."""
    return files_df.filter(has_image_extension(path_col)).withColumn(
        "image_key", image_key(file_name(path_col))
    )


def build_folder_index(files_df: DataFrame) -> DataFrame:
    """Return the maximum ``image_path`` and the number of ``candidates`` for each ``image_key``."""
    return (
        list_images_with_keys(files_df)
        .groupBy("image_key")
        .agg(F.max("path").alias("image_path"), F.count("*").alias("candidates"))
    )


def resolve_referenced_images(
    files_df: DataFrame, recipes_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Return the file with the maximum ``key`` for each ``image_key`` referenced by a recipe.

    The last column in ``key`` must be the file path.
    """
    referenced_keys_df = recipes_df.select(
        image_key("image_name").alias("image_key")
    ).distinct()
    deduped_df = (
        list_images_with_keys(files_df.select(*key), key[-1])
        .groupBy("image_key")
        .agg(F.max(F.struct(*key)).alias("file"))
    )
    return deduped_df.join(referenced_keys_df, "image_key").select(
        "image_key", "file.*"
    )


def join_on_image_key(
    recipes_df: DataFrame,
    index_df: DataFrame,
    how: str = "inner",
    key: tuple[str, ...] = RECIPE_KEY,
) -> DataFrame:
    """Join recipes to a table that has one row per ``image_key``."""
    return skew_join(
        recipes_df.withColumn("image_key", image_key("image_name")),
        index_df,
        "image_key",
        how,
        salt_by=key,
    )


def build_initial_index(files_df: DataFrame) -> DataFrame:
    """Build a folder's image index with the schema that :func:`merge_into_index` expects."""
    return build_folder_index(files_df).selectExpr(
        "image_key",
        "image_path AS path",
        "bigint(NULL) AS archive_id",
        "'kept' AS outcome",
    )


def merge_into_index(index_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Upsert archive members into the index. Members override folder files, and later archives override earlier ones.

    Conflicts are resolved by taking a maximum, so the merge is idempotent and independent of arrival order.
    """
    existing_df = index_df.selectExpr(
        "image_key", "path", "archive_id", "outcome != 'inserted' AS in_folder"
    )
    incoming_df = list_images_with_keys(members_df, "member").selectExpr(
        "image_key", "member AS path", "archive_id", "false AS in_folder"
    )
    return (
        existing_df.unionByName(incoming_df)
        .groupBy("image_key")
        .agg(
            F.expr("max(struct(archive_id, path)) AS winner"),
            F.expr("bool_or(in_folder) AS in_folder"),
        )
        .selectExpr(
            "image_key",
            "winner.path",
            "winner.archive_id",
            "CASE WHEN winner.archive_id IS NULL THEN 'kept' WHEN in_folder THEN 'updated' ELSE 'inserted' END outcome",
        )
    )
