"""Read raw files, folders and archives into DataFrames that match the input table schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.paths import file_name
from stockpot.operators.ordering import number_rows
from stockpot.sources.archive_files import unpack_archive_files
from stockpot.sources.listing import list_files, relative_to, with_content
from stockpot.sources.photos import convert_photos
from stockpot.storage import is_file, materialize


def read_images(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively read the files at ``paths`` as rows of ``path, modified_at, content``.

    JPEG, GIF, BMP and all PNG variants are normalized to plain PNG. Other files pass through unchanged.
    """
    return convert_photos(
        with_content(list_files(spark, paths).drop("size_bytes")), "path"
    ).drop("format")


def read_members(listing_df: DataFrame, path: str) -> DataFrame:
    """Read each file of the archive or folder listed at ``path`` as ``member, modified_at, content, error``."""
    if is_file(listing_df.sparkSession, path):
        unpacked_df = unpack_archive_files(
            listing_df.withColumn("archive_id", F.lit(1))
        )
        return unpacked_df.select(
            "member",
            listing_df.select("modified_at").scalar().alias("modified_at"),
            "content",
            "error",
        )
    files_df = relative_to(with_content(listing_df), path)
    return files_df.selectExpr(
        "path AS member", "modified_at", "content", "string(NULL) AS error"
    )


def require_readable_members(members_df: DataFrame, path: str) -> DataFrame:
    """Validate the materialized output of :func:`read_members` and drop its ``error`` column.

    Raises ``ValueError`` if any member could not be read.
    """
    if (
        error_row := members_df.filter("error IS NOT NULL")
        .select("member", "error")
        .first()
    ):
        raise ValueError(
            f"{error_row.member or 'The table of contents'} of {path} is damaged: {error_row.error}"
        )
    return members_df.drop("error")


def read_image_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder tree or archive as the ``image_files`` table, with paths relative to its root."""
    members_df = require_readable_members(
        materialize(read_members(list_files(spark, [path]), path)), path
    )
    return convert_photos(members_df.withColumnRenamed("member", "path"), "path").drop(
        "format"
    )


def list_input_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """List the files at ``path`` as ``<kind>_id, <kind>_name, path``, with ids from 1 in modification time order."""
    numbered_df, _ = number_rows(list_files(spark, [path]), "modified_at", "path")
    return numbered_df.select(
        F.expr(f"pos + 1 AS {kind}_id"), file_name("path").alias(f"{kind}_name"), "path"
    )


def read_input_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read the files from :func:`list_input_files`, replacing ``path`` with each file's full ``content``."""
    return with_content(list_input_files(spark, path, kind)).drop("path")
