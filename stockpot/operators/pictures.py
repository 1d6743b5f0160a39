"""Operators that decode and transform the images in a binary ``content`` column.

Each operator is a single pass with no shuffle. Images are decoded one at a time, and full-size pixel data leaves the
Python worker in small batches as a binary ``pixels`` column. Images are stored as height x width x RGB bytes, and
tensors as 3 x 224 x 224 floats of ``pixel_type``. The 16-bit default resolves one grey level into eight steps.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpot.functions import pixels
from stockpot.functions.png import decode_png
from stockpot.operators.ordering import SEED, random_key
from stockpot.storage import Store, session_settings

logger = logging.getLogger(__name__)

PIXEL_TYPE = "float16"
VIEWS = {
    "whole": pixels.whole_view,
    "centre": pixels.centre_view,
    "shifted": pixels.shifted_view,
    "zoomed": pixels.zoomed_view,
}

# Parquet options for tables with a pixels column. Row groups are kept small to limit reader memory usage.
_PIXEL_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "2",
    "parquet.block.row.count.limit": "32",
    "parquet.enable.dictionary": "false",
    # With statistics enabled, the writer keeps every row group's min and max image in memory until it closes the file.
    "parquet.column.statistics.enabled#pixels": "false",
    "maxRecordsPerFile": "4096",
}

# Session settings for queries that send wide rows to Python. Each Arrow batch is copied several times (in the worker
# and in executor on-heap and off-heap memory), and by default can grow to 10,000 rows or 64 MB.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20),
}

_BATCH_ROWS_WITH_PIXELS = 8
_BATCH_ROWS_WITHOUT_PIXELS = 2048


def map_images(
    files_df: DataFrame,
    output_ddl: str,
    image_fn: Callable[..., dict | None],
    *extra_cols: str,
) -> DataFrame:
    """Replace ``content`` with the ``output_ddl`` columns, computed by ``image_fn`` from the image and ``extra_cols``.

    An unreadable image is passed as None. Columns missing from the result are null, and returning None drops the row.
    """
    added_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(added_schema)
    chunk_size = (
        _BATCH_ROWS_WITH_PIXELS
        if "pixels" in added_schema.names
        else _BATCH_ROWS_WITHOUT_PIXELS
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                inputs = zip(
                    *(chunk[name].to_pylist() for name in ("content", *extra_cols))
                )
                results = [
                    image_fn(decode_png(content), *values)
                    for content, *values in inputs
                ]
                passthrough = chunk.filter(
                    pa.array([result is not None for result in results])
                ).drop_columns("content")
                computed = pa.RecordBatch.from_pylist(
                    [result for result in results if result is not None], arrow_schema
                )
                yield pa.record_batch(
                    passthrough.columns + computed.columns,
                    passthrough.schema.names + computed.schema.names,
                )

    return files_df.mapInArrow(
        process_batches,
        StructType(files_df.drop("content").schema.fields + added_schema.fields),
    )


def _md5_hex(array: np.ndarray) -> str:
    return hashlib.md5(array, usedforsecurity=False).hexdigest()


def _to_bytes(array: np.ndarray) -> bytes:
    # PyArrow never releases a memoryview it converts, so returning a view would leak every image in the worker.
    return array.tobytes()


def save_pixels(df: DataFrame, store: Store, name: str) -> DataFrame:
    """Write a table with a ``pixels`` column, log its location, and return the stored table."""
    with session_settings(store.spark, SMALL_BATCH_SETTINGS):
        stored_df = store.save(name, df, **_PIXEL_TABLE_OPTIONS)
    logger.info("Stored %s", store.latest(name))
    return stored_df


def with_readable_flag(files_df: DataFrame) -> DataFrame:
    """Add a ``readable`` flag indicating whether each file can be decoded as an image."""
    return map_images(
        files_df, "readable boolean", lambda rgb: {"readable": rgb is not None}
    )


def describe_images(files_df: DataFrame) -> DataFrame:
    """Add each image's ``width``, ``height`` and ``mean_rgb``, which are null for unreadable files."""

    def describe(rgb: np.ndarray | None) -> dict:
        return (
            {}
            if rgb is None
            else {
                "width": rgb.shape[1],
                "height": rgb.shape[0],
                "mean_rgb": rgb.mean(axis=(0, 1)),
            }
        )

    return map_images(
        files_df, "width int, height int, mean_rgb array<double>", describe
    )


def decode_images(files_df: DataFrame) -> DataFrame:
    """Add ``readable`` and, for readable files, ``width``, ``height``, the RGB ``pixels`` and their ``pixel_md5``."""

    def build_row(rgb: np.ndarray | None) -> dict:
        if rgb is None:
            return {"readable": False}
        height, width, _ = rgb.shape
        return {
            "readable": True,
            "width": width,
            "height": height,
            "pixel_md5": _md5_hex(rgb),
            "pixels": _to_bytes(rgb),
        }

    return map_images(
        files_df,
        "readable boolean, width int, height int, pixel_md5 string, pixels binary",
        build_row,
    )


def resize_images(files_df: DataFrame) -> DataFrame:
    """Resize readable images to 224 x 224 x RGB bytes by nearest neighbour, adding ``pixel_md5`` and ``cell_means``."""

    def resize(rgb: np.ndarray | None) -> dict | None:
        if rgb is None:
            return None
        resized = pixels.resize_nearest(rgb)
        return {
            "pixel_md5": _md5_hex(resized),
            "cell_means": pixels.nearest_cell_means(rgb),
            "pixels": _to_bytes(resized),
        }

    return map_images(
        files_df, "pixel_md5 string, cell_means array<double>, pixels binary", resize
    )


def normalize_images(files_df: DataFrame, pixel_type: str = PIXEL_TYPE) -> DataFrame:
    """Convert each file to a centre-cropped, normalized tensor, adding its pre-crop size and ``cell_means``."""
    storage_dtype = pixels.get_storage_dtype(pixel_type)

    def normalize(rgb: np.ndarray | None) -> dict:
        view = None if rgb is None else pixels.centre_view(*rgb.shape[:2])
        tensor = pixels.to_normalized_tensor(rgb, view)
        scaled_size = (
            {"scaled_width": view.columns.scaled, "scaled_height": view.rows.scaled}
            if view
            else {}
        )
        cell_means = pixels.average_pool(tensor).ravel().astype(float)
        tensor_bytes = _to_bytes(tensor.astype(storage_dtype))
        return {
            "readable": rgb is not None,
            "cell_means": cell_means,
            "pixels": tensor_bytes,
            **scaled_size,
        }

    output_ddl = "readable boolean, scaled_width int, scaled_height int, cell_means array<double>, pixels binary"
    return map_images(files_df, output_ddl, normalize)


def augment_images(files_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Randomly crop and flip readable images, seeded by path, adding the crop parameters and ``cell_means``."""

    def augment(rgb: np.ndarray | None, row_seed: int) -> dict | None:
        if rgb is None:
            return None
        height, width, _ = rgb.shape
        view = pixels.zoomed_view(height, width, row_seed)
        channels = pixels.crop_and_resize(rgb, view)
        return {
            "width": width,
            "height": height,
            "crop_left": view.columns.start,
            "crop_top": view.rows.start,
            "crop_width": view.columns.length,
            "crop_height": view.rows.length,
            "flipped": view.flipped,
            "cell_means": pixels.average_pool(channels)
            .transpose(1, 2, 0)
            .ravel()
            .astype(float)
            .clip(0, 255),
            "pixels": _to_bytes(np.dstack(channels.round().astype(np.uint8))),
        }

    int_fields = [
        f"{name} int"
        for name in (
            "width",
            "height",
            "crop_left",
            "crop_top",
            "crop_width",
            "crop_height",
        )
    ]
    output_ddl = ", ".join(
        [*int_fields, "flipped boolean, cell_means array<double>, pixels binary"]
    )
    seeded_df = files_df.withColumn("_draw", random_key("augment", "path", seed=seed))
    return map_images(seeded_df, output_ddl, augment, "_draw").drop("_draw")


def with_classifier_input(files_df: DataFrame) -> DataFrame:
    """Add ``readable`` and the 48 classifier input ``features``, which are zeros for unreadable files."""

    def extract_features(rgb: np.ndarray | None) -> dict:
        return {
            "readable": rgb is not None,
            "features": pixels.extract_classifier_features(rgb),
        }

    return map_images(
        files_df, "readable boolean, features array<double>", extract_features
    )


def with_tensors(
    df: DataFrame,
    view_col: Column,
    seed_col: Column,
    encoder: Callable[[np.ndarray], np.ndarray] | None = None,
    pixel_type: str = PIXEL_TYPE,
) -> DataFrame:
    """Add each row's normalized tensor as ``pixels`` or, if an ``encoder`` is given, its encoded ``features``.

    ``view_col`` selects one of ``VIEWS`` per row and ``seed_col`` seeds it. Images that are not ``readable`` produce
    a zero tensor.
    """
    storage_dtype = pixels.get_storage_dtype(pixel_type)

    def build_row(rgb: np.ndarray | None, view_name: str, seed: int) -> dict:
        tensor = pixels.to_normalized_tensor(
            rgb, None if rgb is None else VIEWS[view_name](*rgb.shape[:2], seed)
        )
        payload = (
            {"features": encoder(tensor)}
            if encoder
            else {"pixels": _to_bytes(tensor.astype(storage_dtype))}
        )
        return {"readable": rgb is not None, **payload}

    output_ddl = "readable boolean, " + (
        "features array<float>" if encoder else "pixels binary"
    )
    input_df = df.withColumns({"_view": view_col, "_draw": seed_col})
    return map_images(input_df, output_ddl, build_row, "_view", "_draw").drop(
        "_view", "_draw"
    )


def encode_stored_tensors(
    df: DataFrame, encoder: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace the ``pixels`` from :func:`with_tensors` with encoded ``features``. Run with ``SMALL_BATCH_SETTINGS``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [
                encoder(pixels.deserialize_tensor(value.as_buffer()))
                for value in batch["pixels"]
            ]
            yield batch.drop_columns("pixels").append_column(
                "features", pa.array(features, pa.list_(pa.float32()))
            )

    schema = StructType(
        [*df.drop("pixels").schema, *StructType.fromDDL("features array<float>")]
    )
    # Use mapInArrow: with a column UDF, the executor would buffer a copy of every tensor until its features return.
    return df.mapInArrow(encode_batches, schema)
