"""Convert photos in common formats to the plain PNG stored in the image tables."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions import png
from stockpot.operators.partitioning import skew_join, repartition_if_small
from stockpot.sources.files import resolve_file_system
from stockpot.storage import (
    list_names,
    materialize_with_metric,
    qualify_path,
    session_settings,
    temporary_folder,
    temporary_tables,
)

# Approximate number of photos staged as individual temporary files at any one time.
PHOTOS_PER_BATCH = 100_000
# Spark's default file open cost of 4 MB would launch a task for every 32 photos.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": str(2**16)}

# Magic bytes at the start of each image format.
_SIGNATURES = {
    "png": png.SIGNATURE,
    "jpeg": b"\xff\xd8\xff",
    "gif": b"GIF8",
    "bmp": b"BM",
}
_JPEG_SCAN, _JPEG_END = b"\xff\xda", b"\xff\xd9"


def _needs_conversion(kind: str | None, content: bytes) -> bool:
    if kind == "png":
        return png.is_unsupported(content)
    # Skip truncated JPEGs, because the decoder would fill the missing pixels with grey.
    return (
        content.rfind(_JPEG_END) > content.rfind(_JPEG_SCAN)
        if kind == "jpeg"
        else kind is not None
    )


def _encode_png(images: pa.Array) -> pa.Array:
    def encode_image(image: dict) -> bytes | None:
        if image["height"] <= 0:
            return None
        bgr = np.frombuffer(image["data"], np.uint8).reshape(
            image["height"], image["width"], -1
        )
        return png.encode_png(
            bgr.repeat(3, axis=2) if bgr.shape[2] == 1 else bgr[..., 2::-1]
        )

    return pa.array([encode_image(image.as_py()) for image in images], pa.binary())


def _detect_formats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each file's ``format`` and, if it needs conversion, its SHA-256 ``digest``."""
    for batch in batches:
        formats, digests = [], []
        for content in (value.as_py() or b"" for value in batch["content"]):
            formats.append(
                next(
                    (
                        kind
                        for kind, signature in _SIGNATURES.items()
                        if content.startswith(signature)
                    ),
                    None,
                )
            )
            digests.append(
                hashlib.sha256(content).hexdigest()
                if _needs_conversion(formats[-1], content)
                else None
            )
        batch_with_format = batch.append_column(
            "format", pa.array(formats, pa.string())
        )
        yield batch_with_format.append_column("digest", pa.array(digests, pa.string()))


def _decode_batch(photos_df: DataFrame, target: str) -> None:
    """Convert a batch of photos to PNG and write ``digest, png`` rows to ``target`` as Parquet.

    Spark's image source only reads files, so the photos are staged as temporary files until the write completes.
    """
    spark = photos_df.sparkSession

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = resolve_file_system(staging_uri)
        for batch in batches:
            for digest, content in zip(batch["digest"].to_pylist(), batch["content"]):
                with file_system.open_output_stream(
                    temp_path := f"{folder}/.{uuid.uuid4().hex}"
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{folder}/{digest}")
            yield batch.select(["digest"])

    with temporary_tables(spark):
        staging_uri = qualify_path(spark, temporary_folder(spark))
        repartition_if_small(photos_df, "digest").mapInArrow(
            stage_files, "digest string"
        ).write.format("noop").mode("append").save()
        images_df = (
            spark.read.format("image")
            .load(staging_uri)
            .selectExpr("_metadata.file_name AS digest", "image")
        )
        with session_settings(spark, _SMALL_FILES_CONF):
            images_df.select(
                "digest", F.arrow_udf(_encode_png, "binary")("image").alias("png")
            ).write.parquet(target)


def _decode_distinct_photos(photos_df: DataFrame, num_batches: int) -> DataFrame:
    """Return the converted ``png`` for each distinct ``digest``, decoding one batch at a time."""
    spark = photos_df.sparkSession
    folder = temporary_folder(spark)
    batched_df = photos_df.selectExpr(
        "digest", "content", f"pmod(xxhash64(digest), {num_batches}) AS wave"
    )
    batched_df.hint("rebalance", "wave").write.partitionBy("wave").parquet(
        f"{folder}/photos"
    )
    for partition in (
        name
        for name in list_names(spark, f"{folder}/photos")
        if name.startswith("wave=")
    ):
        _decode_batch(
            spark.read.parquet(f"{folder}/photos/{partition}"),
            f"{folder}/decoded/{partition}",
        )
    return spark.read.parquet(f"{folder}/decoded").drop("wave")


def convert_photos(
    files_df: DataFrame, *key: str, wave_photos: int = PHOTOS_PER_BATCH
) -> DataFrame:
    """Add each file's ``format``, detected from its magic bytes, and convert image ``content`` to plain PNG.

    Photos that need conversion are deduplicated and decoded by Spark's image source in batches of about
    ``wave_photos``. Non-image and undecodable files pass through unchanged. The ``key`` columns salt the join to avoid
    skew from duplicate photos.
    """
    detected_df = files_df.mapInArrow(
        _detect_formats, f"{files_df.schema.toDDL()}, format string, digest string"
    )
    detected_df, num_pending = materialize_with_metric(detected_df, F.count("digest"))
    unchanged_df = detected_df.filter("digest IS NULL").drop("digest")
    pending_df = detected_df.filter("digest IS NOT NULL")
    if not num_pending:
        return unchanged_df
    decoded_df = _decode_distinct_photos(
        pending_df, math.ceil(num_pending / wave_photos)
    ).hint("merge")
    converted_df = skew_join(pending_df, decoded_df, "digest", "left", salt_by=key)
    return unchanged_df.union(
        converted_df.withColumn("content", F.coalesce("png", "content")).select(
            unchanged_df.columns
        )
    )
