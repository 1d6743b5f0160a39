"""Find expired data in an output folder. Deletion is left to the folder's owner."""

from __future__ import annotations

import io
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpot.sources.files import SUCCESS_MARKER
from stockpot.sources.listing import list_files, relative_to, with_content
from stockpot.storage import ARRAYS_FILE, materialize, qualify_path

GRACE_PERIOD = timedelta(days=1)

# Captures a result folder and a retention unit within it: either a version or a part of a streaming upsert table.
_RETENTION_UNIT_PATTERN = r"(?s)\A(.+?)/(v[0-9]{5,}|parts/[0-9a-f]{32}/[^/]+)/"


def _list_retention_units(files: DataFrame) -> DataFrame:
    """Aggregate files to one row per ``result`` and ``unit``. The ``version`` number is null for table parts."""
    result, unit = (
        F.regexp_extract("path", _RETENTION_UNIT_PATTERN, group) for group in (1, 2)
    )
    return (
        files.withColumns({"result": result, "unit": unit})
        .filter("unit != ''")
        .groupBy(
            "result", "unit", F.expr("try_cast(substr(unit, 2) AS bigint) AS version")
        )
        .agg(
            F.expr(
                f"bool_or(path = concat_ws('/', result, unit, '{SUCCESS_MARKER}')) AS complete"
            ),
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )


def _read_referenced_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for content in (value.as_py() for batch in batches for value in batch["content"]):
        with np.load(io.BytesIO(content)) as manifest:
            units = [
                folder[folder.rindex("parts/") :]
                for folder in manifest["folders"].tolist()
            ]
        yield pa.record_batch({"unit": pa.array(units, pa.string())})


def find_expired_paths(
    spark: SparkSession, folder: str, keep: int = 1, grace: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Return the ``path``, ``reason`` and ``size_bytes`` of each deletable subfolder of an output ``folder``.

    A version is ``superseded`` once ``keep`` newer versions are complete, or ``unfinished`` if its write was
    interrupted. A streaming table part is ``unlisted`` if no retained version references it. Only writes older than
    ``grace`` are considered, which protects active writers and readers. Everything else, such as streaming
    checkpoints, is retained.
    """
    if keep < 1:
        raise ValueError("The newest version must be kept")
    root = qualify_path(spark, folder).rstrip("/")
    is_past_grace = F.col("modified_at") <= datetime.now(UTC) - grace
    newer_versions_window = (
        Window.partitionBy("result")
        .orderBy(F.desc("version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    units = materialize(
        _list_retention_units(relative_to(list_files(spark, [folder]), folder))
    )
    is_superseded = (
        F.count_if(F.col("complete") & is_past_grace).over(newer_versions_window)
        >= keep
    )
    reason = F.when(~F.col("complete"), F.when(is_past_grace, "unfinished")).when(
        is_superseded, "superseded"
    )
    versions = units.filter("version IS NOT NULL").withColumn("reason", reason)
    parts = units.filter("version IS NULL")
    manifests = versions.filter("complete AND reason IS NULL").join(
        parts.select("result").distinct(), "result"
    )
    path = F.concat_ws("/", F.lit(root), "result", "unit")
    manifests = with_content(
        manifests.select(F.concat(path, F.lit(f"/{ARRAYS_FILE}")).alias("path"))
    )
    referenced_parts = manifests.mapInArrow(
        _read_referenced_parts, "unit string"
    ).distinct()
    orphaned_parts = (
        parts.filter(is_past_grace)
        .join(referenced_parts, "unit", "left_anti")
        .withColumn("reason", F.lit("unlisted"))
    )
    expired = versions.filter("reason IS NOT NULL").unionByName(orphaned_parts)
    return expired.select(path.alias("path"), "reason", "size_bytes")
