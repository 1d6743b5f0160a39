"""Distributed recursive file listing and reading.

Spark's built-in file sources hold the entire listing on the driver, and skip empty files and names that start with a
dot or an underscore.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockpot.functions.arrays import iter_rows, to_record_batches
from stockpot.operators.partitioning import get_shuffle_partitions
from stockpot.session import ship_package
from stockpot.sources.files import resolve_file_system
from stockpot.storage import exists, materialize_with_metric, qualify_path

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)


def _to_entries(uri: str, info: FileInfo) -> Iterator[dict]:
    """Yield the listing entry for a file or folder. Anything else, such as a broken symlink, is skipped."""
    if info.type in (FileType.File, FileType.Directory):
        yield {
            "path": uri,
            "modified_at": info.mtime,
            "size_bytes": info.size,
            "is_folder": not info.is_file,
        }


def _list_children(uri: str) -> Iterator[dict]:
    file_system, path = resolve_file_system(uri)
    if file_system.get_file_info(path).is_file:
        yield {"path": uri}
    elif isinstance(file_system, LocalFileSystem):
        with os.scandir(path) as entries:
            yield from ({"path": f"{uri}/{entry.name}"} for entry in entries)
    else:
        for info in file_system.get_file_info(FileSelector(path)):
            yield from _to_entries(f"{uri}/{info.base_name}", info)


def list_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the direct children of each ``path``, or the path itself if it is a file, in batches of bounded size.

    Locally mounted folders are streamed and yield only paths. The slow stat calls are deferred so that they can be
    distributed across all tasks.
    """
    return to_record_batches(
        (entry for row in iter_rows(batches) for entry in _list_children(row["path"])),
        _ENTRY_SCHEMA,
    )


def _stat_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def fill_metadata(entry: dict) -> Iterator[dict]:
        if entry["is_folder"] is not None:
            return iter([entry])
        file_system, path = resolve_file_system(entry["path"])
        return _to_entries(entry["path"], file_system.get_file_info(path))

    return to_record_batches(
        (
            full_entry
            for entry in iter_rows(batches)
            for full_entry in fill_metadata(entry)
        ),
        _ENTRY_SCHEMA,
    )


def repartition_by_path(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition by ``path`` and ``extra_keys`` across all shuffle partitions.

    The partition count is explicit because the rows are small regardless of how much data they point to.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), "path", *extra_keys)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List all files at or under ``paths`` as ``path, modified_at, size_bytes``, traversing folders breadth-first."""
    if missing := [path for path in paths if not exists(spark, path)]:
        raise FileNotFoundError(f"There is nothing at {missing[0]}")
    ship_package(spark)
    pending_df = spark.createDataFrame(
        pa.table({"path": [qualify_path(spark, path) for path in paths]})
    )
    files_df = None
    while True:
        children_df = pending_df.mapInArrow(
            list_pages, from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries_df, num_folders = materialize_with_metric(
            repartition_by_path(children_df).mapInArrow(
                _stat_entries, children_df.schema
            ),
            F.count_if("is_folder"),
        )
        new_files_df = entries_df.where("NOT is_folder").drop("is_folder")
        pending_df = repartition_by_path(entries_df.where("is_folder"))
        files_df = new_files_df if files_df is None else files_df.union(new_files_df)
        if not num_folders:
            return files_df


def with_content(files_df: DataFrame) -> DataFrame:
    """Add a binary ``content`` column with the bytes of the file at each ``path``."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            file_system, path = resolve_file_system(row["path"][0].as_py())
            with file_system.open_input_file(path) as stream:
                yield row.append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    return repartition_by_path(files_df).mapInArrow(
        read_files, f"{files_df.schema.toDDL()}, content binary"
    )


def relative_to(files_df: DataFrame, folder: str) -> DataFrame:
    """Make each ``path`` relative to ``folder``, under which the files must have been listed."""
    start = len(qualify_path(files_df.sparkSession, folder).rstrip("/")) + 2
    return files_df.withColumn("path", F.expr(f"substr(path, {start})"))
