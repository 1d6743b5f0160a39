"""Extract ZIP, TAR and gzipped TAR files of any size directly from storage.

One task streams each archive's entry listing, then all tasks read ranges of members in parallel by offset. A gzipped
TAR is not splittable, so the task that lists it also extracts it. No task holds more than a few members in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockpot.functions.arrays import iter_rows, to_record_batches
from stockpot.operators.partitioning import get_shuffle_partitions, skew_join
from stockpot.sources.archives import (
    CORRUPT_ARCHIVE_ERRORS,
    GZIP_SIGNATURE,
    MEMBER_SCHEMA,
    format_archive_error,
    iter_tar_files,
)
from stockpot.sources.files import open_file
from stockpot.sources.listing import repartition_by_path
from stockpot.sources.zip_directory import ZIP_SIGNATURES, list_zip, read_zip_member
from stockpot.storage import materialize, materialize_with_metric

_BYTES_PER_TASK = 2**29
_LOCATION_COLUMNS = ("offset", "size", "packed_size", "method", "crc")
_ENTRY_SCHEMA = pa.schema(
    [
        *MEMBER_SCHEMA,
        ("path", pa.string()),
        *((name, pa.int64()) for name in ("entry_no", *_LOCATION_COLUMNS)),
    ]
)


def _scan_archive(uri: str) -> Iterator[dict]:
    """Yield each regular file's location in the archive, or its ``content`` if it cannot be read by offset."""
    with open_file(uri) as stream:
        signature = stream.peek(4)
        if signature.startswith(ZIP_SIGNATURES):
            yield from list_zip(stream)
            return
        for entry, member_file in iter_tar_files(stream):
            if signature.startswith(GZIP_SIGNATURE) or entry.issparse():
                yield {"member": entry.name, "content": member_file.read()}
            else:
                yield {
                    "member": entry.name,
                    "offset": entry.offset_data,
                    "size": entry.size,
                }


def _list_entries(archives: Iterator[dict]) -> Iterator[dict]:
    for archive in archives:
        try:
            yield from (
                archive | entry | {"entry_no": index}
                for index, entry in enumerate(_scan_archive(archive["path"]))
            )
        except CORRUPT_ARCHIVE_ERRORS as error:
            yield archive | {"error": format_archive_error(error)}


def _read_member(stream: BinaryIO, entry: dict) -> bytes:
    if entry["method"] is not None:
        return read_zip_member(stream, entry)
    stream.seek(entry["offset"])
    return stream.read(entry["size"])


def _fetch_members(entries: Iterator[dict]) -> Iterator[dict]:
    for uri, archive_entries in groupby(entries, key=itemgetter("path")):
        with open_file(uri) as stream:
            for entry in archive_entries:
                try:
                    yield entry | {"content": _read_member(stream, entry)}
                except CORRUPT_ARCHIVE_ERRORS as error:
                    yield entry | {"error": format_archive_error(error)}


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: to_record_batches(func(iter_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the last entry for each archive and member name. Only names are shuffled to find the duplicates."""
    aggregations = F.max("entry_no").alias("last_no"), F.count("*").alias("times")
    duplicates = materialize(
        entries.groupBy("archive_id", "member").agg(*aggregations).where("times > 1")
    )
    joined = skew_join(
        entries, duplicates, ["archive_id", "member"], "left", salt_by=["entry_no"]
    )
    return joined.where("last_no IS NULL OR entry_no = last_no")


def unpack_archive_files(archives: DataFrame) -> DataFrame:
    """Extract archives given as ``archive_id, path`` into one ``archive_id, member, content`` row per regular file.

    The format is detected from the file signature, and the last entry is kept for duplicate member names. A corrupt
    member has an ``error`` instead of content. An archive that cannot be fully listed produces an additional row with
    only its ID and an ``error``.
    """
    raw_entries = _map_rows(
        repartition_by_path(archives.select("archive_id", "path")),
        _list_entries,
        _ENTRY_SCHEMA,
    )
    raw_entries, unread_bytes = materialize_with_metric(
        raw_entries, F.expr("coalesce(sum(coalesce(packed_size, size)), 0)")
    )
    entries = _deduplicate_entries(raw_entries)
    num_partitions = max(
        get_shuffle_partitions(archives.sparkSession), unread_bytes // _BYTES_PER_TASK
    )
    member_locations = (
        entries.where("offset IS NOT NULL")
        .select("archive_id", "path", "member", *_LOCATION_COLUMNS)
        .repartitionByRange(num_partitions, "archive_id", "offset")
        .sortWithinPartitions("archive_id", "offset")
    )
    return _map_rows(member_locations, _fetch_members, MEMBER_SCHEMA).union(
        entries.where("offset IS NULL").select(MEMBER_SCHEMA.names)
    )


def collapse_corrupt_archives(unpacked: DataFrame) -> DataFrame:
    """Replace all rows of each archive that has any error with a single ``error`` row.

    Expects the materialized output of :func:`unpack_archive_files`.
    """
    corrupt_archives = materialize(
        unpacked.where("error IS NOT NULL")
        .groupBy("archive_id")
        .agg(F.min("error").alias("error"))
    )
    members = skew_join(
        unpacked.drop("error"),
        corrupt_archives,
        "archive_id",
        "left",
        salt_by=["member"],
    )
    return members.where("error IS NULL").unionByName(
        corrupt_archives, allowMissingColumns=True
    )
