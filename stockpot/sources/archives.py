"""Extract ZIP, TAR and gzipped TAR archives provided as ``archive_id, content`` rows."""

from __future__ import annotations

import gzip
import io
import lzma
import stat
import struct
import tarfile
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stockpot.functions.arrays import to_record_batches
from stockpot.sources.zip_directory import ZIP_SIGNATURES

MEMBER_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member": pa.string(),
        "content": pa.binary(),
        "error": pa.string(),
    }
)
GZIP_SIGNATURE = b"\x1f\x8b"

# Archives up to this uncompressed size are buffered in memory to avoid decompressing them twice.
_MAX_BUFFERED_BYTES = 2**21

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def format_archive_error(error: Exception) -> str:
    """Format one of the ``CORRUPT_ARCHIVE_ERRORS`` for the ``error`` column."""
    return f"{type(error).__name__}: {error}"


def _iter_zip_entries(content: bytes) -> Iterator[tuple[str, bytes]]:
    with zipfile.ZipFile(io.BytesIO(content), metadata_encoding="utf-8") as archive:
        for entry in archive.infolist():
            if not entry.is_dir() and not stat.S_ISLNK(entry.external_attr >> 16):
                yield entry.orig_filename, archive.read(entry)


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a missing or corrupt header, which the standard reader would treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (
            tarfile.EmptyHeaderError,
            tarfile.TruncatedHeaderError,
            tarfile.InvalidHeaderError,
        ) as error:
            raise tarfile.ReadError(str(error)) from None


def iter_tar_files(
    source: io.BufferedReader,
) -> Iterator[tuple[tarfile.TarInfo, BinaryIO]]:
    """Yield the header and content stream of each regular file in a plain or gzipped TAR.

    Read each stream before advancing the iterator.
    """
    stream = (
        gzip.GzipFile(fileobj=source)
        if source.peek(2).startswith(GZIP_SIGNATURE)
        else source
    )
    with tarfile.open(
        fileobj=stream,
        mode="r:",
        tarinfo=_StrictTarInfo,
        encoding="utf-8",
        errors="replace",
    ) as archive:
        while entry := archive.next():
            # TarFile would otherwise cache every header in memory.
            archive.members.clear()
            if entry.isfile():
                yield entry, archive.extractfile(entry)
    # Seek to the end so that gzip verifies its trailing checksum.
    stream.seek(0, io.SEEK_END)


def _iter_tar_entries(content: bytes) -> Iterator[tuple[str, bytes]]:
    return (
        (entry.name, member_file.read())
        for entry, member_file in iter_tar_files(io.BufferedReader(io.BytesIO(content)))
    )


def read_members(content: bytes) -> Iterator[tuple[str, bytes]]:
    """Return an iterator over the name and bytes of each regular file.

    A first pass over the whole archive detects corruption before any member is returned.
    """
    iter_entries = (
        _iter_zip_entries if content.startswith(ZIP_SIGNATURES) else _iter_tar_entries
    )
    last_index_by_name = {}
    buffered_members = {}
    total_bytes = 0
    for index, (name, data) in enumerate(iter_entries(content)):
        last_index_by_name[name], total_bytes = index, total_bytes + len(data)
        if total_bytes <= _MAX_BUFFERED_BYTES:
            buffered_members[name] = data
    if total_bytes <= _MAX_BUFFERED_BYTES:
        return iter(buffered_members.items())
    return (
        (name, data)
        for index, (name, data) in enumerate(iter_entries(content))
        if last_index_by_name[name] == index
    )


def _iter_member_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for archive_id, content in zip(
            batch["archive_id"].to_pylist(), batch["content"]
        ):
            try:
                members = read_members(content.as_py())
            except CORRUPT_ARCHIVE_ERRORS as error:
                yield {"archive_id": archive_id, "error": format_archive_error(error)}
                continue
            for name, data in members:
                yield {"archive_id": archive_id, "member": name, "content": data}


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_record_batches(_iter_member_rows(batches), MEMBER_SCHEMA)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Return one ``archive_id, member, content`` row per regular file, keeping the last entry for duplicate names.

    The format is detected from the file signature. An archive that cannot be fully read produces a single row with
    only its ID and an ``error``.
    """
    return archives.select("archive_id", "content").mapInArrow(
        _unpack_batches, from_arrow_schema(MEMBER_SCHEMA)
    )
