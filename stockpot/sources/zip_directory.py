"""Stream the central directory of a ZIP file so that members can be read independently.

``zipfile.ZipFile`` loads the entire central directory when it opens a file, a cost that every task would have to pay.
"""

from __future__ import annotations

import io
import stat
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

# Each ZIP record type is a (signature, struct layout) pair. The layouts unpack only the required fields.
_EOCD = b"PK\x05\x06", struct.Struct("<8xLL2x")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<36xQQ")
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", struct.Struct("<4xHH4xLLLHHH4xLL")
_LOCAL_FILE_HEADER = b"PK\x03\x04", struct.Struct("<22xHH")
_LOCATOR_BYTES, _LONGEST_END = 20, 22 + 0xFFFF
_WIDE_VALUES = 1
_TOO_WIDE = 0xFFFFFFFF
_ENCRYPTED = 1

ZIP_SIGNATURES = _LOCAL_FILE_HEADER[0], _EOCD[0]


def _read(stream: BinaryIO, record_type: tuple[bytes, struct.Struct]) -> tuple:
    signature, layout = record_type
    if stream.read(len(signature)) != signature:
        raise zipfile.BadZipFile("A record is not where the directory says")
    return layout.unpack(stream.read(layout.size))


def _find_central_directory(stream: BinaryIO) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_start = stream.seek(
        max(0, stream.seek(0, io.SEEK_END) - _LONGEST_END - _LOCATOR_BYTES)
    )
    before_eocd, signature, _ = stream.read().rpartition(_EOCD[0])
    if not signature:
        raise zipfile.BadZipFile("The directory is missing")
    if not before_eocd[-_LOCATOR_BYTES:].startswith(_ZIP64_EOCD_LOCATOR[0]):
        stream.seek(tail_start + len(before_eocd))
        return _read(stream, _EOCD)
    stream.seek(tail_start + len(before_eocd) - _LOCATOR_BYTES)
    stream.seek(*_read(stream, _ZIP64_EOCD_LOCATOR))
    return _read(stream, _ZIP64_EOCD)


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace 32-bit overflow sentinels with the 64-bit values stored, in order, in the ZIP64 extra field."""
    if _TOO_WIDE not in values:
        return values
    while (header := struct.unpack_from("<HH", extra))[0] != _WIDE_VALUES:
        extra = extra[4 + header[1] :]
    zip64_values = iter(struct.unpack_from(f"<4x{values.count(_TOO_WIDE)}Q", extra))
    return tuple(
        next(zip64_values) if value == _TOO_WIDE else value for value in values
    )


def list_zip(stream: BinaryIO) -> Iterator[dict]:
    """Yield the ``member`` name, ``offset``, ``size``, ``packed_size``, ``method`` and ``crc`` of each regular file."""
    directory_size, directory_offset = _find_central_directory(stream)
    stream.seek(directory_offset)
    while stream.tell() < directory_offset + directory_size:
        flags, method, crc, compressed_size, size, *lengths, attributes, offset = _read(
            stream, _CENTRAL_DIRECTORY_HEADER
        )
        name, extra, _ = map(stream.read, lengths)
        if flags & _ENCRYPTED:
            raise zipfile.BadZipFile("The archive is encrypted")
        if not name.endswith(b"/") and not stat.S_ISLNK(attributes >> 16):
            sizes_and_offset = dict(
                zip(
                    ("size", "packed_size", "offset"),
                    _resolve_zip64_values((size, compressed_size, offset), extra),
                )
            )
            yield {
                "member": name.decode(),
                "method": method,
                "crc": crc,
                **sizes_and_offset,
            }


def read_zip_member(stream: BinaryIO, entry: dict) -> bytes:
    """Return the decompressed, CRC-checked bytes of an entry from :func:`list_zip`."""
    stream.seek(entry["offset"])
    stream.seek(sum(_read(stream, _LOCAL_FILE_HEADER)), io.SEEK_CUR)
    info = zipfile.ZipInfo(entry["member"])
    info.compress_type, info.CRC = entry["method"], entry["crc"]
    info.compress_size, info.file_size = entry["packed_size"], entry["size"]
    with zipfile.ZipExtFile(stream, "r", info) as member:
        return member.read()
