"""Helpers that build image and archive files for tests."""

import gzip
import io
import struct
import tarfile
import warnings
import zipfile
import zlib

import numpy as np

from tests.plain import png_filter_predictor


def png(pixels, colour_type=2, filters=(0,), palette=None):
    """Encode a height x width x channels array as a PNG with two IDAT chunks. Scanlines cycle through ``filters``."""
    pixels = np.asarray(pixels, np.uint8)
    height, width, channels = pixels.shape
    padded_rows = (
        np.pad(pixels, ((1, 0), (1, 0), (0, 0))).reshape(height + 1, -1).tolist()
    )
    scanlines = bytearray()
    for y in range(height):
        filter_type, prev_row, row = (
            filters[y % len(filters)],
            padded_rows[y],
            padded_rows[y + 1],
        )
        scanlines.append(filter_type)
        scanlines.extend(
            (
                row[x + channels]
                - png_filter_predictor(
                    filter_type, row[x], prev_row[x + channels], prev_row[x]
                )
            )
            % 256
            for x in range(width * channels)
        )
    compressed = zlib.compress(scanlines)
    chunks = [b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)]
    chunks += (
        [] if palette is None else [b"PLTE" + np.asarray(palette, np.uint8).tobytes()]
    )
    chunks += [b"IDAT" + compressed[:5], b"IDAT" + compressed[5:], b"IEND"]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def make_bmp(grey_level):
    """Build a single-pixel BMP file."""
    return struct.pack("<2sIIIIiiHH24x", b"BM", 58, 0, 54, 40, 1, 1, 1, 24) + bytes(
        [grey_level] * 3 + [0]
    )


def noise(seed, height=6, width=9, channels=3):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def zipped(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED
    ) as archive, warnings.catch_warnings(action="ignore"):
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def tarred(members, compress=False):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, data in members:
            entry = tarfile.TarInfo(name)
            entry.size, entry.type = len(data), (
                tarfile.DIRTYPE if name.endswith("/") else tarfile.REGTYPE
            )
            archive.addfile(entry, io.BytesIO(data))
    return gzip.compress(buffer.getvalue()) if compress else buffer.getvalue()


def _encode_protobuf(*fields):
    """Encode (field number, value) pairs as protobuf. Tags, integers and lengths must fit in a one-byte varint."""
    return b"".join(
        (
            bytes([number << 3, value])
            if isinstance(value, int)
            else bytes([number << 3 | 2, len(value)]) + value
        )
        for number, value in fields
    )


def make_channel_mean_model():
    """Build a single-node ONNX model that computes the mean of each channel."""
    float_type = _encode_protobuf((1, _encode_protobuf((1, 1))))
    node = _encode_protobuf((1, b"x"), (2, b"y"), (4, b"GlobalAveragePool"))
    io_fields = [
        (number, _encode_protobuf((1, name), (2, float_type)))
        for number, name in ((11, b"x"), (12, b"y"))
    ]
    return _encode_protobuf(
        (1, 8),
        (7, _encode_protobuf((1, node), (2, b"means"), *io_fields)),
        (8, _encode_protobuf((2, 17))),
    )
