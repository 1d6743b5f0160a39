"""Encoder and decoder for 8-bit, non-interlaced PNG, the format stored in the image tables."""

from __future__ import annotations

import struct
import zlib
from functools import cache

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

_GREY = 0
_RGB = 2
_PALETTE = 3
_GREY_ALPHA = 4
_RGB_ALPHA = 6
_CHANNELS_BY_COLOR_TYPE = {
    _GREY: 1,
    _RGB: 3,
    _PALETTE: 1,
    _GREY_ALPHA: 2,
    _RGB_ALPHA: 4,
}
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
_HEADER_STRUCT = struct.Struct(">IIBBBBB")


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    """Return the concatenated data for each chunk type. Raises unless every CRC through IEND is valid."""
    chunks, offset = {}, len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("wrong checksum")
        chunks.setdefault(chunk_type, []).append(content[offset + 8 : end])
        offset = end + 4
    return {chunk_type: b"".join(data) for chunk_type, data in chunks.items()}


@cache
def _build_predictor_table() -> np.ndarray:
    """Build a lookup table of predictions by filter type, left pixel and upper pixel, all relative to the upper left."""
    left, up = np.mgrid[-255:256, -255:256]
    dist_left, dist_up, dist_up_left = np.abs([up, left, left + up])
    paeth = np.where(
        (dist_left <= dist_up) & (dist_left <= dist_up_left),
        left,
        np.where(dist_up <= dist_up_left, up, 0),
    )
    return np.array([left, up, (left + up) >> 1, paeth]).astype(np.uint8).ravel()


def _unfilter(filter_types: np.ndarray, rows: np.ndarray) -> np.ndarray:
    if filter_types.max() > _PAETH:
        raise ValueError("unknown filter")
    height, width, channels = rows.shape
    padded = np.zeros((height + 1, width + 1, channels), np.uint8)
    padded[1:, 1:] = rows
    if filter_types.max() < _AVERAGE:
        padded[1:][filter_types == _SUB] = np.cumsum(
            padded[1:][filter_types == _SUB], axis=1, dtype=np.uint8
        )
        for y in np.flatnonzero(filter_types == _UP).tolist():
            padded[y + 1] += padded[y]
        return padded[1:, 1:]
    # A pixel depends only on its left and upper neighbors, so each anti-diagonal is reconstructed in one vectorized step.
    padded[1:, 1:][filter_types == 0] = np.diff(padded[1:][filter_types == 0], axis=1)
    table_offsets = (
        (np.maximum(filter_types, _SUB) - _SUB).astype(np.int32) * 511 * 511 + 255 * 512
    )[:, None]
    pixels = padded.reshape(-1, channels).astype(np.int32)
    predictors = _build_predictor_table()
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        start, stop = diagonal + top * width, diagonal + bottom * width
        up_left, up, left, current = (
            pixels[start + shift : stop + shift : width]
            for shift in (0, 1, width + 1, width + 2)
        )
        current += up_left + predictors.take(
            table_offsets[top:bottom] + 511 * left + up - 512 * up_left
        )
        current &= 255
    return pixels.reshape(padded.shape)[1:, 1:].astype(np.uint8)


def _decode(content: bytes) -> np.ndarray:
    chunks = _read_chunks(content)
    width, height, bit_depth, color_type, *methods = _HEADER_STRUCT.unpack(
        chunks[b"IHDR"]
    )
    if bit_depth != 8 or any(methods) or not width or not height:
        raise ValueError("unsupported header")
    decompressor = zlib.decompressobj()
    expected_size = height * (1 + width * _CHANNELS_BY_COLOR_TYPE[color_type])
    data = decompressor.decompress(chunks[b"IDAT"], expected_size + 1)
    if len(data) != expected_size or not decompressor.eof:
        raise ValueError("wrong amount of pixel data")
    scanlines = np.frombuffer(data, np.uint8).reshape(height, -1)
    filter_types = scanlines[:, 0]
    pixels = scanlines[:, 1:].reshape(height, width, -1)
    if filter_types.any():
        pixels = _unfilter(filter_types, pixels)
    if color_type == _PALETTE:
        return (
            np.frombuffer(chunks[b"PLTE"], np.uint8)
            .reshape(-1, 3)
            .take(pixels[..., 0], axis=0)
        )
    if color_type in (_GREY, _GREY_ALPHA):
        return pixels[..., :1].repeat(3, axis=2)
    return np.ascontiguousarray(pixels[..., :3])


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Decode a PNG to a (height, width, 3) uint8 RGB array, dropping alpha. Return None if invalid or unsupported."""
    if not content or not content.startswith(SIGNATURE):
        return None
    try:
        return _decode(content)
    except (ValueError, LookupError, OverflowError, struct.error, zlib.error):
        return None


def is_unsupported(content: bytes) -> bool:
    """Return whether this is a complete PNG whose bit depth or interlacing :func:`decode_png` does not support."""
    try:
        _, _, bit_depth, _, *methods = _HEADER_STRUCT.unpack(
            _read_chunks(content)[b"IHDR"]
        )
    except (ValueError, LookupError, struct.error):
        return False
    return bit_depth != 8 or any(methods)


def encode_png(rgb: np.ndarray) -> bytes:
    """Encode a (height, width, 3) uint8 RGB array as a PNG."""
    height, width, _ = rgb.shape
    rows = rgb.reshape(height, -1)
    scanlines = np.insert(np.diff(rows, axis=0, prepend=np.uint8(0)), 0, _UP, axis=1)
    header = _HEADER_STRUCT.pack(width, height, 8, _RGB, 0, 0, 0)
    chunks = (b"IHDR" + header, b"IDAT" + zlib.compress(scanlines.tobytes()), b"IEND")
    return SIGNATURE + b"".join(
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in chunks
    )
