"""Crop, resize and normalize a single image, given as a height x width x RGB byte array."""

from __future__ import annotations

import math
from functools import lru_cache
from random import Random
from typing import NamedTuple

import numpy as np

INPUT_SIZE = 224
RESIZE_SHORT_SIDE = 256
GRID_SIZE = 4
NUM_POOLED_FEATURES = GRID_SIZE * GRID_SIZE * 3
STORAGE_DTYPES = ("float16", "float32")

# ImageNet per-channel statistics (RGB, 0 to 1 scale) used to normalize the input of vision models.
CHANNEL_MEANS = np.array([0.485, 0.456, 0.406], np.float32)
CHANNEL_STDS = np.array([0.229, 0.224, 0.225], np.float32)

# Random crop settings: area fraction, aspect ratio, and sampling attempts before falling back to a center crop.
CROP_AREA_RANGE = (0.08, 1.0)
CROP_ASPECT_RANGE = (3 / 4, 4 / 3)
MAX_CROP_ATTEMPTS = 10

_CELL_SIZE = INPUT_SIZE // GRID_SIZE
_CELL_MEAN_WEIGHTS = np.full(_CELL_SIZE, 1 / _CELL_SIZE, np.float32)


class AxisCrop(NamedTuple):
    """Crop along one axis: take ``length`` pixels from ``start``, resize to ``scaled`` and keep 224 from ``offset``."""

    start: int
    length: int
    scaled: int = INPUT_SIZE
    offset: int = 0


class ImageCrop(NamedTuple):
    """The image region that becomes the model's square input."""

    rows: AxisCrop
    columns: AxisCrop
    flipped: bool = False


def whole_view(height: int, width: int, _seed: int = 0) -> ImageCrop:
    """Return a crop covering the full image, without preserving the aspect ratio."""
    return ImageCrop(AxisCrop(0, height), AxisCrop(0, width))


def centre_view(height: int, width: int, _seed: int = 0) -> ImageCrop:
    """Return the center crop of the image after resizing its short side to 256."""
    scaled = [
        RESIZE_SHORT_SIDE * length // min(height, width) for length in (height, width)
    ]
    return ImageCrop(
        *(
            AxisCrop(0, length, side, round((side - INPUT_SIZE) / 2))
            for length, side in zip((height, width), scaled)
        )
    )


def shifted_view(height: int, width: int, seed: int) -> ImageCrop:
    """Return a crop like :func:`centre_view`, but at a random offset and with a 50% chance of a horizontal flip."""
    rng = Random(seed % 2**64)
    axis_crops = [
        axis._replace(offset=rng.randint(0, axis.scaled - INPUT_SIZE))
        for axis in centre_view(height, width)[:2]
    ]
    return ImageCrop(*axis_crops, flipped=rng.random() < 0.5)


def zoomed_view(height: int, width: int, seed: int) -> ImageCrop:
    """Return a crop with random area, aspect ratio and position, and a 50% chance of a horizontal flip."""
    rng = Random(seed % 2**64)
    flipped = rng.random() < 0.5
    min_aspect, max_aspect = CROP_ASPECT_RANGE
    for _ in range(MAX_CROP_ATTEMPTS):
        area = height * width * rng.uniform(*CROP_AREA_RANGE)
        aspect = min_aspect * (max_aspect / min_aspect) ** rng.random()
        crop_height = round(math.sqrt(area / aspect))
        crop_width = round(math.sqrt(area * aspect))
        if 0 < crop_height <= height and 0 < crop_width <= width:
            top = rng.randint(0, height - crop_height)
            left = rng.randint(0, width - crop_width)
            return ImageCrop(
                AxisCrop(top, crop_height), AxisCrop(left, crop_width), flipped
            )
    crop_height = min(height, round(width / min_aspect))
    crop_width = min(width, round(height * max_aspect))
    return ImageCrop(
        AxisCrop((height - crop_height) // 2, crop_height),
        AxisCrop((width - crop_width) // 2, crop_width),
        flipped,
    )


@lru_cache(maxsize=256)
def _bilinear_weights(
    length: int, scaled: int, offset: int, reverse: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source pixel indices for one axis and their 224 x pixels interpolation weight matrix."""
    output_indices = np.arange(INPUT_SIZE)[::-1] if reverse else np.arange(INPUT_SIZE)
    source_coords = np.clip(
        (output_indices + offset + 0.5) * length / scaled - 0.5, 0, length - 1
    )
    source_indices = np.union1d(np.floor(source_coords), np.ceil(source_coords))
    return source_indices.astype(np.intp), np.maximum(
        0, 1 - np.abs(source_coords[:, None] - source_indices)
    ).astype(np.float32)


def _resample(
    rgb: np.ndarray,
    crop: ImageCrop,
    scale: np.ndarray | float,
    shift: np.ndarray | float,
) -> np.ndarray:
    rows, row_weights = _bilinear_weights(*crop.rows[1:], False)
    columns, column_weights = _bilinear_weights(*crop.columns[1:], crop.flipped)
    source_pixels = rgb.take(rows + crop.rows.start, axis=0).take(
        columns + crop.columns.start, axis=1
    )
    # Each output pixel's weights sum to one, so scaling the few source pixels is equivalent to scaling every output.
    channels = np.ascontiguousarray(
        (source_pixels * scale + shift).transpose(2, 0, 1), np.float32
    )
    return row_weights @ (channels @ column_weights.T)


def crop_and_resize(rgb: np.ndarray, crop: ImageCrop) -> np.ndarray:
    """Crop and bilinearly resize an image to a 3 x 224 x 224 float tensor with values from 0 to 255."""
    return _resample(rgb, crop, 1.0, 0.0)


def to_normalized_tensor(rgb: np.ndarray | None, crop: ImageCrop | None) -> np.ndarray:
    """Crop and resize an image to a normalized 3 x 224 x 224 float tensor. Return zeros for an unreadable image."""
    if rgb is None:
        return np.zeros((3, INPUT_SIZE, INPUT_SIZE), np.float32)
    return _resample(rgb, crop, 1 / (255 * CHANNEL_STDS), -CHANNEL_MEANS / CHANNEL_STDS)


def get_storage_dtype(name: str) -> np.dtype:
    """Return the NumPy dtype for storing tensors. ``name`` must be one of ``STORAGE_DTYPES``."""
    if name not in STORAGE_DTYPES:
        raise ValueError(f"Tensors are stored as {' or '.join(STORAGE_DTYPES)}")
    return np.dtype(name)


def deserialize_tensor(data: bytes) -> np.ndarray:
    """Decode a binary ``pixels`` value into a 3 x 224 x 224 float tensor, inferring the stored dtype from its length."""
    return (
        np.frombuffer(data, f"f{len(data) // (3 * INPUT_SIZE * INPUT_SIZE)}")
        .astype(np.float32)
        .reshape(3, INPUT_SIZE, INPUT_SIZE)
    )


def average_pool(tensor: np.ndarray) -> np.ndarray:
    """Average-pool a 3 x 224 x 224 tensor to 3 x 4 x 4."""
    pooled_rows = _CELL_MEAN_WEIGHTS @ tensor.reshape(-1, _CELL_SIZE, INPUT_SIZE)
    return (pooled_rows.reshape(-1, _CELL_SIZE) @ _CELL_MEAN_WEIGHTS).reshape(
        3, GRID_SIZE, GRID_SIZE
    )


@lru_cache(maxsize=4096)
def _nearest_source_indices(length: int) -> np.ndarray:
    return (2 * np.arange(INPUT_SIZE) + 1) * length // (2 * INPUT_SIZE)


def resize_nearest(rgb: np.ndarray) -> np.ndarray:
    """Resize an image to 224 x 224 x RGB bytes by nearest-neighbor sampling, without preserving the aspect ratio."""
    height, width, _ = rgb.shape
    return rgb.take(_nearest_source_indices(width), axis=1).take(
        _nearest_source_indices(height), axis=0
    )


@lru_cache(maxsize=4096)
def _nearest_cell_counts(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the source pixel indices for one axis and how many times each is sampled in each grid cell."""
    source_indices, inverse = np.unique(
        _nearest_source_indices(length), return_inverse=True
    )
    return source_indices, np.array(
        [
            np.bincount(cell, minlength=len(source_indices))
            for cell in inverse.reshape(GRID_SIZE, _CELL_SIZE)
        ],
        float,
    )


def nearest_cell_means(rgb: np.ndarray) -> np.ndarray:
    """Compute the 48 exact cell means of :func:`resize_nearest` without materializing the resized image, in HWC order."""
    (rows, row_counts), (columns, column_counts) = _nearest_cell_counts(
        rgb.shape[0]
    ), _nearest_cell_counts(rgb.shape[1])
    pooled_rows = row_counts @ rgb.take(rows, axis=0).take(columns, axis=1).reshape(
        len(rows), -1
    )
    return (
        column_counts @ pooled_rows.reshape(GRID_SIZE, -1, 3)
    ).ravel() / _CELL_SIZE**2


def extract_classifier_features(rgb: np.ndarray | None) -> np.ndarray:
    """Return the cell means scaled to the range -1 to 1, or zeros for an unreadable image."""
    return (
        np.zeros(NUM_POOLED_FEATURES)
        if rgb is None
        else nearest_cell_means(rgb) / 127.5 - 1
    )
