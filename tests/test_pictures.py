import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpot.functions import pixels
from stockpot.functions.png import decode_png, encode_png
from tests import plain
from tests.files import noise, png


def decoded(tables):
    return {
        path: plain.picture(file["content"])
        for path, file in tables.keyed("image_files").items()
    }


def readable(tables):
    return {path: rgb for path, rgb in decoded(tables).items() if rgb is not None}


def md5(array):
    return hashlib.md5(array.tobytes()).hexdigest()


@settings(database=None, deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 9),
    st.integers(1, 9),
    st.lists(st.integers(0, 4), min_size=1),
)
def test_png_round_trips_for_all_colour_types_and_filters(seed, height, width, filters):
    rgba = noise(seed, height, width, 4)
    palette = noise(seed, 1, 256)[0]
    grey = rgba[..., [0, 0, 0]]
    assert np.array_equal(decode_png(png(rgba, 6, filters)), rgba[..., :3])
    assert np.array_equal(decode_png(png(rgba[..., :3], 2, filters)), rgba[..., :3])
    assert np.array_equal(decode_png(png(rgba[..., :2], 4, filters)), grey)
    assert np.array_equal(decode_png(png(rgba[..., :1], 0, filters)), grey)
    assert np.array_equal(
        decode_png(png(rgba[..., :1], 3, filters, palette)), palette[rgba[..., 0]]
    )
    assert np.array_equal(plain.picture(encode_png(rgba[..., :3])), rgba[..., :3])


def test_truncated_or_corrupt_png_decodes_to_none():
    content = png(noise(1))
    for offset in range(len(content)):
        assert decode_png(content[:offset]) is None
        assert (
            decode_png(
                content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
            )
            is None
        )
    assert decode_png(png([[[5]]], 3, palette=[[1, 2, 3]])) is None


def apply_augmentation(rgb, row):
    crop = rgb[row["crop_top"] :, row["crop_left"] :][
        : row["crop_height"], : row["crop_width"]
    ]
    assert crop.shape[:2] == (row["crop_height"], row["crop_width"]) and crop.size
    return plain.resize_bilinear(crop, 224, 224)[:, :: -1 if row["flipped"] else 1]


def test_random_augmentations_cover_parameter_ranges():
    views = [pixels.zoomed_view(300, 300, seed) for seed in range(-1500, 1500)]
    area_fractions = (
        np.array([view.rows.length * view.columns.length for view in views]) / 300**2
    )
    aspect_ratios = np.array([view.columns.length / view.rows.length for view in views])
    assert 0.075 < area_fractions.min() < 0.09 and area_fractions.max() > 0.95
    assert (
        0.73 < aspect_ratios.min() < 0.77
        and 1.3 < aspect_ratios.max() < 1.36
        and abs(np.log(aspect_ratios).mean()) < 0.01
    )
    assert 0.47 < np.mean([view.flipped for view in views]) < 0.53
    assert pixels.zoomed_view(3, 3000, 1)[:2] == (
        pixels.AxisCrop(0, 3),
        pixels.AxisCrop(1498, 4),
    )
    assert {
        pixels.shifted_view(10, 10, seed).rows.offset for seed in range(1000)
    } == set(range(33))
