import math
from statistics import fmean

import numpy as np
import pytest
from stockpot.plans import streams
from tests import plain
from tests.support import assert_same_rows, index_by


def get_classifier_inputs(dataset):
    files = dataset.keyed("image_files").items()
    return {
        path: plain.classifier_input(row["content"])
        for path, row in files
        if plain.picture(row["content"]) is not None
    }


def get_valid_photos(dataset):
    return {
        key: photo
        for key, photo in dataset.keyed("photo_features").items()
        if plain.is_valid_vector(photo["features"])
    }


def predictions(dataset):
    head = plain.layer(dataset, "pixel_head")
    details_by_title = {}
    for row in sorted(
        dataset.sql("materialize_recipe_lookup"), key=lambda row: row["recipe_id"]
    ):
        details_by_title.setdefault(
            row["title"],
            {name: row[name] for name in ("recipe_id", "ingredients", "instructions")},
        )
    default_details = {"recipe_id": None} | dict.fromkeys(
        ["ingredients", "instructions"], "Recipe details not found"
    )
    for path, vector in get_classifier_inputs(dataset).items():
        for rank, (label, title, confidence) in enumerate(
            plain.rank_classes(head, vector)[:3], 1
        ):
            prediction = {
                "path": path,
                "place": rank,
                "label": label,
                "title": title,
                "confidence": confidence,
            }
            yield prediction | details_by_title.get(title, default_details)


def test_stream_emits_top_prediction_per_file(spark, tables):
    top_predictions = index_by(
        [row for row in predictions(tables) if row["place"] == 1], "path"
    )
    expected = [
        {"path": path, "readable": path in top_predictions}
        | {
            name: top_predictions.get(path, {}).get(name)
            for name in ("title", "confidence", "recipe_id")
        }
        for path in tables.keyed("image_files")
    ]
    assert_same_rows(streams.stream_image_predictions(spark, tables.dir), expected)


def assert_min_val_accuracy(rows, min_accuracy):
    train_titles = {row["title"] for row in rows if row["split"] == "train"}
    assert all(
        row["predicted_title"] in train_titles and 0 < row["confidence"] <= 1
        for row in rows
    )
    assert (
        fmean(
            row["predicted_title"] == row["title"]
            for row in rows
            if row["split"] == "val" and row["title"]
        )
        >= min_accuracy
    )
