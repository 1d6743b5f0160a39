from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stockpot.functions.pixels import deserialize_tensor
from stockpot.functions.tokens import (
    TOKENIZER_DIR_CONFIG_KEY,
    encode_text,
    resolve_vocabulary_path,
)
from stockpot.storage import session_settings
from tests import plain
from tests.support import collect_rows

END = 50256


def expected_model_inputs(text, length, mask_padding=True):
    ids = plain.token_ids(text)
    input_ids = plain.pad_or_truncate(ids, length, END)
    labels = [-100 if mask_padding and token == END else token for token in input_ids]
    return {
        "input_ids": input_ids,
        "attention_mask": plain.pad_or_truncate([1] * len(ids), length, 0),
        "labels": labels,
    }


def get_recipes_with_images(dataset):
    recipes = dataset.keyed("recipes")
    return [
        recipes[row["recipe_id"]] | row
        for row in dataset.sql("resolve_image_paths")
        if row["image_path"]
    ]


def assert_batched(batch_ids, batch_size):
    assert sorted(batch_ids) == [
        position // batch_size for position in range(len(batch_ids))
    ]


def test_per_word_encoding_matches_reference_tokenizer(spark):
    fragments = [
        " ",
        "\n",
        "\u00a0",
        "a",
        "'s",
        "7",
        ".",
        "é",
        "<|endoftext|>",
        "|",
        "!",
    ]
    texts = [
        "".join(parts)
        for length in range(5)
        for parts in product(fragments, repeat=length)
    ]
    texts += [
        "\n" * length + suffix
        for length in (63, 64, 65, 66, 67, 130, 1_100_000)
        for suffix in ("", "a", " a")
    ]
    encoded_df = spark.createDataFrame(pa.table({"text": texts})).select(
        "text", encode_text("text").alias("ids")
    )
    assert all(
        row["ids"] == plain.token_ids(row["text"]) for row in collect_rows(encoded_df)
    )


def test_vocabulary_path_is_resolved_from_config(spark, monkeypatch):
    with session_settings(spark, {TOKENIZER_DIR_CONFIG_KEY: "/shared/tokenizers"}):
        assert resolve_vocabulary_path() == "/shared/tokenizers/byte_bpe_50k.json"
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        encode_text("text")
