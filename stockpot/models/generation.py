"""Batch inference over a DataFrame of images with a user-supplied image-to-text model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from stockpot.functions.pixels import centre_view, to_normalized_tensor
from stockpot.operators.ordering import SEED, random_key
from stockpot.operators.pictures import map_images


@dataclass(frozen=True)
class DecodingPreset:
    """Decoding settings for completing ``prompt``. Selects beam search if ``beams`` > 1, otherwise nucleus sampling.

    ``max_length`` includes the prompt tokens. ``top_p`` and ``temperature`` only affect sampling. ``no_repeat``
    blocks repeated n-grams of that length.
    """

    prompt: str = "TITLE:"
    max_length: int = 150
    top_p: float = 0.92
    temperature: float = 0.7
    beams: int = 1
    no_repeat: int = 0


class RecipeGenerator(Protocol):
    """Model interface required by :func:`generate_recipes`."""

    def write(
        self, tensor: np.ndarray, preset: DecodingPreset, seed: int
    ) -> tuple[str, list[int]]:
        """Generate text and token ids, excluding the prompt, for one normalized 3 x 224 x 224 image."""


def generate_recipes(
    files_df: DataFrame,
    load_generator: Callable[[], RecipeGenerator],
    preset: DecodingPreset,
    seed: int = SEED,
) -> DataFrame:
    """Replace each row's ``content`` with the generated ``text`` and ``token_ids``, or an ``error`` on failure.

    ``load_generator`` is called once per task. Sampling is deterministic for a given ``image_path`` and seed.
    """
    generator_cache: list[RecipeGenerator] = []

    def generate_for_image(rgb: np.ndarray | None, path: str, row_seed: int) -> dict:
        error_message = f"Error: Failed to generate recipe for {path}"
        if rgb is None:
            return {"error": error_message}
        if not generator_cache:
            generator_cache.append(load_generator())
        # A user-supplied model can raise any exception. Record it on the row instead of failing the task.
        try:
            text, token_ids = generator_cache[0].write(
                to_normalized_tensor(rgb, centre_view(*rgb.shape[:2])), preset, row_seed
            )
        except Exception as error:
            return {"error": f"{error_message}: {type(error).__name__}: {error}"}
        return {"text": text, "token_ids": token_ids}

    seeded_df = files_df.withColumn(
        "_draw", random_key("write", "image_path", seed=seed)
    )
    output_schema = "text string, error string, token_ids array<int>"
    return map_images(
        seeded_df, output_schema, generate_for_image, "image_path", "_draw"
    ).drop("_draw")
