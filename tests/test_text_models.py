import math
import pickle
import shutil
from collections import Counter, defaultdict
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from stockpot.functions import tokens
from stockpot.models.generation import DecodingPreset
from stockpot.models.table_writer import TableRecipeGenerator
from stockpot.sources.tables import SCHEMAS
from tests.files import noise, png
from tests.support import Dataset, index_by

DISH_COLORS = {
    "Tomato Soup": (200, 20, 20),
    "Kale Salad": (20, 200, 20),
    "Plum Bread": (20, 20, 200),
}
END = 50256
BLANK_IMAGE = np.zeros((3, 224, 224), np.float32)


def make_scorer(rows):
    """Return a function mapping a token prefix and an image's cell means to logits for the context's tokens."""
    rows_by_context = defaultdict(list)
    for row in rows:
        rows_by_context[row["prev2"], row["prev1"]].append(row)

    def compute_logits(ids, means):
        matched = (
            rows_by_context.get((-1, *ids)[-2:])
            or rows_by_context.get((-1, ids[-1]))
            or rows_by_context[-1, -1]
        )
        return {
            row["token"]: row["bias"]
            + (np.dot(row["weights"], means) if row["weights"] else 0)
            for row in matched
        }

    return compute_logits


def log_probs(scorer, ids, means):
    steps = (
        (scorer(ids[:position], means), ids[position])
        for position in range(1, len(ids))
    )
    return [
        logits.get(token, 0)
        - math.log(sum(map(math.exp, logits.values())) + END + 1 - len(logits))
        for logits, token in steps
    ]


@pytest.fixture(scope="module")
def kitchen(tmp_path_factory):
    """Build a dataset of three dishes that can only be distinguished by image colour."""
    tables = Dataset.empty(tmp_path_factory.mktemp("kitchen") / "tables")
    titles = list(DISH_COLORS) * 100
    recipe = {"ingredients": "['salt']", "instructions": "Stir it and serve."}
    tables.add(
        "recipes",
        [
            recipe | {"recipe_id": n, "title": t, "image_name": f"{t}-{n}"}
            for n, t in enumerate(titles)
        ],
    )
    files = [
        {"path": f"{t}-{n}.png", "content": png(noise(n) // 5 + DISH_COLORS[t])}
        for n, t in enumerate(titles)
    ]
    tables.add("image_files", files)
    return tables


def make_bigram_generator(spark, transition_probs):
    """Build a bigram model over the end token and token IDs 1 to 3."""
    tokens = [END, 1, 2, 3]
    rows = [
        (-1, prev_token, token, 60 + math.log(prob), [])
        for prev_token, next_probs in zip([-1, 1, 2, 3], transition_probs)
        for token, prob in zip(tokens, next_probs)
    ]
    return TableRecipeGenerator(spark.createDataFrame(rows, SCHEMAS["text_model"]))


def test_nucleus_sampling_follows_renormalized_probabilities(spark):
    generator = make_bigram_generator(spark, [[0.05, 0.3, 0.5, 0.15]])
    preset = DecodingPreset("", max_length=1, top_p=0.7, temperature=1)
    token_counts = Counter(
        generator.write(BLANK_IMAGE, preset, seed)[1][0] for seed in range(2000)
    )
    assert token_counts == {
        1: pytest.approx(750, rel=0.1),
        2: pytest.approx(1250, rel=0.1),
    }
    for seed in range(20):
        ids = generator.write(
            BLANK_IMAGE, DecodingPreset("", top_p=0.9, no_repeat=1), seed
        )[1]
        assert len(set(ids)) == len(ids) and ids[-1] == END


@pytest.mark.parametrize("no_repeat", [0, 1, 2])
def test_wide_beam_search_matches_exhaustive_search(spark, no_repeat):
    probs = np.random.default_rng(1).dirichlet([0.3, 1, 1, 1], 4)
    scores = {}
    for candidate in product(range(4), repeat=5):
        sequence = candidate[: candidate.index(0) + 1] if 0 in candidate else candidate
        ngrams = [
            sequence[start : start + no_repeat]
            for start in range(len(sequence) - no_repeat + 1)
        ]
        if not no_repeat or len(set(ngrams)) == len(ngrams):
            scores[sequence] = fmean(
                math.log(probs[bigram]) for bigram in zip((0, *sequence), sequence)
            )
    _, ids = make_bigram_generator(spark, probs).write(
        BLANK_IMAGE, DecodingPreset("", max_length=5, beams=400, no_repeat=no_repeat), 0
    )
    assert ids == [token or END for token in max(scores, key=scores.get)]
