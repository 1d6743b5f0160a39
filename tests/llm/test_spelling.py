"""Tests for spelling variant detection. All misspellings in this file are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockpot.llm import queries
from stockpot.llm.bloom import build_filter_segments
from stockpot.llm.spelling import extract_words, find_spelling_variants
from tests.llm import plain
from tests.llm.corpora import documents, make_edge_case_documents, get_texts_by_id
from tests.support import assert_same_rows


def occurrences(spark, words):
    df = spark.createDataFrame(pa.table({"word": pa.array(words, pa.string())}))
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("id", "n", "key", "count", "form", "root", "length")
        }
    )


def test_query_matches_brute_force(spark, data, compiled):
    expected = list(
        plain.spelling_variants(
            word
            for text in get_texts_by_id(data).values()
            for word in plain.letter_runs(text)
        )
    )
    assert any(row["form"] for row in expected)
    assert_same_rows(queries.spelling_groups(spark, data.dir), expected)


def test_preferred_forms_require_five_times_the_count_and_resolve_to_a_root(spark):
    chain = {"recipe": 625, "recipes": 125, "recibes": 25, "ecibes": 5, "ecibés": 1}
    counts = chain | {"butter": 9, "batter": 9, "bitter": 1, "better": 2}
    docs = documents(
        spark,
        enumerate(f"{word.capitalize()}, tiny; " * n for word, n in counts.items()),
    )
    assert {
        word: tuple(rest)
        for word, *rest in find_spelling_variants(
            extract_words(docs), min_count=1
        ).collect()
    } == {
        "recipe": (None, "recipe", 625, 1, None),
        "recipes": ("recipe", "recipe", 125, 2, 625),
        "recibes": ("recipes", "recipe", 25, 2, 125),
        "ecibes": ("recibes", "recipe", 5, 2, 25),
        "ecibés": ("ecibes", "recipe", 1, 1, 5),
        "butter": (None, "butter", 9, 3, None),
        "batter": (None, "batter", 9, 3, None),
        "bitter": ("batter", "batter", 1, 3, 9),
        "better": (None, "better", 2, 3, None),
    }


@pytest.mark.parametrize(("bits_per_word", "wave_blocks"), [(32, 200), (0, 2**20)])
def test_small_segments_and_saturated_bloom_filters_do_not_affect_results(
    spark, as_if_large, bits_per_word, wave_blocks
):
    rng = random.Random(0)
    prefixes = ["", "x" * 61]
    words = [
        rng.choice(prefixes)
        + "".join(rng.choices("aaab\0ÿ\U0001f370", k=rng.randrange(7)))
        for _ in range(4000)
    ]
    variants_df = find_spelling_variants(
        occurrences(spark, [*words, None]), 1, 1, 5, bits_per_word, wave_blocks
    )
    assert_same_rows(variants_df, plain.spelling_variants(words, 1, 1))


def test_bloom_filter_segments_have_bounded_size_and_low_false_positive_rate(spark):
    keys = np.arange(20_000, dtype=np.uint64)
    lengths = np.arange(20_000) % 4 * 30
    words_df = spark.createDataFrame(
        pa.table({"key": keys.view(np.int64), "length": lengths})
    )
    segments = list(build_filter_segments(words_df, wave_blocks=4000))
    assert [len(segment.blocks) <= 4001 for segment in segments] == [True] * 3
    assert (sum(segment.might_hold(keys, lengths) for segment in segments) == 1).all()
    assert (
        sum(segment.might_hold(keys + 20_000, lengths) for segment in segments).mean()
        < 0.002
    )
    assert not any(
        segment.might_hold(keys, np.full(20_000, 7)).any() for segment in segments
    )


def test_finds_variants_of_very_long_words(spark):
    long_word = "abcdefgé" * 25_000
    variants_df = find_spelling_variants(
        occurrences(
            spark,
            [long_word] * 5 + [long_word[:-9] + long_word[-8:], "z" + long_word[1:]],
        ),
        min_count=1,
    )
    assert sorted(
        (row.n_near, row.root == long_word) for row in variants_df.collect()
    ) == [(1, True), (1, True), (2, True)]


def test_handles_edge_cases(spark):
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, {20: "ÉCLAIRS×2 Éclairs÷ ŒUFLAIT"}), True
    )
    words = [word for row in docs.collect() for word in plain.letter_runs(row.text)]
    assert_same_rows(
        find_spelling_variants(extract_words(docs, 3), 3, 1),
        plain.spelling_variants(words, 3, 1),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_spelling_variants(extract_words(documents(spark, {}))).collect() == []
