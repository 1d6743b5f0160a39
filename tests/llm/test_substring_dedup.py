import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from stockpot.llm import queries, sql
from stockpot.llm.recompression import compute_window_anchors
from stockpot.llm.substring_dedup import remove_repeated_passages
from stockpot.llm.words import mix
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_words,
    run_duckdb_query,
    get_texts_by_id,
)
from tests.support import assert_same_rows, index_by, collect_rows

SYMBOL_LISTS = strategies.lists(strategies.integers(0, 2), max_size=40)


def assert_equals_brute_force(result_df, texts, window=50):
    rows = index_by(collect_rows(result_df), "doc_id")
    assert {
        doc_id: plain.words(row["text"]) for doc_id, row in rows.items()
    } == plain.deduplicate_words(texts, window)
    for doc_id, row in rows.items():
        assert (
            row["n_words"]
            == len(plain.words(texts[doc_id]))
            == row["n_removed"] + len(plain.words(row["text"]))
        )
        assert row["n_removed"] or row["text"] == (texts[doc_id] or "")


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(SYMBOL_LISTS, min_size=1, max_size=4),
    strategies.randoms(),
    strategies.sampled_from([1, 7, 24, 50]),
)
def test_identical_windows_share_anchor_in_any_context(blocks, rng, window):
    symbols = [symbol for _ in range(30) for symbol in rng.choice(blocks)]
    anchors = compute_window_anchors(mix(np.array(symbols, np.uint64)), window)
    seen = {}
    for content, anchor in zip(plain.windows(symbols, window), anchors):
        assert seen.setdefault(content, anchor) == anchor


def test_anchors_are_sparse_and_distinguish_unrelated_passages():
    anchors = compute_window_anchors(
        mix(np.random.default_rng(0).integers(0, 500, 100_000).astype(np.uint64)), 50
    )
    n_runs = 1 + np.count_nonzero(np.diff(anchors))
    assert 0.9 * n_runs < len(set(anchors)) <= n_runs < len(anchors) / 12


def test_anchors_are_independent_of_chunk_boundaries():
    word_hashes = mix(
        np.random.default_rng(0).integers(0, 20, 150_000).astype(np.uint64)
    )
    assert np.array_equal(
        compute_window_anchors(word_hashes, 50)[777:-49],
        compute_window_anchors(word_hashes[777:], 50)[:-49],
    )


def test_query_matches_sql(spark, data, compiled):
    expected = run_duckdb_query(data, sql.REPEATED_PASSAGE_REMOVALS)
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(queries.repeated_passage_removals(spark, data.dir), expected)


def test_preserves_whitespace_of_retained_words(spark):
    docs = documents(spark, {1: "a b c a b c", 2: "x,\ny a\tb c z\n\nb c"})
    rows = index_by(collect_rows(remove_repeated_passages(docs, window=3)), "doc_id")
    assert (rows[1]["text"], rows[2]["text"]) == ("a b c a b c", "x,\ny z\n\nb c")
    assert rows[2]["removed"] == [{"start": 2, "end": 5}]


@pytest.mark.parametrize("window", [13, 50])
def test_frequent_passages_runs_and_periodic_text_match_brute_force(
    spark, as_if_large, window
):
    rng = random.Random(0)
    passage = generate_words("hot", 90)
    generators = (
        lambda: passage,
        lambda: passage[rng.randrange(40) :][: window - rng.randrange(2)],
        lambda: ["run"] * rng.randrange(70),
        lambda: ["tick", "tock"] * rng.randrange(35),
        lambda: rng.choices("01", k=60),
        lambda: generate_words(rng.random(), rng.randrange(30)),
    )
    texts = {
        doc_id: " ".join(word for _ in range(3) for word in rng.choice(generators)())
        for doc_id in range(600)
    }
    assert_equals_brute_force(
        remove_repeated_passages(documents(spark, texts), window), texts, window
    )


def test_handles_edge_cases(spark):
    assert_equals_brute_force(
        remove_repeated_passages(make_edge_case_documents(spark)), EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "short", 3: "short"}])
def test_texts_shorter_than_window_are_unchanged(spark, texts):
    assert_equals_brute_force(remove_repeated_passages(documents(spark, texts)), texts)


def test_query_digests_match_brute_force(spark, tiny, compiled):
    digests = dict(
        queries.repeated_passage_removals(spark, tiny.dir)
        .select("doc_id", "kept_sha256")
        .collect()
    )
    assert digests == {
        doc_id: plain.sha256(" ".join(words))
        for doc_id, words in plain.deduplicate_words(get_texts_by_id(tiny)).items()
    }
