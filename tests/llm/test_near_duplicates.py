import random

import pytest

from stockpot.llm import link_counts, queries, sql
from stockpot.llm.chosen_path import ChosenPathSearch
from stockpot.llm.near_duplicates import find_near_duplicates
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_edge_case_documents,
    generate_words,
    run_duckdb_query,
)
from tests.support import assert_same_rows


def make_texts_by_id(word_lists):
    return {doc_id: " ".join(words) for doc_id, words in enumerate(word_lists)}


def test_query_matches_sql(spark, data, compiled):
    expected = run_duckdb_query(data, sql.NEAR_DUPLICATE_CLASSES)
    assert any(row["n_links"] for row in expected)
    assert_same_rows(queries.near_duplicate_classes(spark, data.dir), expected)


def test_links_pairs_at_threshold_but_not_below(spark):
    # The truncated copy retains 80 of 100 shingles in even-numbered pairs and 79 in odd-numbered pairs.
    texts = make_texts_by_id(
        generate_words(pair, 104)[:length]
        for pair in range(1000)
        for length in (104, 84 - pair % 2)
    )
    links = dict(
        find_near_duplicates(documents(spark, texts))
        .select("doc_id", "n_links")
        .collect()
    )
    assert links == {doc_id: 1 - doc_id // 2 % 2 for doc_id in texts}


def test_search_repeats_until_target_recall_is_reached(spark):
    low_recall_search = ChosenPathSearch(recall=0.6)
    assert (
        low_recall_search.runs
        < ChosenPathSearch(recall=0.99).runs
        < ChosenPathSearch().runs
    )
    texts = make_texts_by_id(
        generate_words(pair, 104)[:length]
        for pair in range(500)
        for length in (104, 84)
    )
    assert (
        0.6
        <= find_near_duplicates(documents(spark, texts), low_recall_search)
        .filter("n_links = 1")
        .count()
        / len(texts)
        < 1
    )


@pytest.mark.parametrize("percent", [80, 50])
def test_clusters_chains_and_exact_duplicates_match_brute_force(
    spark, as_if_large, percent
):
    rng = random.Random(0)
    cluster = [
        replace_words(generate_words(1, 120), *rng.sample(range(120), rng.randrange(5)))
        for _ in range(300)
    ]
    chain = [generate_words(2, 900)[start : start + 100] for start in range(0, 800, 5)]
    boilerplate = [
        generate_words(3, 40) + generate_words(seed, 15) for seed in range(100, 300)
    ]
    texts = make_texts_by_id(
        rng.sample(cluster + chain + boilerplate + [cluster[7]] * 200, 860)
    )
    result_df = find_near_duplicates(
        documents(spark, texts),
        ChosenPathSearch(percent / 100, bucket_size=8),
        block_tokens=20_000,
    )
    assert_same_rows(result_df, plain.near_duplicates(texts, percent))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of full shingle sets passed to each ``_search_tiles`` call."""
    counts = []
    search_tiles = link_counts._search_tiles

    def search_tiles_spy(tiled_df, threshold):
        counts.append(tiled_df.count())
        return search_tiles(tiled_df, threshold)

    monkeypatch.setattr(link_counts, "_search_tiles", search_tiles_spy)
    return counts


def test_counts_links_in_dense_cluster_without_pairwise_comparison(
    spark, as_if_large, compared
):
    texts = make_texts_by_id(
        [*generate_words(1, 60), str(number)] for number in range(5000)
    )
    rows = (
        find_near_duplicates(documents(spark, texts))
        .select("class_id", "n_links")
        .distinct()
        .collect()
    )
    assert (rows, sum(compared)) == ([(0, 4999)], 0)


def test_separates_texts_sharing_only_a_header_and_finds_true_pairs(
    spark, compiled, compared
):
    # All texts share 116 of their 180 shingles. Paired texts share 160, which is exactly at the threshold.
    bodies = [
        [*generate_words(0, 120), *(f"{pair}.{position}" for position in range(44))]
        for pair in range(750)
    ]
    texts = make_texts_by_id(
        [*bodies[n // 2], *(f"{n}:{position}" for position in range(20))]
        for n in range(1500)
    )
    rows = (
        find_near_duplicates(documents(spark, texts))
        .select("doc_id", "class_id", "n_links")
        .collect()
    )
    assert sorted(rows) == [(doc_id, doc_id // 2 * 2, 1) for doc_id in texts]
    assert sum(compared) < 1.2 * len(texts)


def test_cluster_just_below_threshold_is_compared_only_with_link_candidates(
    spark, compared
):
    cluster = [
        generate_words(0, 150) + generate_words(seed, 30) for seed in range(1, 1000)
    ]
    result_df = find_near_duplicates(
        documents(spark, make_texts_by_id([*cluster, replace_words(cluster[5], 170)]))
    )
    assert sorted(result_df.filter("n_links > 0").collect()) == [
        (5, 5, 1, True),
        (999, 5, 1, False),
    ]
    assert sum(compared) < 1100


def test_handles_edge_cases(spark):
    assert_same_rows(
        find_near_duplicates(make_edge_case_documents(spark)),
        plain.near_duplicates(EDGE_CASE_TEXTS),
    )


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_corpus_without_words_has_no_links(spark, texts):
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)), plain.near_duplicates(texts)
    )
