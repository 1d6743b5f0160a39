import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import pytest

from stockpot.operators import neighbours, set_join, similarity
from stockpot.operators.components import connected_components
from stockpot.operators.item_sets import item_pair_keys
from stockpot.plans.similarity import related_recipes_approx
from stockpot.sources.tables import Tables
from tests import plain
from tests.support import assert_same_rows, index_by, collect_rows


def variants(seed, count):
    """Generate recipes with widely varying item counts, most of them near-duplicates of an earlier recipe."""
    rng, item_sets = random.Random(seed), []
    for _ in range(count):
        items = list(rng.choice(item_sets)) if item_sets and rng.random() < 0.8 else []
        edits = (
            rng.randint(0, 1 + len(items) // 2)
            if items
            else rng.choice([1, 2, 3, 5, 9, 15, 17, 31, 33, 70])
        )
        items = rng.sample(items, max(0, len(items) - rng.randint(0, edits)))
        item_sets.append(
            sorted(
                {
                    *items,
                    *(
                        f"item {int(400 * rng.random() ** 2)}"
                        for _ in range(rng.randint(edits // 2, edits))
                    ),
                }
            )
        )
    return [
        {
            "recipe_id": recipe_id,
            "title": rng.choice(["Soup", "SOUP", "Pie", None, f"Dish {recipe_id}"]),
            "ingredients": ", ".join(items),
        }
        for recipe_id, items in enumerate(item_sets)
    ]


def get_item_sets(recipes):
    return {
        recipe["recipe_id"]: set(plain.items(recipe["ingredients"]))
        for recipe in recipes
    }


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(3, 5), Fraction(9, 10)])
def test_similar_pairs_match_brute_force_for_all_set_sizes(spark, own, threshold):
    own.add("recipes", variants(1, 500))
    sets = get_item_sets(own.rows("recipes"))
    expected = {
        (a, b)
        for a, b in combinations(sets, 2)
        if plain.jaccard(sets[a], sets[b]) >= float(threshold)
    }
    pairs_df = set_join.find_similar_pairs(
        Tables(spark, own.dir).read("recipes"), threshold, min_items=1
    )
    assert index_by(collect_rows(pairs_df), "left_id", "right_id").keys() == expected


def test_hot_key_pruning_preserves_families(spark, own):
    own.add("recipes", variants(2, 500))
    families_df = set_join.cluster_recipe_families(
        Tables(spark, own.dir).read("recipes"), crowd_size=2
    )
    assert_same_rows(families_df, own.sql("recipe_families"))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, compiled):
    items_sql = "if(id < 30000, concat('a, b, c, d, e, f, g, h, own ', id), concat('a, x', id, ', y', id, ', z', id))"
    recipes_df = spark.range(60_000).selectExpr(
        "id AS recipe_id", "string(id % 7) AS title", f"{items_sql} AS ingredients"
    )
    assert dict(
        set_join.cluster_recipe_families(recipes_df)
        .groupBy("family_size")
        .count()
        .collect()
    ) == {30_000: 30_000, 1: 30_000}
    assert (
        similarity.related_recipes(recipes_df).filter("similarity = 0.8").count()
        == 90_000
    )


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = random.Random(3).sample(range(1000), 1000)
    chain_edges = [
        (a, b)
        for index, (a, b) in enumerate(zip(nodes, nodes[1:]))
        if index not in (1, 600)
    ]
    edges_df = spark.createDataFrame(
        chain_edges + [(-1, leaf) for leaf in range(2000, 2300)], "a bigint, b bigint"
    )
    groups = (
        connected_components(edges_df, finishing_edges=40)
        .groupBy("component")
        .agg({"id": "collect_list"})
        .collect()
    )
    expected = [nodes[:2], nodes[2:601], nodes[601:], [-1, *range(2000, 2300)]]
    assert sorted(sorted(ids) for _, ids in groups) == sorted(map(sorted, expected))


def find_similar_recipes(spark, dataset, max_scan_queries):
    tables = Tables(spark, dataset.dir)
    recipes_df = tables.read("recipes")
    queries_df = similarity.build_queries_by_title(
        tables.requests("similar_title"), recipes_df
    ).union(similarity.build_queries_by_ingredients(tables.requests("similar_list")))
    return similarity.find_most_similar(
        queries_df, recipes_df, max_scan_queries=max_scan_queries
    ).filter("place IS NOT NULL")


def assert_ranking_matches_sql(actual_df, dataset):
    assert_same_rows(
        actual_df,
        [
            {name: row[name] for name in actual_df.columns}
            for row in dataset.sql("similar_recipes")
        ],
    )


def test_index_search_matches_brute_force_ranking(spark, tables):
    assert_ranking_matches_sql(
        find_similar_recipes(spark, tables, max_scan_queries=0), tables
    )


@pytest.mark.parametrize("max_scan_queries", [0, 1000])
def test_ties_on_frequent_items_are_broken_by_lowest_id(
    spark, own, monkeypatch, max_scan_queries
):
    monkeypatch.setattr(neighbours, "FIRST_WAVE_POSTINGS", 1000)
    rng = random.Random(4)
    letters = list("abcdefghijklmnop")
    own.add(
        "recipes",
        [
            {
                "recipe_id": recipe_id,
                "title": f"<{recipe_id % 40}>",
                "ingredients": ", ".join(rng.sample(letters, rng.randint(3, 6))),
            }
            for recipe_id in rng.sample(range(9000), 2500)
        ],
    )
    list_requests = [
        {
            "kind": "similar_list",
            "entries": rng.sample([*letters, *"xyz"], rng.randint(1, 12)),
        }
        for _ in range(150)
    ]
    title_requests = [
        {"kind": "similar_title", "title_term": f"<{i}>"} for i in range(40)
    ]
    own.add(
        "cook_requests",
        [
            row | {"request_id": i}
            for i, row in enumerate(list_requests + title_requests)
        ],
    )
    assert_ranking_matches_sql(find_similar_recipes(spark, own, max_scan_queries), own)


def assert_strong_neighbours_are_exact(spark, dataset):
    titles = {
        key: row["title"].lower()
        for key, row in dataset.keyed("recipes").items()
        if row["title"] is not None
    }
    sets = get_item_sets(dataset.rows("recipes"))
    actual = index_by(
        collect_rows(related_recipes_approx(spark, dataset.dir)), "recipe_id", "place"
    )
    for (recipe_id, rank), row in actual.items():
        assert titles[recipe_id] != titles[row["related_id"]] and rank <= 3
        assert (
            row["similarity"]
            == plain.jaccard(sets[recipe_id], sets[row["related_id"]])
            > 0
        )
        if rank > 1:
            previous = actual[recipe_id, rank - 1]
            assert (-previous["similarity"], previous["related_id"]) < (
                -row["similarity"],
                row["related_id"],
            )
    for recipe_id, title in titles.items():
        scores = (
            (-plain.jaccard(sets[recipe_id], sets[other]), other)
            for other in titles
            if titles[other] != title
        )
        for rank, (_, other) in enumerate(
            sorted(score for score in scores if score[0] <= -0.5)[:3], 1
        ):
            assert actual[recipe_id, rank]["related_id"] == other


def test_related_recipes(spark, tables):
    assert_strong_neighbours_are_exact(spark, tables)


def test_related_recipes_with_varying_set_sizes(spark, own):
    own.add("recipes", variants(5, 900))
    assert_strong_neighbours_are_exact(spark, own)


def test_hot_key_pruning_skips_sets_without_hot_keys(spark, monkeypatch):
    unique_items_sql = (
        "array_join(transform(sequence(1, 9), n -> concat('own', n, 'of', id)), ', ')"
    )
    items_sql = f"if(id < 80, concat('a, b, c, d, e, f, g, h, own ', id), {unique_items_sql}) AS ingredients"
    materialized = []
    materialize = set_join.materialize
    monkeypatch.setattr(
        set_join,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    families_df = set_join.cluster_recipe_families(
        spark.range(500).selectExpr("id AS recipe_id", items_sql)
    )
    assert dict(families_df.groupBy("family_size").count().collect()) == {
        80: 80,
        1: 420,
    }
    keyed_dfs = [df for df in materialized if {"key", "id"} <= set(df.columns)]
    assert keyed_dfs and all(df.filter("id >= 80").isEmpty() for df in keyed_dfs)


def make_staple_recipes(seed, count, num_staples):
    """Generate recipes from a small item vocabulary to produce hot keys and frequent similarity ties."""
    rng = random.Random(seed)
    items = [f"staple {i}" for i in range(num_staples)]
    texts = (", ".join(rng.sample(items, rng.randint(3, 12))) for _ in range(count))
    return [
        {"recipe_id": -1 - i, "title": f"<{i % 40}>", "ingredients": text}
        for i, text in enumerate(texts)
    ]


def test_related_recipes_are_scored_without_shuffling_candidate_pairs(
    spark, own, monkeypatch
):
    monkeypatch.setattr(
        neighbours,
        "measure_pairs",
        lambda *_: pytest.fail("Pairs were joined with their items"),
    )
    own.add("recipes", make_staple_recipes(6, 600, 16))
    assert_strong_neighbours_are_exact(spark, own)


def test_cell_search_matches_index_join_above_and_below_threshold(
    spark, own, monkeypatch
):
    long_lists = (
        ", ".join(f"spice {i}" for i in range(size))
        for size in (70, 120, 128, 140, 250, 300)
    )
    large = [
        {"recipe_id": 900 + i, "title": f"Feast {i}", "ingredients": text}
        for i, text in enumerate(long_lists)
    ]
    own.add("recipes", [*variants(7, 300), *make_staple_recipes(8, 700, 24), *large])
    recipes_df = Tables(spark, own.dir).read("recipes")
    key_fn = partial(item_pair_keys, threshold=Fraction(1, 2))
    corpus = similarity._build_corpus(recipes_df)
    joined_df = neighbours.search_by_index(
        *similarity._materialize_sorted_sets(corpus, corpus, 3), key_fn, 3, 0.5
    )
    expected = collect_rows(
        joined_df.selectExpr(
            "left_id AS recipe_id", "place", "right_id AS related_id", "similarity"
        )
    )
    assert {row["similarity"] >= 0.5 for row in expected} == {True, False}
    for max_partners in (1024, 20):
        monkeypatch.setattr("stockpot.operators.related.MAX_PARTNERS", max_partners)
        assert_same_rows(similarity.related_recipes(recipes_df), expected)
