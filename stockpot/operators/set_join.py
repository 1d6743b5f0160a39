"""Set-similarity join on recipe ingredients, and clustering of similar recipes into families.

Identical sets are deduplicated before comparison. See :mod:`stockpot.operators.item_sets` for the candidate filters.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.ingredients import parse_ingredient_items, to_item_set
from stockpot.operators import item_sets
from stockpot.operators.components import connected_components
from stockpot.operators.partitioning import (
    skew_join,
    repartition_if_small,
    filter_without_pushdown,
)
from stockpot.storage import materialize, materialize_with_count

SIMILARITY_THRESHOLD = Fraction(3, 5)
MIN_ITEMS = 3

# A join key with more sets than this is hot, and is pruned before its sets are compared pairwise.
HOT_KEY_SIZE = 64
_PRUNING_PASSES = 4
_PAIR_KEY = ["left_id", "right_id"]


def _deduplicate_sets(
    recipes: DataFrame, min_items: int
) -> tuple[DataFrame, DataFrame]:
    """Return each recipe's set ``digest``, and the distinct sets of at least ``min_items`` keyed by lowest recipe id."""
    parsed_df = repartition_if_small(
        recipes.select("recipe_id", "ingredients"), "recipe_id"
    ).select("recipe_id", to_item_set(parse_ingredient_items()).alias("items"))
    digests_df = materialize(
        parsed_df.withColumn(
            "digest", F.expr("unhex(sha2(array_join(items, ','), 256))")
        )
    )
    distinct_sets_df = (
        digests_df.filter(f"size(items) >= {min_items}")
        .groupBy("digest")
        .agg(
            F.min("recipe_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("items").alias("items"),
        )
    )
    return digests_df.drop("items"), materialize(
        item_sets.sort_items_by_frequency(distinct_sets_df, digests_df)
    )


def _build_join_keys(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's join keys. ``as_smaller`` flags the subset needed to match sets of equal or greater size."""
    min_overlap_sql = item_sets.ceil_fraction_sql(
        2 * threshold / (1 + threshold), "size"
    )
    return item_sets.item_pair_keys(
        sets_df.drop("digest", "copies"), threshold
    ).selectExpr(
        "* EXCEPT (classes)",
        f"reach >= {min_overlap_sql} AND classes = {item_sets.hash_class_count_sql('size')} AS as_smaller",
    )


def _find_candidate_pairs(
    smaller_df: DataFrame, larger_df: DataFrame, threshold: Fraction
) -> DataFrame:
    max_overlap_sql = (
        f"least(left_reach, right_reach, {item_sets.OVERLAP_UPPER_BOUND_SQL})"
    )
    # Force a sort-merge join: Spark estimates exploded rows at their source table's size and could broadcast them.
    left_df = item_sets.prefix_columns(
        smaller_df.filter("as_smaller"), "left", "key"
    ).hint("merge")
    return (
        skew_join(
            item_sets.prefix_columns(larger_df, "right", "key"),
            left_df,
            "key",
            salt_by=["right_id"],
        )
        .filter(
            "left_size < right_size OR (left_size = right_size AND left_id < right_id)"
        )
        .filter(f"{item_sets.similarity(max_overlap_sql)} >= {float(threshold)}D")
        .select("left_id", "right_id")
    )


def _verify_candidates(
    candidates_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    return filter_without_pushdown(
        item_sets.measure_pairs(candidates_df, sets_df, sets_df),
        F.col("similarity") >= float(threshold),
    )


def find_similar_pairs(
    recipes: DataFrame,
    threshold: Fraction = SIMILARITY_THRESHOLD,
    min_items: int = MIN_ITEMS,
) -> DataFrame:
    """Return all pairs ``left_id < right_id`` at or above ``threshold``, with ``shared, combined, similarity``."""
    digests_df, sets_df = _deduplicate_sets(recipes, min_items)
    keys_df = _build_join_keys(sets_df, threshold)
    duplicate_pairs_df = sets_df.filter("copies > 1").selectExpr(
        "id", "id", "size", "size", "1D"
    )
    set_pairs_df = _verify_candidates(
        _find_candidate_pairs(keys_df, keys_df, threshold), sets_df, threshold
    ).union(duplicate_pairs_df)

    recipe_to_set_df = skew_join(
        digests_df, sets_df.select("digest", "id"), "digest", salt_by=["recipe_id"]
    ).drop("digest")
    pairs_df = set_pairs_df
    for side in ("left", "right"):
        pairs_df = skew_join(
            item_sets.prefix_columns(recipe_to_set_df, side),
            pairs_df,
            f"{side}_id",
            salt_by=[f"{side}_recipe_id"],
        )
    return pairs_df.filter(
        "left_id != right_id OR left_recipe_id < right_recipe_id"
    ).selectExpr(
        "least(left_recipe_id, right_recipe_id) AS left_id",
        "greatest(left_recipe_id, right_recipe_id) AS right_id",
        "shared",
        "combined",
        "similarity",
    )


def _sample_pivots(keys_df: DataFrame, crowd_size: int, seed: int) -> DataFrame:
    """Sample one random pivot set per hot key, with its columns prefixed as the left side of a pair."""
    pivot_sql = f"min_by(struct(id, size, {', '.join(item_sets.SKETCH_COLUMNS)}), xxhash64({seed}, id)) AS leader"
    key_stats_df = (
        keys_df.filter("as_smaller")
        .groupBy("key")
        .agg(F.count("*").alias("sets"), F.expr(pivot_sql))
    )
    return item_sets.prefix_columns(
        key_stats_df.filter(f"sets > {crowd_size}").select("key", "leader.*"),
        "left",
        "key",
    )


def _link_to_pivots(
    keys_df: DataFrame, pivots_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame, int]:
    """Return the edges from pivots to similar sets sharing their key, the linked ``key, id`` rows, and their count."""
    candidates_df = materialize(
        skew_join(
            item_sets.prefix_columns(keys_df, "right", "key"),
            pivots_df,
            "key",
            salt_by=["right_id"],
        )
        .filter(
            f"left_id != right_id AND {item_sets.similarity(item_sets.OVERLAP_UPPER_BOUND_SQL)} >= {float(threshold)}D"
        )
        .select("key", *_PAIR_KEY)
    )
    edges_df = materialize(_verify_candidates(candidates_df, sets_df, threshold))
    return edges_df, *materialize_with_count(
        candidates_df.join(edges_df, _PAIR_KEY, "left_semi").selectExpr(
            "key", "right_id AS id"
        )
    )


def _find_spanning_edges(
    sets_df: DataFrame, threshold: Fraction, crowd_size: int
) -> DataFrame:
    """Return a subset of the similar pairs that yields the same connected components as all of them.

    For each hot key, every set is compared with one random pivot. Sets similar to the pivot are connected through it
    and need no pairwise comparison, so a large group of near-duplicates takes linear work. All other keys skip these
    pruning passes and are joined once.
    """
    keys_df = _build_join_keys(sets_df, threshold)
    hot_keys_df, hot_key_count = materialize_with_count(
        keys_df.filter("as_smaller")
        .groupBy("key")
        .count()
        .filter(f"count > {crowd_size}")
    )
    if not hot_key_count:
        return _verify_candidates(
            _find_candidate_pairs(keys_df, keys_df, threshold), sets_df, threshold
        ).select(_PAIR_KEY)
    keys_with_counts_df = skew_join(keys_df, hot_keys_df, "key", "left", salt_by=["id"])
    cold_keys_df = keys_with_counts_df.filter("count IS NULL").drop("count")
    pending_df = materialize(
        keys_with_counts_df.filter("count IS NOT NULL").drop("count")
    )
    edge_dfs = []
    candidate_dfs = [_find_candidate_pairs(cold_keys_df, cold_keys_df, threshold)]
    for pass_index in range(_PRUNING_PASSES):
        pivots_df, hot_key_count = materialize_with_count(
            _sample_pivots(pending_df, crowd_size, pass_index)
        )
        if not hot_key_count:
            break
        pivot_edges_df, linked_df, linked_count = _link_to_pivots(
            pending_df, pivots_df, sets_df, threshold
        )
        if not linked_count:
            continue
        resolved_df, pending_df = (
            materialize(pending_df.join(linked_df, ["key", "id"], how))
            for how in ("semi", "anti")
        )
        unlinked_df = skew_join(
            pending_df, linked_df.select("key").distinct(), "key", salt_by=["id"]
        )
        edge_dfs.append(pivot_edges_df)
        candidate_dfs += [
            _find_candidate_pairs(resolved_df, unlinked_df, threshold),
            _find_candidate_pairs(unlinked_df, resolved_df, threshold),
        ]
    candidate_dfs.append(_find_candidate_pairs(pending_df, pending_df, threshold))
    edge_dfs.append(
        _verify_candidates(reduce(DataFrame.union, candidate_dfs), sets_df, threshold)
    )
    return reduce(DataFrame.union, edge_dfs).select(_PAIR_KEY)


def cluster_recipe_families(
    recipes: DataFrame,
    threshold: Fraction = SIMILARITY_THRESHOLD,
    min_items: int = MIN_ITEMS,
    crowd_size: int = HOT_KEY_SIZE,
) -> DataFrame:
    """Return each recipe's ``family_id`` (the lowest id in its connected component) and ``family_size``."""
    digests_df, sets_df = _deduplicate_sets(recipes, min_items)
    components_df = connected_components(
        _find_spanning_edges(sets_df, threshold, crowd_size)
    )
    set_components_df = sets_df.join(components_df, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    families_df = set_components_df.groupBy("component").agg(
        F.min("id").alias("family_id"), F.sum("copies").alias("family_size")
    )
    set_families_df = skew_join(
        set_components_df, families_df, "component", salt_by=["id"]
    )
    return skew_join(
        digests_df, set_families_df, "digest", "left", salt_by=["recipe_id"]
    ).selectExpr(
        "recipe_id",
        "coalesce(family_id, recipe_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )
