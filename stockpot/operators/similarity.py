"""Ingredient similarity search for a target recipe or a user-supplied ingredient list."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.ingredients import parse_ingredient_items, to_item_set
from stockpot.functions.text import fold
from stockpot.operators.item_sets import sort_items_by_frequency, single_item_keys
from stockpot.operators.neighbours import (
    keep_top_matches,
    search_by_index,
    search_by_scan,
)
from stockpot.operators.ordering import top_n_per_group
from stockpot.operators.partitioning import (
    skew_join,
    repartition_if_small,
    materialize_if_large,
)
from stockpot.operators.related import search_by_self_join
from stockpot.operators.titles import with_first_match
from stockpot.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

NEIGHBOUR_COUNT = 3
MIN_RELATED_SIMILARITY = Fraction(1, 2)

# Up to these limits, broadcast the distinct queries and scan the corpus once. Above them, building an index pays off.
MAX_SCAN_QUERIES = 25_000
MAX_SCAN_BYTES = 2**27


def _build_titled_item_sets(recipes: DataFrame, *passthrough_cols: str) -> DataFrame:
    return recipes.filter("title IS NOT NULL").select(
        *passthrough_cols,
        F.col("recipe_id").alias("id"),
        to_item_set(parse_ingredient_items()).alias("items"),
        F.expr("xxhash64(lower(title)) AS title_key"),
    )


def _build_corpus(recipes: DataFrame) -> DataFrame:
    return _build_titled_item_sets(
        repartition_if_small(
            recipes.select("recipe_id", "title", "ingredients"), "recipe_id"
        )
    )


def _drop_excess_duplicates(corpus: DataFrame, count: int) -> DataFrame:
    """Keep only the duplicates of each item set that can rank in the top ``count`` when any one title is excluded."""
    item_set_keys = [F.xxhash64("items"), "items"]
    top_per_title = top_n_per_group(
        corpus, [*item_set_keys, "title_key"], ["id"], count
    )
    return top_n_per_group(top_per_title, item_set_keys, ["id"], 2 * count).drop(
        "place"
    )


def _deduplicate_queries(queries: DataFrame, key: str) -> DataFrame:
    return queries.groupBy("query").agg(
        F.min(key).alias("id"),
        F.first("items").alias("items"),
        F.first("title_key").alias("title_key"),
    )


def _with_query_digest(queries: DataFrame) -> DataFrame:
    return queries.withColumn(
        "query", F.expr("unhex(sha2(to_json(struct(title_key, items)), 256))")
    )


def _materialize_sorted_sets(
    queries: DataFrame, corpus: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the queries and the corpus with their items sorted in the same global order."""
    combined = queries.selectExpr(
        "id", "items", "title_key", "true AS is_query"
    ).unionByName(
        _drop_excess_duplicates(corpus, count).selectExpr(
            "id", "items", "title_key", "false AS is_query"
        )
    )
    sorted_sets = materialize(sort_items_by_frequency(combined, corpus))
    return sorted_sets.filter("is_query").drop("is_query"), sorted_sets.filter(
        "NOT is_query"
    ).drop("is_query")


def _materialize_sets_with_roles(
    queries: DataFrame, corpus: DataFrame, count: int
) -> DataFrame:
    """Materialize one row per corpus set flagged ``is_query`` or ``is_candidate``, with items in one global order."""
    candidates = _drop_excess_duplicates(corpus, count)
    tagged_ids = queries.selectExpr("id", "true AS asks").union(
        candidates.selectExpr("id", "false")
    )
    roles = tagged_ids.groupBy("id").agg(
        F.expr("any(asks) AS is_query"), F.expr("any(NOT asks) AS is_candidate")
    )
    return materialize(
        sort_items_by_frequency(
            corpus.select("id", "items", "title_key").join(roles.hint("merge"), "id"),
            corpus,
        )
    )


def _build_fallback_matches(
    queries: DataFrame, recipes: DataFrame, count: int
) -> DataFrame:
    """Pair each query with the lowest-id eligible recipes, as a fallback for when too few recipes share an item."""
    titles = _build_titled_item_sets(recipes).drop("items")
    fallback_rows = (
        top_n_per_group(titles, ["title_key"], ["id"], count)
        .orderBy("id")
        .limit(2 * count)
        .collect()
    )
    structs_sql = ", ".join(
        f"struct({row.id}L, {row.title_key}L)" for row in fallback_rows
    )
    return (
        queries.selectExpr(
            "*",
            f"inline(array({structs_sql})::array<struct<right_id: bigint, right_title_key: bigint>>)",
        )
        .filter("title_key IS DISTINCT FROM right_title_key")
        .selectExpr("id AS left_id", "right_id", "0D AS similarity")
    )


def build_queries_by_title(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the target recipe's ``target_id``, ``items`` and ``title_key`` for each request that matches a title."""
    matched = with_first_match(
        requests.select("request_id", "title_term"), recipes
    ).drop("title_term")
    recipe_texts = recipes.select("recipe_id", "title", "ingredients")
    targets = skew_join(
        materialize_if_large(matched), recipe_texts, "recipe_id", salt_by=["request_id"]
    )
    return _build_titled_item_sets(targets, "request_id").withColumnRenamed(
        "id", "target_id"
    )


def build_queries_by_ingredients(requests: DataFrame) -> DataFrame:
    """Return the ``items`` of each request with a non-blank entry, in the schema of :func:`build_queries_by_title`."""
    items = to_item_set(
        F.filter(F.transform("entries", fold), lambda entry: entry != "")
    )
    queries = requests.withColumn("items", items).filter("size(items) > 0")
    return queries.selectExpr(
        "request_id", "bigint(NULL) AS target_id", "items", "bigint(NULL) AS title_key"
    )


def find_most_similar(
    queries: DataFrame,
    recipes: DataFrame,
    count: int = NEIGHBOUR_COUNT,
    max_scan_queries: int = MAX_SCAN_QUERIES,
) -> DataFrame:
    """Return each query's most similar titled recipes as ``request_id, target_id, place, recipe_id, similarity``.

    The result is exact. Ties are broken by lowest id, recipes with the target's title are excluded, and matches with
    zero similarity are allowed. Queries are deduplicated before the search. A query with no candidates yields one row
    with a null ``place``.
    """
    size_metric = F.expr(
        "array(count(*), coalesce(max(octet_length(to_json(items))), 1))"
    )
    queries, (query_count, max_query_bytes) = materialize_with_metric(
        _with_query_digest(queries), size_metric
    )
    distinct_queries = _deduplicate_queries(queries, "request_id")
    scan_limit = min(max_scan_queries, MAX_SCAN_BYTES // max_query_bytes)
    if query_count > scan_limit:
        distinct_queries, query_count = materialize_with_count(distinct_queries)
    if query_count <= scan_limit:
        matches = search_by_scan(
            distinct_queries.drop("query").toArrow(), _build_corpus(recipes), count
        )
    else:
        matches = search_by_index(
            *_materialize_sorted_sets(
                distinct_queries, materialize(_build_corpus(recipes)), count
            ),
            single_item_keys,
            count,
        )
    scored = (
        matches.drop("place")
        .unionByName(_build_fallback_matches(distinct_queries, recipes, count))
        .groupBy("left_id", "right_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_matches = keep_top_matches(scored, count).join(
        distinct_queries.selectExpr("id AS left_id", "query"), "left_id"
    )
    return skew_join(
        queries, top_matches, "query", "left", salt_by=["request_id"]
    ).selectExpr(
        "request_id", "target_id", "place", "right_id AS recipe_id", "similarity"
    )


def related_recipes(
    recipes: DataFrame,
    count: int = NEIGHBOUR_COUNT,
    threshold: Fraction = MIN_RELATED_SIMILARITY,
) -> DataFrame:
    """Return up to ``count`` neighbours per titled recipe as ``recipe_id, place, related_id, similarity``.

    Recipes with the same title are excluded. The search is exact for similarities of at least ``threshold``.
    Neighbours below it are returned on a best-effort basis.
    """
    corpus = materialize(_with_query_digest(_build_corpus(recipes)))
    distinct_queries = _deduplicate_queries(corpus, "id")
    matches = search_by_self_join(
        _materialize_sets_with_roles(distinct_queries, corpus, count), count, threshold
    )
    top_matches = matches.join(
        distinct_queries.selectExpr("id AS left_id", "query"), "left_id"
    )
    return skew_join(
        corpus.select("id", "query"), top_matches, "query", salt_by=["id"]
    ).selectExpr("id AS recipe_id", "place", "right_id AS related_id", "similarity")
