"""Substring search on recipe titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.text import fold, string_array_literal
from stockpot.operators.partitioning import repartition_for_compute, skew_join

# Keywords that identify dish categories, in sampling priority order.
DISH_KEYWORDS = (
    "turkey",
    "pork",
    "shrimp",
    "chicken",
    "beef",
    "salad",
    "soup",
    "pasta",
    "dessert",
    "bread",
)

# Terms are indexed by prefix. Hashing the prefixes into a fixed number of slots bounds the broadcast size.
_PREFIX_LENGTH = 4
_PREFIX_SLOTS = 2**20


def match_title_terms(recipes: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per recipe and ``term`` found in its title, ignoring case. Intended for short term lists."""
    matched_terms = F.filter(
        string_array_literal([term.lower() for term in terms]),
        lambda term: F.col("_title").contains(term),
    )
    return (
        recipes.withColumn("_title", F.lower("title"))
        .withColumn("term", F.explode(matched_terms))
        .drop("_title")
    )


def _find_first_match_per_term(terms: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the lowest ``recipe_id`` for each title substring that could match a term.

    Comparing every term with every title would be quadratic. Instead, for each title position, look up the lengths
    of the terms with the same prefix and emit substrings of those lengths, which can be matched with an equi-join.
    """
    slot_expr = f"pmod(xxhash64(head), {_PREFIX_SLOTS}) AS slot"
    lengths_by_slot = (
        terms.filter("term IS NOT NULL")
        .selectExpr(
            "length(term) AS length",
            f"left(term, if(length(term) < {_PREFIX_LENGTH}, 1, {_PREFIX_LENGTH})) AS head",
        )
        .groupBy(F.expr(slot_expr))
        .agg(
            F.expr("bit_or(shiftleft(1L, length % 64)) AS length_bits"),
            F.max("length").alias("longest"),
        )
    )
    titled_recipes = recipes.filter("title IS NOT NULL")
    distinct_titles = titled_recipes.groupBy(F.lower("title").alias("title")).agg(
        F.min("recipe_id").alias("id")
    )
    # The position past the end of the title yields an empty prefix, so that the empty term matches every title.
    return (
        repartition_for_compute(distinct_titles, "title")
        .selectExpr("*", "explode(sequence(1, length(title) + 1)) AS start")
        .selectExpr(
            "*",
            f"explode(array(substr(title, start, 1), substr(title, start, {_PREFIX_LENGTH}))) AS head",
        )
        .selectExpr("*", slot_expr)
        .join(F.broadcast(lengths_by_slot), "slot")
        .selectExpr(
            "*",
            "explode(sequence(0, least(longest, length(title) - start + 1))) AS length",
        )
        .filter("getbit(length_bits, length % 64) = 1")
        .groupBy(F.expr("substr(title, start, length) AS term"))
        .agg(F.min("id").alias("recipe_id"))
    )


def with_first_match(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Add the lowest ``recipe_id`` whose title contains the request's ``title_term``, or null if there is no match.

    The term is matched literally, ignoring case and leading or trailing whitespace.
    """
    keyed_requests = requests.withColumn("term", fold("title_term"))
    return skew_join(
        keyed_requests,
        _find_first_match_per_term(keyed_requests, recipes),
        "term",
        "left",
        salt_by=["request_id"],
    ).drop("term")
