"""Find the best recipe for a pantry of four ingredients.

Pantry items come from a short list of allowed items, so pantries and the allowed items of each recipe are encoded as
bitmasks. A lookup table of the smallest recipe containing each subset of up to four items covers every possible pantry.
Its size is bounded, which avoids a cross join between requests and recipes, however many there are of either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.functions.text import fold, string_array_literal
from stockpot.operators.ingredients import parse_item_lists
from stockpot.operators.partitioning import repartition_for_compute

PANTRY_SIZE = 4

_ENTRY_STATUS_SQL = """
    inline(transform(typed, (item, index) -> struct(
        index + 1,
        item,
        CASE WHEN index >= filled_at THEN 'unused'
             WHEN item IS NULL OR NOT array_contains(pantry, item) THEN 'not_listed'
             WHEN array_position(typed, item) <= index THEN 'repeat'
             ELSE 'accepted' END
    ))) AS (pos, item, status)
"""


def _mask(items: Column, allowed_items: Sequence[str]) -> Column:
    if len(allowed_items) > 62:
        raise ValueError("At most 62 items can be on offer")
    allowed_array = string_array_literal(allowed_items)
    one = F.expr("1L")
    return F.aggregate(
        F.array_intersect(items, allowed_array),
        F.expr("0L"),
        lambda mask, item: mask
        + F.call_function(
            "shiftleft", one, (F.array_position(allowed_array, item) - 1).cast("int")
        ),
    )


def _explode_subsets(df: DataFrame, num_bits: int) -> DataFrame:
    """Explode each row into one row per ``subset`` of its ``mask`` with one to four bits set."""
    bits_sql = ", ".join(f"{2**index}L" for index in range(num_bits))
    df = df.selectExpr(
        "*",
        "0L AS subset",
        f"filter(array(0L, {bits_sql or 1}), bit -> mask & bit = bit) AS bits",
    )
    for _ in range(PANTRY_SIZE):
        # To avoid duplicate subsets, add bits in ascending order and allow the no-op 0 only while the subset is empty.
        exploded = df.selectExpr("*", "explode_outer(bits) AS bit").filter(
            "bit > subset OR subset = 0"
        )
        df = exploded.selectExpr("* EXCEPT (subset, bit)", "subset + bit AS subset")
    return df.filter("subset > 0").drop("bits")


def build_pantries(requests: DataFrame, allowed_items: Sequence[str]) -> DataFrame:
    """Add normalized entries as ``typed``, the first four distinct allowed ones as ``pantry`` and, if full, its ``mask``."""
    allowed_array = string_array_literal(allowed_items)
    valid_items = F.array_distinct(
        F.filter("typed", lambda item: F.array_contains(allowed_array, item))
    )
    return (
        requests.withColumn(
            "typed", F.transform(F.coalesce("entries", string_array_literal([])), fold)
        )
        .withColumn("pantry", F.slice(valid_items, 1, PANTRY_SIZE))
        .withColumn(
            "mask",
            F.when(
                F.size("pantry") == PANTRY_SIZE, _mask(F.col("pantry"), allowed_items)
            ),
        )
        .withColumn("status", F.expr("if(mask IS NULL, 'incomplete', 'ok')"))
    )


def validate_entries(requests: DataFrame, allowed_items: Sequence[str]) -> DataFrame:
    """Return one row per request entry, with a ``status`` of accepted, repeat, not_listed or unused."""
    return (
        build_pantries(requests, allowed_items)
        .withColumn(
            "filled_at",
            F.expr(f"array_position(typed, get(pantry, {PANTRY_SIZE - 1}))"),
        )
        .selectExpr("request_id", _ENTRY_STATUS_SQL)
    )


def enumerate_pantries(spark: SparkSession, allowed_items: Sequence[str]) -> DataFrame:
    """Return the ``mask`` of every combination of four allowed items."""
    full_mask_df = spark.range(1, numPartitions=1).selectExpr(
        f"{2 ** len(allowed_items) - 1}L AS mask"
    )
    return (
        _explode_subsets(full_mask_df, len(allowed_items))
        .filter(f"bit_count(subset) = {PANTRY_SIZE}")
        .selectExpr("subset AS mask")
    )


def decode_pantry_mask(allowed_items: Sequence[str]) -> Column:
    """Decode the ``mask`` column into an array of items, in ``allowed_items`` order."""
    return F.filter(
        string_array_literal(allowed_items),
        lambda _, index: F.getbit("mask", index) == 1,
    )


def find_best_recipes(
    pantries: DataFrame, recipes: DataFrame, allowed_items: Sequence[str]
) -> DataFrame:
    """For each distinct pantry ``mask``, find the recipe with most ``matches``, then fewest ``missing``, then lowest id."""
    smallest_per_mask = (
        parse_item_lists(recipes)
        .withColumn("items", F.array_distinct("items"))
        .select(
            _mask(F.col("items"), allowed_items).alias("mask"),
            F.expr("struct(size(items) AS size, recipe_id) AS recipe"),
        )
        .groupBy("mask")
        .agg(F.min("recipe").alias("recipe"))
    )
    subsets = _explode_subsets(
        repartition_for_compute(smallest_per_mask, "mask"), len(allowed_items)
    )
    smallest_per_subset = subsets.groupBy("subset").agg(F.min("recipe").alias("recipe"))
    # With 25 allowed items there are at most 15,275 subsets to broadcast.
    candidates = _explode_subsets(
        pantries.select("mask").distinct(), len(allowed_items)
    ).join(F.broadcast(smallest_per_subset), "subset")
    return (
        candidates.groupBy("mask")
        .agg(
            F.expr(
                "min(struct(-bit_count(subset) AS unmatched, recipe.size, recipe.recipe_id)) AS best"
            )
        )
        .selectExpr(
            "mask",
            "best.recipe_id",
            "-best.unmatched AS matches",
            "best.size + best.unmatched AS missing",
        )
    )
