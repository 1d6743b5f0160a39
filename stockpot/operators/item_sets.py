"""Prepare ingredient sets for set similarity joins.

Three filters prune the candidate pairs. None of them produces false negatives.

* Prefix filter. With items sorted by ascending frequency, similar sets must have overlapping prefixes, so frequent
  items rarely generate candidates (Bayardo et al. 2007). Joining on pairs of prefix items reduces false positives
  further (Wang et al. 2016).
* Positional filter. The position of the first match gives an upper bound on the overlap, stored as ``reach``
  (Xiao et al. 2008).
* Bitmap filter. Every item sets one bit of a 256-bit sketch, and each bit that differs between two sketches implies
  an item that is not shared (Sandes et al. 2020).

Hashes are only used for filtering. The reported overlap is computed exactly from the items.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.operators.partitioning import skew_join, materialize_if_large

SKETCH_COLUMNS = ("sketch0", "sketch1", "sketch2", "sketch3")
_HAMMING_DISTANCE_SQL = " + ".join(
    f"bit_count(left_{word} ^ right_{word})" for word in SKETCH_COLUMNS
)

# Upper bound on the overlap between a left and a right set, derived from their sketches.
OVERLAP_UPPER_BOUND_SQL = f"least(left_size, right_size, (left_size + right_size - ({_HAMMING_DISTANCE_SQL})) div 2)"

# Item frequencies are counted in this many hash slots, which bounds the broadcast regardless of vocabulary size.
_FREQUENCY_SLOTS = 2**20

# Sets below this size use all pairs of prefix items. Larger sets only pair items in the same hash class.
_MIN_SIZE_FOR_HASH_CLASSES = 16


def prefix_columns(df: DataFrame, prefix: str, *exclude: str) -> DataFrame:
    """Prefix the column names on one side of a join, except those in ``exclude``."""
    return df.toDF(
        *(name if name in exclude else f"{prefix}_{name}" for name in df.columns)
    )


def sort_items_by_frequency(sets: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Sort each row's ``items`` by ascending frequency in ``corpus_df``, and add the ``size`` and sketch columns.

    The other columns must uniquely identify a row. Empty sets are dropped.
    """
    slot_sql = f"pmod(xxhash64(item), {_FREQUENCY_SLOTS}) AS slot"
    frequencies_df = (
        corpus_df.selectExpr("explode(items) AS item").groupBy(F.expr(slot_sql)).count()
    )
    key_cols = [name for name in sets.columns if name != "items"]
    sketch_aggs = (
        F.expr(
            f"bit_or(if(slot div 64 % {len(SKETCH_COLUMNS)} = {index}, shiftleft(1L, int(slot % 64)), 0L)) AS {word}"
        )
        for index, word in enumerate(SKETCH_COLUMNS)
    )
    return (
        sets.selectExpr(*key_cols, "explode(items) AS item")
        .selectExpr("*", slot_sql)
        .join(F.broadcast(frequencies_df), "slot", "left")
        .groupBy(*key_cols)
        .agg(
            F.expr("sort_array(collect_list(struct(count, item))).item AS items"),
            F.expr("int(count(*)) AS size"),
            *sketch_aggs,
        )
    )


def single_item_keys(sets: DataFrame) -> DataFrame:
    """Return one row per set and item, with its join ``key`` and ``reach``. Overlapping sets always share a key."""
    return sets.selectExpr(
        "* EXCEPT (items)", "posexplode(items) AS (index, item)"
    ).selectExpr(
        "* EXCEPT (index, item)", "xxhash64(item) AS key", "size - index AS reach"
    )


def ceil_fraction_sql(fraction: Fraction, size_sql: str) -> str:
    """Return SQL for ``fraction`` times ``size_sql``, rounded up."""
    return f"int(({fraction.numerator}L * {size_sql} + {fraction.denominator - 1}) div {fraction.denominator})"


def hash_class_count_sql(size_sql: str) -> str:
    """Return SQL for the number of hash classes used by a pair of sets, given the size of the smaller set."""
    return f"if({size_sql} < {_MIN_SIZE_FOR_HASH_CLASSES}, 1, shiftleft(1, length(bin({size_sql})) - 3))"


def item_pair_keys(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate ``key, reach, classes`` rows per set, such that sets with similarity >= ``threshold`` share a join key.

    By the pigeonhole principle, two of any ``classes + 1`` shared items fall into the same hash class, and that pair
    forms the key. The number of classes grows with the set size, which keeps the number of keys linear in the size.
    A sentinel appended to every set extends the guarantee to sets that share only one item.
    """
    return _build_pair_keys(sets, threshold, "slice(hashes, 1, index)")


def explode_anchors(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and anchor, an item that can be the less frequent member of a pair key.

    Adds the item's hash slot as ``anchor`` and its position as ``anchor_at``.
    """
    prefix_length_sql = f"size - {ceil_fraction_sql(threshold, 'size')} + {hash_class_count_sql('size')}"
    return sets.selectExpr(
        "*", f"posexplode(slice(items, 1, {prefix_length_sql})) AS (anchor_at, item)"
    ).selectExpr(
        "* EXCEPT (item)", f"pmod(xxhash64(item), {_FREQUENCY_SLOTS}) AS anchor"
    )


def build_anchored_keys(anchored_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate the :func:`item_pair_keys` for each row of :func:`explode_anchors`. Each key has exactly one anchor."""
    return _build_pair_keys(
        anchored_df, threshold, "slice(hashes, anchor_at + 1, int(anchor_at < index))"
    ).drop("anchor_at")


def _build_pair_keys(
    sets: DataFrame, threshold: Fraction, first_hashes_sql: str
) -> DataFrame:
    if not Fraction(1, 4) <= threshold <= 1:
        raise ValueError("The similarity threshold must lie between 1/4 and 1")
    passthrough_cols = [name for name in sets.columns if name != "items"]
    min_overlap_sql = ceil_fraction_sql(threshold, "size")
    match_sizes_sql = (
        f"array({min_overlap_sql}, greatest({min_overlap_sql}, int(size div 2)), size)"
    )
    return (
        sets.selectExpr(
            *passthrough_cols,
            "array_append(transform(items, item -> xxhash64(item)), 0L) AS hashes",
        )
        .selectExpr(
            "*",
            f"explode(array_distinct(transform({match_sizes_sql}, n -> {hash_class_count_sql('n')}))) AS classes",
        )
        .selectExpr(
            "*",
            f"posexplode(slice(hashes, 1, size - {min_overlap_sql} + classes + 1)) AS (index, second)",
        )
        .selectExpr(
            *passthrough_cols,
            "classes",
            "index",
            "second",
            f"explode({first_hashes_sql}) AS first",
        )
        .filter("pmod(first, classes) = pmod(second, classes)")
        .selectExpr(
            *passthrough_cols,
            "classes",
            "xxhash64(classes, first, second) AS key",
            "least(size, classes + size - index) AS reach",
        )
    )


def similarity(overlap_sql: str) -> str:
    """Return SQL for the Jaccard similarity of a left and a right set, given their overlap."""
    return f"({overlap_sql}) / (left_size + right_size - ({overlap_sql}))"


def measure_pairs(
    pairs_df: DataFrame, left_sets_df: DataFrame, right_sets_df: DataFrame
) -> DataFrame:
    """Compute exact Jaccard ``similarity`` for each distinct ``left_id, right_id`` pair.

    Also returns the intersection size as ``shared`` and the union size as ``combined``.
    """
    pairs_df = pairs_df.select("left_id", "right_id").distinct()
    # Both ids can be skewed: a large cluster's representative, or a seed set with a frequent item, is in many pairs.
    for sets_df, side, salt_col in (
        (left_sets_df, "left", "right_id"),
        (right_sets_df, "right", "left_id"),
    ):
        items_df = prefix_columns(sets_df.select("id", "items"), side)
        pairs_df = skew_join(
            materialize_if_large(pairs_df), items_df, f"{side}_id", salt_by=[salt_col]
        )
    return (
        pairs_df.withColumn(
            "shared", F.expr("size(array_intersect(left_items, right_items))")
        )
        .selectExpr(
            "left_id",
            "right_id",
            "shared",
            "size(left_items) + size(right_items) - shared AS combined",
        )
        .withColumn("similarity", F.expr("shared / combined"))
    )
