"""Deterministic, exact-size samples and splits that do not depend on input row order.

Proportions are passed as ``Fraction`` values so that sizes are computed without floating-point error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.operators.ordering import SEED, number_rows, random_key, shuffle_rows
from stockpot.operators.partitioning import skew_join

TRAIN, VALIDATION = "train", "val"


def assign_split_by_position(train_size: int, sample_size: int) -> Column:
    """Map ``pos`` to a split: training first, then validation, then null for rows outside the sample."""
    return F.expr(
        f"CASE WHEN pos < {train_size} THEN '{TRAIN}' WHEN pos < {sample_size} THEN '{VALIDATION}' END"
    )


def draw_sample(
    df: DataFrame, keys: Sequence[str], fraction: Fraction, seed: int = SEED
) -> DataFrame:
    """Add ``sample_size`` (rounded down) and a 1-based ``draw_no``, which is null for rows outside the sample."""
    shuffled_df, row_count = shuffle_rows(df, keys, "sample", seed)
    sample_size = math.floor(fraction * row_count)
    return shuffled_df.selectExpr(
        *df.columns,
        f"{sample_size}L AS sample_size",
        f"if(pos < {sample_size}, pos + 1, NULL) AS draw_no",
    )


def split_in_order(
    df: DataFrame, order_by: Sequence[str], train_fraction: Fraction
) -> DataFrame:
    """Add ``pos`` in the given sort order and a ``split`` that assigns the first rows to training."""
    numbered_df, row_count = number_rows(df, *order_by)
    return numbered_df.withColumn(
        "split",
        assign_split_by_position(math.floor(train_fraction * row_count), row_count),
    )


def split_at_random(
    df: DataFrame, keys: Sequence[str], train_fraction: Fraction, seed: int = SEED
) -> DataFrame:
    """Add a random ``pos`` and a ``split`` that assigns the first rows to training."""
    shuffled_df, row_count = shuffle_rows(df, keys, "split", seed)
    return shuffled_df.withColumn(
        "split",
        assign_split_by_position(math.floor(train_fraction * row_count), row_count),
    )


def validation_quotas(
    class_counts_df: DataFrame, label_col: str, val_fraction: Fraction
) -> tuple[DataFrame, int]:
    """Add ``val_quota`` from each class's ``count`` by the largest-remainder method, and return the number of classes.

    Single-row classes are excluded from the allocation. Ties between remainders go to the lower label.
    """
    # Safe to collect: n rows have at most sqrt(2n) distinct class sizes.
    histogram = (
        class_counts_df.filter("count > 1")
        .groupBy(F.col("count").alias("size"))
        .count()
        .collect()
    )
    eligible_count = max(1, sum(size * count for size, count in histogram))
    val_size = math.ceil(val_fraction * eligible_count) if histogram else 0
    unallocated_count = val_size - sum(
        val_size * size // eligible_count * count for size, count in histogram
    )
    numerator_sql = f"if(count > 1, {val_size}BD * count, 0)"
    ranked_df, class_count = number_rows(
        class_counts_df,
        F.expr(f"bigint({numerator_sql} % {eligible_count})").desc(),
        label_col,
    )
    quota = F.expr(
        f"{numerator_sql} div {eligible_count} + if(pos < {unallocated_count}, 1, 0)"
    )
    return ranked_df.withColumn("val_quota", quota).drop("pos"), class_count


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    val_fraction: Fraction,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` that holds out a fraction of each class for validation, and the class's ``val_quota``.

    Rows are numbered in one global sort by class and random key, so a large class is spread across many tasks.
    """
    numbered_df, _ = number_rows(
        df, label_col, random_key("stratify", *keys, seed=seed), *keys
    )
    class_counts_df = numbered_df.groupBy(label_col).agg(
        F.count("*").alias("count"), F.min("pos").alias("start")
    )
    quotas_df, _ = validation_quotas(class_counts_df, label_col, val_fraction)
    return skew_join(numbered_df, quotas_df, label_col, salt_by=keys).selectExpr(
        *df.columns,
        "val_quota",
        f"if(pos - start < val_quota, '{VALIDATION}', '{TRAIN}') AS split",
    )


def summarize_splits(quotas_df: DataFrame, batch_size: int) -> DataFrame:
    """Compute each split's ``examples``, ``classes`` and ``steps_per_epoch`` (at least 1) from the quotas alone."""
    return (
        quotas_df.selectExpr(
            f"stack(2, '{TRAIN}', count - val_quota, '{VALIDATION}', val_quota) AS (split, examples)"
        )
        .filter("examples > 0")
        .groupBy("split")
        .agg(F.sum("examples").alias("examples"), F.count("*").alias("classes"))
        .withColumn(
            "steps_per_epoch", F.expr(f"greatest(1, examples div {batch_size})")
        )
    )
