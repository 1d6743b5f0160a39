"""Number and rank rows without moving a whole table or group into a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpot.operators.partitioning import choose_partition_count
from stockpot.storage import materialize

SEED = 42


class NumberedRows(NamedTuple):
    """A DataFrame with a consecutive, zero-based ``pos`` column, and its row count."""

    rows: DataFrame
    total: int


def random_key(namespace: str, *keys: str | Column, seed: int = SEED) -> Column:
    """Return a deterministic, uniform 64-bit hash of the arguments. Different namespaces give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{namespace}"), *keys)


def pick(values: Sequence[int], index_col: str) -> Column:
    """Look up the element of ``values`` at the zero-based index in column ``index_col``."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col(index_col)]


def number_rows(df: DataFrame, *order_by: str | Column) -> NumberedRows:
    """Assign global row numbers in ``order_by`` order, which must have no ties.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the earlier partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = total - first_id
        total += row_count
    return NumberedRows(
        sorted_df.withColumn("pos", F.col("_id") + pick(offsets, "_range")).drop(
            "_range", "_id"
        ),
        total,
    )


def shuffle_rows(
    df: DataFrame, keys: Sequence[str], namespace: str, seed: int = SEED
) -> NumberedRows:
    """Number rows in a pseudorandom order determined only by their unique ``keys``, the namespace and the seed."""
    shuffled, total = reshuffle_rows(df, keys, namespace, 1, seed)
    return NumberedRows(shuffled.drop("epoch"), total)


def reshuffle_rows(
    df: DataFrame, keys: Sequence[str], namespace: str, epochs: int, seed: int = SEED
) -> NumberedRows:
    """Repeat rows for each ``epoch`` (starting at 1) and number each epoch in an independent pseudorandom order.

    The high bits of the random key split rows into evenly sized buckets, which are counted and then sorted in parallel.
    """
    bucket_bits = (4 * choose_partition_count(df)).bit_length()
    num_buckets = 2**bucket_bits
    bucketed = (
        df.withColumn("epoch", F.expr(f"explode(sequence(1, {epochs}))"))
        .withColumn("_draw", random_key(namespace, "epoch", *keys, seed=seed))
        .withColumn(
            "_bucket",
            F.expr(
                f"int(shiftright(_draw, {64 - bucket_bits})) + epoch * {num_buckets} - {num_buckets // 2}"
            ),
        )
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    bucket_starts = [
        0,
        *accumulate(
            bucket_sizes.get(bucket, 0) for bucket in range(epochs * num_buckets)
        ),
    ]
    total = bucket_starts[num_buckets]
    offsets = [
        start - total * (bucket // num_buckets)
        for bucket, start in enumerate(bucket_starts)
    ]
    pos_in_bucket = (
        F.row_number().over(Window.partitionBy("_bucket").orderBy("_draw", *keys)) - 1
    )
    return NumberedRows(
        bucketed.withColumn("pos", pick(offsets, "_bucket") + pos_in_bucket).drop(
            "_draw", "_bucket"
        ),
        total,
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based rank in ``place``.

    Spark also applies a small row-number limit before the shuffle, so even a very large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def top_n_rows(df: DataFrame, order_by: Sequence[str | Column], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, with their one-based rank in ``place``."""
    keyed = df.select(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    return (
        keyed.orderBy("order")
        .limit(n)
        .selectExpr("sort_array(collect_list(struct(order, row))).row AS rows")
        .selectExpr("posexplode(rows) AS (index, row)")
        .selectExpr("index + 1 AS place", "row.*")
    )
