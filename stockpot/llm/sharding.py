"""Deterministic shuffling into shards balanced by row count, using only built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.llm.feistel import permute
from stockpot.operators.ordering import SEED, number_rows


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", seed: int = SEED
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both numbered consecutively from 0.

    Rows are numbered in ``key`` order, and a Feistel permutation maps each row number to a position. Positions are
    assigned to shards round-robin, so row counts differ by at most one and duplicate texts are distributed like any
    other rows. The result depends only on the rows and the seed. Rows with a null or duplicate key are ordered by a
    content hash and get distinct slots. Other columns pass through, so null, empty and very long texts need no special
    handling. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_df = df.drop("shard", "slot").select(
        F.col(key).alias("key"), F.struct("*").alias("row")
    )
    numbered_df, row_count = number_rows(
        keyed_df.withColumn("content", F.xxhash64(F.to_json("row"))), "key", "content"
    )
    return numbered_df.select(
        "row", permute(F.col("pos"), row_count, seed).alias("position")
    ).selectExpr(
        "row.*",
        f"int(position % {num_shards}) AS shard",
        f"position div {num_shards} AS slot",
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory partitioned by shard.

    Multiple tasks may write to the same shard. Reading its files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
