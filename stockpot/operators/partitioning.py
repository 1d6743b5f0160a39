"""Partitioning and join helpers that balance work across tasks regardless of input size and skew."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockpot.storage import materialize

SMALL_INPUT_SETTING = "spark.stockpot.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 64 * 2**20

# Hot key detection samples about this many bytes, but never less than 0.1% of the input.
_SAMPLE_BYTES = 2**28
_MIN_SAMPLE_FRACTION = 0.001
_MAX_HOT_KEYS = 1000
_SALT_BUCKETS_PER_TASK = 4
# In a small table, a key with fewer rows than this is not worth salting, regardless of its relative frequency.
_MIN_HOT_ROWS = 256


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Estimate the total size of the sources in the logical plan of ``df``. Return None if it is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return total_bytes if total_bytes < sys.maxsize else None


def is_small_input(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` would fit in a single task. An unknown size is treated as large."""
    input_bytes = estimate_input_bytes(df)
    threshold = int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES))
    )
    return input_bytes is not None and input_bytes < threshold


def choose_partition_count(df: DataFrame) -> int:
    """Return a partition count for ``df``: one per core for small inputs, otherwise the shuffle partition count."""
    spark = df.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if is_small_input(df)
        else get_shuffle_partitions(spark)
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before work that is compute-intensive relative to the data size."""
    # Rehashing the keys prevents Spark from reusing an earlier shuffle on them, which it may have coalesced.
    return df.repartition(choose_partition_count(df), F.xxhash64(*keys))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Apply :func:`repartition_for_compute` to small inputs only. Large ones have enough splits and are not shuffled."""
    return repartition_for_compute(df, *keys) if is_small_input(df) else df


def _find_hot_keys(sample: DataFrame, key_hash: str, min_rows: float) -> dict[int, int]:
    """Map the hash of each key that would take up a large fraction of a task to its number of salt buckets."""
    observation = Observation()
    top_keys = (
        sample.selectExpr(f"{key_hash} AS key")
        .groupBy("key")
        .count()
        .observe(observation, F.sum("count").alias("rows"))
        .filter(F.col("count") > max(3, min_rows))
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(sample.sparkSession)
    rows_per_bucket = observation.get["rows"] / total_buckets if top_keys else 0
    return {
        key: math.ceil(_SALT_BUCKETS_PER_TASK * count / rows_per_bucket)
        for key, count in top_keys
        if count > rows_per_bucket
    }


def estimate_salt_buckets(
    df: DataFrame, *keys: str, derive: Callable[[DataFrame], DataFrame] | None = None
) -> Column | None:
    """Return a column with each key's salt bucket count, estimated from a sample of ``df``, or None if no key is hot.

    At most 1,000 keys get more than one bucket, each in proportion to its row count. If the keyed rows come from an
    expensive transformation, pass it as ``derive`` so that it is applied only to a small sample of its input.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_bytes = _SAMPLE_BYTES // (8 if derive else 1)
    fraction = max(
        _MIN_SAMPLE_FRACTION,
        sample_bytes / max(sample_bytes, estimate_input_bytes(df) or 0),
    )
    sample = (
        derive(df.sample(fraction, seed=0))
        if derive
        else df.select(*keys).sample(fraction, seed=0)
    )
    hot_keys = _find_hot_keys(
        sample, key_hash, _MIN_HOT_ROWS * fraction if is_small_input(df) else 0
    )
    if not hot_keys:
        return None
    hashes = ", ".join(f"{key}L" for key in hot_keys)
    bucket_counts = ", ".join(map(str, hot_keys.values()))
    return F.expr(
        f"if({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({bucket_counts}))[{key_hash}], 1)"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``left`` to mitigate skew.

    The salt is a hash of the ``salt_by`` columns, so it is deterministic across task retries. Matching rows in ``right``
    are replicated to every salt bucket. ``left`` is read twice, so it should be cheap to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    salt_buckets = estimate_salt_buckets(left, *keys)
    if salt_buckets is None:
        return left.join(right, keys, how)
    salted_left = left.withColumn("_salt", F.pmod(F.hash(*salt_by), salt_buckets))
    replicated_right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Like :func:`salted_join`, but skip hot key detection when ``left`` would fit in a single task."""
    if is_small_input(left):
        return left.join(right, [on] if isinstance(on, str) else list(on), how)
    return salted_join(left, right, on, how, salt_by=salt_by)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its input is large, to avoid recomputing it when :func:`skew_join` reads it twice."""
    return df if is_small_input(df) else materialize(df)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns while preventing predicate pushdown.

    A regular filter is pushed below the projections it depends on, which re-evaluates them for each reference.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
