"""A merge-on-read Parquet table that supports upserts from micro-batches."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.operators.partitioning import get_shuffle_partitions
from stockpot.storage import Store, list_names, session_settings

COMPACTION_INTERVAL = 50

# New tables bucket rows with Spark's shuffle partitioning hash. Tables created with the legacy hash keep using it.
_SHUFFLE_HASH = "hash"
_UNRECORDED_HASH = "xxhash64"
# Lets a write task skip sorting its rows by bucket unless it encounters a second bucket.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def _gathered(rows: DataFrame, count: int) -> DataFrame:
    """Repartition by ``bucket``. Otherwise every task would write a file to every bucket."""
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return rows.hint("rebalance", "bucket")
    # Stateful streaming queries run without adaptive query execution, so Spark would ignore the rebalance hint.
    return rows.repartitionById(count, F.col("bucket").cast("int"))


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: the bucket count, the SQL hash function, and the bucket and directory of each active part."""

    count: int
    hashed_by: str
    parts: list[tuple[int, str]]

    def follows_shuffles(self, spark: SparkSession) -> bool:
        """Return whether shuffling by the bucket key produces partitions that match the buckets."""
        return self.hashed_by == _SHUFFLE_HASH and self.count == int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )


@dataclass(frozen=True)
class UpsertTable:
    """A bucketed table where writes append changes and reads return the row with the highest ``version`` per key.

    Rows are bucketed by a hash of ``bucket_key``, which defaults to the full key. The bucket count is the number of
    shuffle partitions at table creation. A micro-batch writes only to the affected buckets, and compacts those that
    have reached ``compact_every`` parts. It then commits by saving the manifest of active parts. Replaying a
    micro-batch after a restart only adds rows that are deduplicated on read.

    Set ``aggregated`` if every upsert comes directly from an aggregation by the table's key. Such rows are already
    partitioned like the buckets and have unique keys, which avoids a shuffle on both write and read.
    """

    store: Store
    name: str
    key: Sequence[str]
    columns: str
    bucket_key: Sequence[str] | None = None
    compact_every: int = COMPACTION_INTERVAL
    aggregated: bool = False

    def _listing(self) -> _Manifest:
        if not self.store.latest(self.name):
            return _Manifest(
                get_shuffle_partitions(self.store.spark), _SHUFFLE_HASH, []
            )
        metadata = self.store.load_arrays(self.name)
        parts = list(zip(metadata["buckets"].tolist(), metadata["folders"].tolist()))
        return _Manifest(
            int(metadata["count"]),
            str(metadata.get("hashed_by", _UNRECORDED_HASH)),
            parts,
        )

    def _read(
        self, parts: list[tuple[int, str]], buckets: Collection[int]
    ) -> DataFrame:
        paths = [
            self.store.path(part_dir) for bucket, part_dir in parts if bucket in buckets
        ]
        reader = self.store.spark.read.schema(f"{self.columns}, version bigint")
        df = reader.parquet(*paths, recursiveFileLookup=True)
        return (
            df if paths else df.limit(0)
        )  # The optimizer does not infer that a scan of zero files is empty.

    def _write(
        self, rows: DataFrame, manifest: _Manifest, in_place: bool = False
    ) -> list[tuple[int, str]]:
        output_dir = f"{self.name}/parts/{uuid.uuid4().hex}"
        key_hash = F.call_function(manifest.hashed_by, *(self.bucket_key or self.key))
        bucketed_df = rows.withColumn("bucket", F.pmod(key_hash, manifest.count))
        partitioned_df = (
            bucketed_df if in_place else _gathered(bucketed_df, manifest.count)
        )
        with session_settings(rows.sparkSession, _CONCURRENT_WRITERS_CONF):
            partitioned_df.write.partitionBy("bucket").parquet(
                self.store.path(output_dir)
            )
        names = list_names(self.store.spark, self.store.path(output_dir))
        return [
            (int(name.removeprefix("bucket=")), f"{output_dir}/{name}")
            for name in names
            if name.startswith("bucket=")
        ]

    def changes(
        self, buckets: Collection[int] | None = None, as_of: _Manifest | None = None
    ) -> DataFrame:
        """Return all stored row versions, optionally restricted to the given buckets."""
        manifest = as_of or self._listing()
        return self._read(
            manifest.parts, range(manifest.count) if buckets is None else buckets
        )

    def newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the row with the highest ``version`` for each key in ``changes_df``."""
        value_columns = [name for name in changes_df.columns if name not in self.key]
        return changes_df.groupBy(*self.key).agg(
            *(F.max_by(name, "version").alias(name) for name in value_columns)
        )

    def read(self) -> DataFrame:
        """Return the current rows. In an ``aggregated`` table, buckets with a single part skip deduplication."""
        manifest = self._listing()
        part_counts = Counter(bucket for bucket, _ in manifest.parts)
        deduplicated_buckets = {
            bucket
            for bucket, count in part_counts.items()
            if self.aggregated and count == 1
        }
        merged_df = self.newest(
            self.changes(part_counts.keys() - deduplicated_buckets, manifest)
        )
        return merged_df.unionByName(self.changes(deduplicated_buckets, manifest)).drop(
            "version"
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> set[int]:
        """Upsert ``rows`` and return the affected buckets. ``version`` defaults to ``batch_id``, so later batches win."""
        if "version" not in rows.columns:
            rows = rows.withColumn("version", F.lit(batch_id).cast("bigint"))
        manifest = self._listing()
        new_parts = self._write(
            rows,
            manifest,
            in_place=self.aggregated and manifest.follows_shuffles(rows.sparkSession),
        )
        parts = manifest.parts + new_parts
        buckets = np.array([bucket for bucket, _ in parts], int)
        if buckets_to_compact := set(
            np.flatnonzero(np.bincount(buckets) >= self.compact_every).tolist()
        ):
            compacted_parts = self._write(
                self.newest(self._read(parts, buckets_to_compact)), manifest
            )
            parts = [
                part for part in parts if part[0] not in buckets_to_compact
            ] + compacted_parts
        active_parts = {
            "buckets": [bucket for bucket, _ in parts],
            "folders": [part_dir for _, part_dir in parts],
        }
        self.store.save_arrays(
            self.name,
            count=manifest.count,
            hashed_by=manifest.hashed_by,
            **active_parts,
        )
        return {bucket for bucket, _ in new_parts}
