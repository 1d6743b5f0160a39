"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen 2018).

Each set is represented by a MinHash signature. A bucket of sets picks ``1 / threshold`` of the hash functions on
average and, for each one, splits into child buckets by MinHash value. Two sets at the threshold therefore share one
child bucket in expectation at every depth, while less similar sets separate quickly.

Most sets are in singleton buckets after six splits. A bucket that is still large, but whose mean similarity is well
below the threshold, is split further with no depth limit. These deep splits compute new MinHashes from the full sets
for each bucket and use a slightly higher branching factor. The collision probability of a pair at the threshold then
converges to a positive limit, which determines the number of runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpot.functions.arrays import list_lengths, list_parent_indices
from stockpot.llm.words import hash_pairs, mix, slice_by_size
from stockpot.operators.components import label_local_components
from stockpot.operators.ordering import SEED, top_n_per_group
from stockpot.operators.partitioning import salted_join, repartition_if_small
from stockpot.storage import materialize, materialize_with_metric

NUM_SAMPLES = 128

# Number of splits between bucket size counts: for each initial level, which uses the signatures, and for deeper levels.
_SAMPLED_SPLITS, _DEEP_SPLITS = (2, 4), 6
# Bucket copies made when deep splitting starts, and the expected number of children shared by a pair at the threshold.
_DEEP_COPIES, _DEEP_GROWTH = 4, 1.08
# A large bucket is "loose" if the mean similarity of a random sample of members is below this fraction of the threshold.
_LOOSE_SHARE, _PROBED_MEMBERS = 0.75, 16
_PATHS_PER_ROW, _HASHES_AT_ONCE = 2**12, 2**21
_MEMBERS_SCHEMA = "path bigint, id bigint"


def _serialize_matrix(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _deserialize_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_numpy(zero_copy_only=False)), dtype).reshape(
        -1, NUM_SAMPLES
    )


def _compute_minhashes(
    tokens: pa.Array, set_indices: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Compute one MinHash per seed over the tokens of the corresponding set. ``set_indices`` must be sorted ascending."""
    multipliers = mix(seeds).astype(np.uint32) | 1
    minhashes = np.empty(len(seeds), np.uint32)
    for set_tokens, (first, end) in zip(
        tokens, pairwise(np.searchsorted(set_indices, np.arange(len(tokens) + 1)))
    ):
        tokens_u32, chunk_size = np.asarray(set_tokens.values).astype(
            np.uint32
        ), 1 + _HASHES_AT_ONCE // len(set_tokens)
        for chunk in (
            slice(start, min(start + chunk_size, end))
            for start in range(first, end, chunk_size)
        ):
            minhashes[chunk] = np.multiply.outer(multipliers[chunk], tokens_u32).min(
                axis=1
            )
    return minhashes


def _estimate_mean_similarity(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each ``path``, compute the mean fraction of matching positions over all pairs of its ``sketches``."""

    def compute_mean_similarity(sketches: np.ndarray) -> float:
        return ((sketches[:, None] == sketches).mean() * len(sketches) - 1) / (
            len(sketches) - 1
        )

    for batch in batches:
        similarities = [
            compute_mean_similarity(_deserialize_matrix(sketches.values, np.uint8))
            for sketches in batch["sketches"]
        ]
        yield pa.record_batch({"path": batch["path"], "agreement": similarities})


def _group_paths_by_set(members_df: DataFrame) -> DataFrame:
    """Collect the ``paths`` for each ``id``, splitting long lists across multiple rows."""
    chunk_index = (
        F.row_number().over(Window.partitionBy("id").orderBy("path")) / _PATHS_PER_ROW
    ).cast("int")
    return (
        members_df.withColumn("row", chunk_index)
        .groupBy("id", "row")
        .agg(F.collect_list("path").alias("paths"))
    )


@dataclass(frozen=True)
class ChosenPathSearch:
    """Candidate search that finds a pair of sets with similarity ``threshold`` with probability at least ``recall``.

    Recall is higher for more similar pairs. Buckets of up to ``bucket_size`` sets are searched by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_size: int = 32
    seed: int = SEED

    def __post_init__(self):
        if not (
            0.2 <= self.threshold <= 1
            and 0 < self.recall <= 1 - 1e-9
            and self.bucket_size >= 2
        ):
            raise ValueError(
                "It takes a threshold from 0.2 to 1, a recall between 0 and 1, and buckets of two or more"
            )

    def _branch_chances(self, growth: float = 1) -> np.ndarray:
        return np.minimum(
            1, growth / self.threshold - np.arange(math.ceil(growth / self.threshold))
        )

    def _deep_survival(self) -> float:
        """Return the probability that a pair at the threshold still shares a bucket after any number of deep splits."""
        previous_prob, survival_prob = 2.0, 1.0
        while previous_prob - survival_prob > 1e-9:
            previous_prob = survival_prob
            survival_prob = 1 - np.prod(
                1 - self._branch_chances(_DEEP_GROWTH) * self.threshold * survival_prob
            )
        return 1 - (1 - survival_prob) ** _DEEP_COPIES

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching MinHashes for a pair at the threshold."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_SAMPLES, k) * p_match**k * p_mismatch ** (NUM_SAMPLES - k)
                for k in range(NUM_SAMPLES + 1)
            ],
            float,
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHashes for an exact comparison. Uses a tenth of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 10
            )
        )

    @property
    def runs(self) -> int:
        """Number of repetitions needed to reach the target recall, even for a pair that is split indefinitely."""
        match_counts = np.arange(NUM_SAMPLES + 1)
        survival_probs = self._deep_survival()
        for _ in range(sum(_SAMPLED_SPLITS)):
            survival_probs = 1 - np.prod(
                1
                - np.outer(
                    self._branch_chances(), match_counts / NUM_SAMPLES * survival_probs
                ),
                axis=0,
            )
        miss_probs = np.where(
            match_counts < self.least_agreement, 1, 1 - survival_probs
        )
        match_pmf = self._agreement_chances()
        return next(
            num_runs
            for num_runs in count(1)
            if match_pmf @ miss_probs**num_runs <= 1 - self.recall
        )

    def sample(self, tokens: np.ndarray, set_sizes: np.ndarray) -> dict:
        """Compute the MinHash signature (``samples``) and 8-bit MinHash ``sketch`` of non-empty sets of hashed tokens."""
        multipliers = (
            mix(np.arange(NUM_SAMPLES, dtype=np.uint64) + self._roots()[0]).astype(
                np.uint32
            )
            | 1
        )
        tokens_u32 = tokens.astype(np.uint32)
        set_offsets = np.cumsum(set_sizes) - set_sizes
        signatures = np.column_stack(
            [
                np.minimum.reduceat(tokens_u32 * multiplier, set_offsets)
                for multiplier in multipliers
            ]
        )
        return {
            "samples": _serialize_matrix(signatures),
            "sketch": _serialize_matrix(signatures.astype(np.uint8)),
        }

    def _roots(self) -> np.ndarray:
        return hash_pairs(
            mix(np.full(self.runs, self.seed).astype(np.uint64)), np.arange(self.runs)
        )

    def _descend(self, batch: pa.RecordBatch, level: int) -> pa.RecordBatch:
        """Map each set from its current buckets (``paths``) to their descendants on the next level."""
        is_deep = level >= len(_SAMPLED_SPLITS)
        paths = np.asarray(batch["paths"].flatten()).view(np.uint64)
        set_indices = list_parent_indices(list_lengths(batch["paths"]))
        if level == len(_SAMPLED_SPLITS):
            paths = hash_pairs(paths[:, None], np.arange(_DEEP_COPIES)).ravel()
            set_indices = set_indices.repeat(_DEEP_COPIES)
        branch_probs = self._branch_chances(_DEEP_GROWTH if is_deep else 1)
        signatures = (
            None if is_deep else _deserialize_matrix(batch["samples"], np.uint32)
        )
        for _ in range(_DEEP_SPLITS if is_deep else _SAMPLED_SPLITS[level]):
            seeds = hash_pairs(paths[:, None], np.arange(len(branch_probs)))
            parent, branch = np.nonzero((seeds >> 32) < branch_probs * 2**32)
            seeds = seeds[parent, branch]
            set_indices = set_indices[parent]
            minhashes = (
                _compute_minhashes(batch["tokens"], set_indices, seeds)
                if is_deep
                else signatures[set_indices, seeds % NUM_SAMPLES]
            )
            paths = hash_pairs(seeds, minhashes)
        return pa.record_batch(
            {"path": paths.view(np.int64), "id": batch["id"].take(set_indices)}
        )

    def _split(
        self, level: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                self._descend(batch[chunk], level)
                for chunk in slice_by_size(list_lengths(batch["paths"]), 2**15)
            )

    def _next_level(self, active_df: DataFrame, level: int) -> tuple[DataFrame, bool]:
        """Return the members of the next level's non-singleton buckets, with bucket ``size``, and whether any is large."""
        members_df = materialize(
            active_df.mapInArrow(partial(self._split, level), _MEMBERS_SCHEMA)
        )
        sizes_df = (
            members_df.groupBy("path")
            .agg(F.count("*").alias("size"), F.min("id").alias("cell"))
            .filter("size > 1")
        )
        members_df, max_size = materialize_with_metric(
            salted_join(members_df, sizes_df, "path", salt_by=["id"]), F.max("size")
        )
        return members_df, (max_size or 0) > self.bucket_size

    def _mark_loose(
        self, large_df: DataFrame, sets_df: DataFrame
    ) -> tuple[DataFrame, int]:
        """Flag members of large, low-similarity buckets as ``loose``. Also return the number of flagged rows."""
        sample_hash = F.xxhash64("path", "id")
        prefiltered_df = large_df.filter(
            F.pmod(sample_hash, "size") < 4 * _PROBED_MEMBERS
        )
        sampled_df = top_n_per_group(
            prefiltered_df, ["path"], [sample_hash], _PROBED_MEMBERS
        ).join(sets_df.select("id", "sketch"), "id")
        sketches_df = sampled_df.groupBy("path").agg(
            F.collect_list("sketch").alias("sketches")
        )
        similarity_df = materialize(
            sketches_df.mapInArrow(
                _estimate_mean_similarity, "path bigint, agreement double"
            )
        )
        is_loose = (F.col("agreement") < _LOOSE_SHARE * self.threshold).alias("loose")
        flagged_df = salted_join(
            large_df, similarity_df, "path", salt_by=["id"]
        ).select("path", "id", "cell", is_loose)
        return materialize_with_metric(flagged_df, F.count_if("loose"))

    def _compare_sketches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare all sketch pairs in each small bucket and yield the connected components of the candidate pairs."""
        min_matches = self.least_agreement
        for batch in batches:
            members = batch["members"].flatten()
            bucket_indices = list_parent_indices(list_lengths(batch["members"]))
            sketches = _deserialize_matrix(members.field("sketch"), np.uint8)
            pairs = []
            for offset in range(1, self.bucket_size):
                left = np.flatnonzero(
                    bucket_indices[:-offset] == bucket_indices[offset:]
                )
                left = left[
                    np.count_nonzero(sketches[left] == sketches[left + offset], axis=1)
                    >= min_matches
                ]
                pairs.append(np.column_stack([left, left + offset]))
            pairs = np.concatenate(pairs)
            ids = np.asarray(members.field("id"))
            matched_indices = np.unique(pairs)
            yield pa.record_batch(
                {
                    "cell": ids[
                        label_local_components(pairs, len(ids))[matched_indices]
                    ],
                    "id": ids[matched_indices],
                }
            )

    def _brute_force(self, buckets_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Search small buckets exhaustively. Different runs often produce identical buckets, so deduplicate them first."""
        deduped_df = (
            buckets_df.groupBy("path")
            .agg(F.expr("sort_array(collect_set(id)) AS ids"))
            .groupBy("ids")
            .min("path")
        )
        members_df = (
            deduped_df.toDF("ids", "path")
            .selectExpr("path", "explode(ids) AS id")
            .join(sets_df, "id")
        )
        grouped_df = members_df.groupBy("path").agg(
            F.expr("sort_array(collect_list(struct(id, sketch))) AS members")
        )
        return grouped_df.mapInArrow(self._compare_sketches, "cell bigint, id bigint")

    def cells(
        self, sets_df: DataFrame, with_tokens: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return overlapping candidate groups as (``cell``, ``id``) rows, without enumerating their similar pairs.

        ``sets_df`` has an ``id`` and the columns from :meth:`sample`. ``with_tokens`` adds the full set's ``tokens`` to
        the IDs that need deep splitting. Each cell is labeled with its smallest ID. A large bucket that is not loose is
        a dense cluster of similar sets. Splitting would only replicate it, so it is emitted as a single cell.
        """
        source_df = sets_df.select("id", "samples")
        small_dfs = []
        dense_dfs = []
        active_df = source_df.withColumn("paths", F.lit(self._roots().view(np.int64)))
        for level in count():
            members_df, needs_split = self._next_level(active_df, level)
            small_dfs.append(members_df.filter(f"size <= {self.bucket_size}"))
            large_df = members_df.filter(f"size > {self.bucket_size}")
            if needs_split and level + 1 >= len(_SAMPLED_SPLITS):
                flagged_df, needs_split = self._mark_loose(large_df, sets_df)
                dense_dfs.append(flagged_df.filter("NOT loose").select("cell", "id"))
                large_df = flagged_df.filter("loose")
            if not needs_split:
                break
            if level + 1 == len(_SAMPLED_SPLITS):
                source_df = materialize(with_tokens(large_df.select("id").distinct()))
            active_df = repartition_if_small(
                source_df.join(_group_paths_by_set(large_df), "id"), "id"
            )
        candidates_df = self._brute_force(reduce(DataFrame.union, small_dfs), sets_df)
        return materialize(reduce(DataFrame.union, dense_dfs, candidates_df).distinct())
