"""Nearest-neighbour self-join over a corpus of sets, without shuffling the candidate pairs.

The number of pairs that share a join key grows faster than the corpus. Each set is therefore sent, with its items, to
the partition (cell) of each of its anchors. Each task builds the keys for one cell, scores the candidate pairs and
returns only the top matches per query. Hot keys that would overload a cell fall back to the joins in
:func:`stockpot.operators.neighbours.search_by_index`. Both paths consider the same pairs, so the result does not
depend on which path handles a key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.arrays import (
    concatenated_ranges,
    list_lengths,
    list_parent_indices,
)
from stockpot.operators.item_sets import (
    SKETCH_COLUMNS,
    build_anchored_keys,
    ceil_fraction_sql,
    hash_class_count_sql,
    explode_anchors,
)
from stockpot.operators.neighbours import (
    SEEDS_PER_KEY,
    TopMatches,
    keep_top_matches,
    search_by_index,
)
from stockpot.operators.partitioning import choose_partition_count
from stockpot.storage import materialize_with_count, materialize_with_metric

# Target number of postings per cell. A posting is one (set, join key) entry.
POSTINGS_PER_CELL = 250_000
# An anchor is hot (``busy``) if it would fill two cells, or if its postings average more than this many join partners.
MAX_PARTNERS = 1024

# Sets of this size or larger have too many anchors to replicate their items to each one.
_LARGE_SET_SIZE = 128
_IS_LARGE_KEY = f"classes >= {hash_class_count_sql(str(_LARGE_SET_SIZE))}"
_ROLE_COLUMNS = ("is_query", "is_candidate")
_SAMPLE_INTERVAL = 16
_MAX_ITEMS_PER_BATCH = 2**20


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


class _PostingCell(TopMatches):
    """In-memory index of one task's postings that tracks the top matches among their sets."""

    def __init__(
        self, postings: pa.Table, sets: pa.Table, count: int, min_similarity: float
    ):
        ids, first_indices = np.unique(sets["id"], return_index=True)
        super().__init__(ids, count)
        sets = sets.take(first_indices)
        self.floor = min_similarity
        self.sizes = list_lengths(sets["members"])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.title_keys = np.asarray(sets["title_key"])
        self.sketch = [
            np.asarray(sets[col_name]).view(np.uint64) for col_name in SKETCH_COLUMNS
        ]
        self.codes = np.asarray(
            pc.list_flatten(sets["members"])
            .combine_chunks()
            .dictionary_encode()
            .indices
        )
        self.held = np.sort(list_parent_indices(self.sizes) << 32 | self.codes)

        self.owners = np.searchsorted(ids, postings["id"])
        self.keys = np.unique(postings["key"], return_inverse=True)[1]
        self.reaches = np.asarray(postings["reach"])
        self.asking, self.offered = (
            np.flatnonzero(np.asarray(sets[role])[self.owners])
            for role in _ROLE_COLUMNS
        )

    def search(self) -> None:
        """Score each key's seed candidates, then any remaining ones that could beat a query's current cutoff."""
        sizes = self.sizes[self.owners]
        keys = self.keys
        query_keys = self.keys[self.asking]
        sort_keys = [
            values[self.offered]
            for values in (self.owners, sizes, sizes - self.reaches, keys)
        ]
        candidates = self.offered[np.lexsort(sort_keys)]
        is_seed = _rank_within_groups(keys[candidates]) < SEEDS_PER_KEY
        seeds = candidates[is_seed]
        remaining = candidates[~is_seed]
        for left, right in self._meetings(
            seeds, *np.searchsorted(keys[seeds], [query_keys, query_keys + 1])
        ):
            self._consider(left, right, sizes[left], self.floor / 2)

        packed_key_sizes = keys << 32 | sizes
        remaining = remaining[np.argsort(packed_key_sizes[remaining], kind="stable")]
        cutoffs = np.maximum(self.floor, self.scores[self.owners[self.asking], -1])
        max_sizes = (
            (self.reaches[self.asking] * (1 + 1 / cutoffs) - sizes[self.asking] + 1e-6)
            .clip(0)
            .astype(np.int64)
        )
        bounds = np.searchsorted(
            packed_key_sizes[remaining],
            [query_keys << 32, (query_keys << 32) + max_sizes + 1],
        )
        for left, right in self._meetings(remaining, *bounds):
            self._consider(
                left,
                right,
                np.minimum(self.reaches[left], self.reaches[right]),
                self.floor,
            )

    def _meetings(
        self, candidates: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> Iterator[tuple]:
        """Pair each query posting with its slice of ``candidates``, yielding the pairs in bounded batches."""
        counts = stops - starts
        batch_ids = (
            np.cumsum(counts * self.sizes[self.owners[self.asking]])
            // _MAX_ITEMS_PER_BATCH
        )
        for batch in np.split(
            np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            yield self.asking[batch].repeat(counts[batch]), candidates[
                concatenated_ranges(starts[batch], counts[batch])
            ]

    def _consider(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_overlap: np.ndarray,
        min_similarity: float,
    ) -> None:
        """Score the pairs whose sketches and ``max_overlap`` allow ``min_similarity``, and update the top matches."""
        query, candidate = self.owners[left], self.owners[right]
        size_sum = self.sizes[query] + self.sizes[candidate]
        hamming_distance = sum(
            np.bitwise_count(word[query] ^ word[candidate]).astype(np.int16)
            for word in self.sketch
        )
        sketch_bound = np.minimum(
            np.minimum(self.sizes[query], self.sizes[candidate]),
            (size_sum - hamming_distance) // 2,
        )
        overlap_bound = np.minimum(sketch_bound, max_overlap)
        eligible = np.flatnonzero(
            overlap_bound / (size_sum - overlap_bound) >= min_similarity
        )
        query, candidate, size_sum, sketch_bound = (
            values[eligible] for values in (query, candidate, size_sum, sketch_bound)
        )
        eligible = self._beats(
            query, candidate, sketch_bound / (size_sum - sketch_bound)
        )
        eligible &= self.title_keys[query] != self.title_keys[candidate]
        query, candidate = np.divmod(
            np.unique(query[eligible] << 32 | candidate[eligible]), 2**32
        )

        pair_indices = list_parent_indices(self.sizes[query])
        lookup_keys = (
            candidate[pair_indices] << 32
            | self.codes[concatenated_ranges(self.starts[query], self.sizes[query])]
        )
        is_shared = (
            self.held.take(np.searchsorted(self.held, lookup_keys), mode="clip")
            == lookup_keys
        )
        overlap = np.bincount(pair_indices[is_shared], minlength=len(query))
        scores = overlap / (self.sizes[query] + self.sizes[candidate] - overlap)
        is_duplicate = (
            (self.matches[query] == self.ids[candidate, None])
            & (self.scores[query] > 0)
        ).any(axis=1)
        is_new_match = self._beats(query, candidate, scores) & ~is_duplicate
        self.merge(
            query[is_new_match], self.ids[candidate[is_new_match]], scores[is_new_match]
        )

    def _beats(
        self, query: np.ndarray, candidate: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        cutoffs = self.scores[query, -1]
        return (scores > cutoffs) | (
            (scores == cutoffs) & (self.ids[candidate] < self.matches[query, -1])
        )


def _search_cells(
    anchored_df: DataFrame, num_partitions: int, count: int, min_similarity: Fraction
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings, sets = [], []
        for batch in batches:
            # Copy the data so the input batch, which repeats the full set for every posting, can be freed.
            postings.append(
                batch.select(["id", "key", "reach"]).take(np.arange(batch.num_rows))
            )
            sets.append(batch.take(np.unique(batch["id"], return_index=True)[1]))
        if postings:
            cell = _PostingCell(
                pa.Table.from_batches(postings),
                pa.Table.from_batches(sets),
                count,
                float(min_similarity),
            )
            cell.search()
            yield cell.pairs()

    partitioned_df = anchored_df.repartition(num_partitions, "anchor").withColumn(
        "members", F.col("items")
    )
    postings_df = (
        build_anchored_keys(partitioned_df, min_similarity)
        .filter(f"NOT {_IS_LARGE_KEY}")
        .drop("anchor", "classes", "size")
    )
    return postings_df.mapInArrow(
        search_partition, "left_id bigint, right_id bigint, similarity double"
    )


def _estimate_anchor_loads(
    sets_df: DataFrame, min_similarity: Fraction
) -> tuple[DataFrame, int]:
    """Return the hot (``busy``) anchors and the total posting count, both estimated from a sample of the sets."""
    sample_df = sets_df.filter(f"pmod(xxhash64(id), {_SAMPLE_INTERVAL}) = 0")
    key_counts_df = (
        build_anchored_keys(explode_anchors(sample_df, min_similarity), min_similarity)
        .groupBy("anchor", "key")
        .count()
    )
    loads_df = key_counts_df.groupBy("anchor").agg(
        F.expr(f"{_SAMPLE_INTERVAL} * sum(count) AS postings"),
        F.expr(
            f"{_SAMPLE_INTERVAL} * sum(count * (count - 1D)) / sum(count) AS partners"
        ),
    )
    loads_df, total_postings = materialize_with_metric(loads_df, F.sum("postings"))
    hot_anchors_df = loads_df.filter(
        f"postings > {2 * POSTINGS_PER_CELL} OR partners > {MAX_PARTNERS}"
    )
    return hot_anchors_df.selectExpr("anchor", "true AS busy"), total_postings or 0


def search_by_self_join(
    sets_df: DataFrame, count: int, min_similarity: Fraction
) -> DataFrame:
    """Return each query's top matches, equivalent to ``search_by_index`` with the pair keys for ``min_similarity``.

    ``sets_df`` must be a materialized result of ``sort_items_by_frequency`` with one row per ``id`` and the flags
    ``is_query`` and ``is_candidate``.
    """
    hot_anchors_df, total_postings = _estimate_anchor_loads(sets_df, min_similarity)

    def flag_hot_anchors(df: DataFrame) -> DataFrame:
        # Anchors are hash buckets, so the broadcast size is bounded.
        return explode_anchors(df, min_similarity).join(
            F.broadcast(hot_anchors_df), "anchor", "left"
        )

    def build_fallback_keys(df: DataFrame) -> DataFrame:
        return (
            build_anchored_keys(flag_hot_anchors(df), min_similarity)
            .filter(f"busy OR {_IS_LARGE_KEY}")
            .drop("anchor", "busy")
        )

    regular_df = (
        flag_hot_anchors(
            sets_df.filter(
                f"{ceil_fraction_sql(min_similarity, 'size')} < {_LARGE_SET_SIZE}"
            )
        )
        .filter("busy IS NULL")
        .drop("busy")
    )
    matches_df = _search_cells(
        regular_df,
        max(
            choose_partition_count(sets_df),
            math.ceil(total_postings / POSTINGS_PER_CELL),
        ),
        count,
        min_similarity,
    )
    fallback_df = (
        flag_hot_anchors(sets_df)
        .filter(f"busy OR size >= {_LARGE_SET_SIZE}")
        .select(sets_df.columns)
        .distinct()
    )
    fallback_df, fallback_count = materialize_with_count(fallback_df)
    if fallback_count:
        queries_df, corpus_df = (
            fallback_df.filter(role).drop(*_ROLE_COLUMNS) for role in _ROLE_COLUMNS
        )
        matches_df = matches_df.unionByName(
            search_by_index(
                queries_df, corpus_df, build_fallback_keys, count, float(min_similarity)
            ).drop("place")
        )
    return keep_top_matches(matches_df.repartition("left_id").distinct(), count)
