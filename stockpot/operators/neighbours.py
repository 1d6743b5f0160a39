"""Exact top-k search by Jaccard similarity.

Both search strategies take queries and a corpus as rows of ``id, items, title_key``, exclude pairs with the same
``title_key``, and return rows of ``left_id`` (the query), ``right_id``, ``similarity`` and ``place`` (the rank).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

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
    OVERLAP_UPPER_BOUND_SQL,
    measure_pairs,
    prefix_columns,
    similarity,
)
from stockpot.operators.ordering import top_n_per_group
from stockpot.operators.partitioning import skew_join
from stockpot.storage import materialize, materialize_with_count

SEEDS_PER_KEY = 24
FIRST_WAVE_POSTINGS = 1_000_000

_WAVE_GROWTH_FACTOR = 32
_FREQUENT_ITEM_COUNT = 64
_ROWS_AT_ONCE, _MEETINGS_AT_ONCE = 2048, 300_000
_TITLES_DIFFER = "left_title_key IS DISTINCT FROM right_title_key"


def keep_top_matches(pairs: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` pairs per query, ordered by descending similarity and then ascending id."""
    scored = pairs.select("left_id", "right_id", "similarity")
    return top_n_per_group(
        scored, ["left_id"], [F.desc("similarity"), "right_id"], count
    )


def _build_frequent_item_masks(
    set_indices: np.ndarray, codes: np.ndarray, count: int
) -> np.ndarray:
    """Build one bitmask per item set, marking which of the most frequent items it contains."""
    masks = np.zeros(count, np.uint64)
    is_frequent = codes < _FREQUENT_ITEM_COUNT
    np.bitwise_or.at(
        masks, set_indices[is_frequent], 1 << codes[is_frequent].astype(np.uint64)
    )
    return masks


class TopMatches:
    """Running top-k matches per query, by descending score and then ascending id. A zero score marks an empty slot."""

    def __init__(self, ids: np.ndarray, count: int):
        self.ids = ids
        self.scores = np.zeros((len(ids), count))
        self.matches = np.zeros((len(ids), count), np.int64)

    def merge(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge new matches into the top k. ``query_idx`` holds the query index of each match."""
        updated_queries = np.unique(query_idx)
        count = self.scores.shape[1]
        query_idx = np.concatenate([query_idx, np.repeat(updated_queries, count)])
        ids = np.concatenate([ids, self.matches[updated_queries].ravel()])
        scores = np.concatenate([scores, self.scores[updated_queries].ravel()])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_queries)[:, None]
            + np.arange(count)
        ]
        self.matches[updated_queries], self.scores[updated_queries] = (
            ids[top_idx],
            scores[top_idx],
        )

    def pairs(self) -> pa.RecordBatch:
        """Return the matches as ``left_id, right_id, similarity``."""
        query_idx, rank = np.nonzero(self.scores)
        columns = [
            self.ids[query_idx],
            self.matches[query_idx, rank],
            self.scores[query_idx, rank],
        ]
        return pa.record_batch(columns, ["left_id", "right_id", "similarity"])


class _TopMatchScanner(TopMatches):
    """Tracks the top matches for a fixed set of queries over the corpus rows scanned by one task.

    Candidates come from an inverted index of query items. If a query needs an overlap of ``n`` to improve, the postings
    of its ``n - 1`` most frequent items are skipped, as those alone cannot be enough (MaxScore, Turtle and Flood 1995).
    """

    def __init__(self, queries: pa.Table, count: int, sample: pa.RecordBatch):
        super().__init__(np.asarray(queries["id"]), count)
        self.sizes = list_lengths(queries["items"])
        self.has_title = np.asarray(queries["title_key"].is_valid())
        self.title_keys = np.asarray(queries["title_key"].fill_null(0))
        query_items = pc.list_flatten(queries["items"]).combine_chunks()
        self.items = query_items.unique()
        frequencies = np.bincount(
            self._codes(sample["items"].flatten()), minlength=len(self.items) + 1
        )[:-1]
        self.items = self.items.take(np.argsort(-frequencies, kind="stable"))
        # One posting per (query, item), most frequent items first, with the item's rank within its query.
        codes = self._codes(query_items)
        order = np.argsort(codes, kind="stable")
        self.codes, self.askers, self.places = (
            codes[order],
            list_parent_indices(self.sizes)[order],
            np.empty_like(order),
        )
        self.places[np.argsort(self.askers, kind="stable")] = concatenated_ranges(
            0 * self.sizes, self.sizes
        )

    def _codes(self, items: pa.Array) -> np.ndarray:
        return np.asarray(pc.index_in(items, self.items).fill_null(len(self.items)))

    def consider(self, rows: pa.RecordBatch) -> int:
        """Process as many leading rows as fit the limit on index hits (at least one), and return how many."""
        sizes = list_lengths(rows["items"])
        codes = self._codes(rows["items"].flatten())
        threshold = self.scores[:, -1]
        threshold_id = self.matches[:, -1]
        min_overlap = np.ceil(
            np.maximum(
                threshold / (1 + threshold) * (self.sizes + sizes.min()),
                threshold * self.sizes,
            )
            - 1e-6
        )
        skipped = (self.codes < _FREQUENT_ITEM_COUNT) & (
            self.places < min_overlap[self.askers] - 1
        )
        posting_counts = np.bincount(
            self.codes[~skipped], minlength=len(self.items) + 1
        )
        parent_idx = list_parent_indices(sizes)
        cumulative_hits = np.cumsum(
            np.bincount(parent_idx, posting_counts[codes], len(sizes))
        )
        num_rows = max(1, int(np.searchsorted(cumulative_hits, _MEETINGS_AT_ONCE)))
        codes = codes[parent_idx < num_rows]
        parent_idx = parent_idx[parent_idx < num_rows]

        hit_queries = self.askers[~skipped][
            concatenated_ranges(
                (np.cumsum(posting_counts) - posting_counts)[codes],
                posting_counts[codes],
            )
        ]
        pair_keys, overlap = np.unique(
            hit_queries + np.repeat(parent_idx * len(self.ids), posting_counts[codes]),
            return_counts=True,
        )
        row_idx, query_idx = np.divmod(pair_keys, len(self.ids))
        skipped_masks = _build_frequent_item_masks(
            self.askers[skipped], self.codes[skipped], len(self.ids)
        )
        overlap += np.bitwise_count(
            _build_frequent_item_masks(parent_idx, codes, num_rows)[row_idx]
            & skipped_masks[query_idx]
        )
        row_idx, query_idx, overlap = (
            values[overlap >= min_overlap[query_idx]]
            for values in (row_idx, query_idx, overlap)
        )
        ids = np.asarray(rows["id"])[row_idx]
        scores = overlap / (sizes[row_idx] + self.sizes[query_idx] - overlap)
        qualifies = (scores > threshold[query_idx]) | (
            (scores == threshold[query_idx]) & (ids < threshold_id[query_idx])
        )
        qualifies &= ~(
            self.has_title[query_idx]
            & (self.title_keys[query_idx] == np.asarray(rows["title_key"])[row_idx])
        )
        self.merge(query_idx[qualifies], ids[qualifies], scores[qualifies])
        return num_rows


def search_by_scan(queries: pa.Table, corpus: DataFrame, count: int) -> DataFrame:
    """Broadcast a bounded table of queries and scan the corpus once. Only each task's top matches are shuffled."""
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(queries)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Start with small chunks so that the thresholds rise before many rows are scored.
        scanner, chunk_size = None, 8
        for batch in batches:
            scanner = scanner or _TopMatchScanner(broadcast_queries.value, count, batch)
            # Rows of similar size need a similar overlap, so sorting by size lets queries skip more of their items.
            batch = batch.take(np.argsort(list_lengths(batch["items"]), kind="stable"))
            while batch.num_rows:
                chunk_size = min(2 * chunk_size, _ROWS_AT_ONCE)
                batch = batch.slice(scanner.consider(batch.slice(0, chunk_size)))
        if scanner:
            yield scanner.pairs()

    rows = corpus.select("id", "items", "title_key").filter(F.lit(queries.num_rows > 0))
    return keep_top_matches(
        rows.mapInArrow(
            scan_partition, "left_id bigint, right_id bigint, similarity double"
        ),
        count,
    )


def _beats_threshold_sql(overlap_sql: str) -> str:
    upper_bound = similarity(overlap_sql)
    return f"{upper_bound} >= bar AND (bar_id IS NULL OR right_id < bar_id OR {upper_bound} > bar)"


def _join_postings(probes: DataFrame, postings: DataFrame) -> DataFrame:
    # Spark estimates the size of exploded rows from their source table, so hint a sort-merge join to avoid a broadcast.
    return skew_join(probes, postings.hint("merge"), "key", salt_by=["left_id"])


def _find_candidate_pairs(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return pairs that could beat a query's threshold (``bar``). Whole posting groups are pruned before pairing."""
    group_keys = ["key", "right_size", "right_reach"]
    posting_groups = postings.groupBy(*group_keys).agg(
        F.min("right_id").alias("right_id"),
        F.expr(
            "if(min(right_title_key) = max(right_title_key), min(right_title_key), NULL) AS only_title_key"
        ),
    )
    candidate_groups = (
        _join_postings(probes, posting_groups)
        .filter(
            f"{_beats_threshold_sql('least(left_reach, right_reach)')} AND coalesce(only_title_key != left_title_key, true)"
        )
        .drop("right_id", "only_title_key")
    )
    max_overlap_sql = f"least(left_reach, right_reach, {OVERLAP_UPPER_BOUND_SQL})"
    pairs = skew_join(
        postings, candidate_groups.hint("merge"), group_keys, salt_by=["right_id"]
    )
    return pairs.filter(f"{_TITLES_DIFFER} AND {_beats_threshold_sql(max_overlap_sql)}")


def _split_into_waves(postings: DataFrame, posting_count: int) -> list[DataFrame]:
    """Split postings by id hash into waves of increasing size. Each wave's thresholds prune most of the next."""
    last_wave = math.ceil(
        math.log(max(1, posting_count / FIRST_WAVE_POSTINGS), _WAVE_GROWTH_FACTOR)
    )
    bucket = F.pmod(F.xxhash64("id"), _WAVE_GROWTH_FACTOR**last_wave)
    return [
        postings.filter(
            bucket.between(
                _WAVE_GROWTH_FACTOR**n // _WAVE_GROWTH_FACTOR,
                _WAVE_GROWTH_FACTOR**n - 1,
            )
        )
        for n in range(last_wave + 1)
    ]


def search_by_index(
    queries: DataFrame,
    corpus: DataFrame,
    build_postings: Callable[[DataFrame], DataFrame],
    count: int,
    min_similarity: float = 0.0,
) -> DataFrame:
    """Search for any number of queries using joins. Both inputs are materialized results of ``sort_items_by_frequency``.

    Each query is first scored against the seeds, the few most promising sets under each of its keys from
    ``build_postings``, to get an initial threshold. The remaining postings of hot keys are then joined in waves, keeping
    only pairs that could beat the rising threshold. Results are exact at or above ``min_similarity``; weaker matches
    are found only if they are among the seeds.
    """
    seeds = postings = build_postings(corpus)
    hot_keys, hot_key_count = materialize_with_count(
        postings.groupBy("key")
        .count()
        .filter(f"count > {SEEDS_PER_KEY}")
        .selectExpr("key", "true AS crowded")
    )
    if hot_key_count:
        flagged_postings = skew_join(postings, hot_keys, "key", "left", salt_by=["id"])
        hot_postings = materialize(flagged_postings.filter("crowded"))
        hot_seeds = top_n_per_group(
            hot_postings, ["key"], [F.expr("size - reach"), "size", "id"], SEEDS_PER_KEY
        )
        seeds = flagged_postings.filter("crowded IS NULL").unionByName(
            hot_seeds.drop("place")
        )

    seed_pairs = _join_postings(
        prefix_columns(build_postings(queries), "left", "key"),
        prefix_columns(seeds, "right", "key"),
    ).filter(
        f"{_TITLES_DIFFER} AND {similarity(OVERLAP_UPPER_BOUND_SQL)} >= {min_similarity / 2}D"
    )
    top_matches = keep_top_matches(measure_pairs(seed_pairs, queries, corpus), count)
    if not hot_key_count:
        return top_matches

    remaining_postings, remaining_count = materialize_with_count(
        hot_postings.join(hot_seeds, ["key", "id"], "left_anti")
    )
    for wave in _split_into_waves(remaining_postings, remaining_count):
        top_matches = materialize(top_matches)
        thresholds = top_matches.filter(
            f"place = {count} AND similarity >= {min_similarity}D"
        ).selectExpr("left_id AS id", "similarity AS bar", "right_id AS bar_id")
        probes = build_postings(
            queries.join(thresholds, "id", "left").fillna(min_similarity, ["bar"])
        ).join(hot_keys, "key", "left_semi")
        candidate_pairs = _find_candidate_pairs(
            prefix_columns(probes, "left", "key", "bar", "bar_id"),
            prefix_columns(wave, "right", "key"),
        )
        scored_pairs = measure_pairs(candidate_pairs, queries, corpus).unionByName(
            top_matches, allowMissingColumns=True
        )
        top_matches = keep_top_matches(
            scored_pairs.select("left_id", "right_id", "similarity").distinct(), count
        )
    return top_matches
