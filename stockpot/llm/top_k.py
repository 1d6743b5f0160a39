"""Exact maximum inner product search using histogram-based top-k selection.

The full score matrix is never stored or shuffled. Each tile scores a bounded partition of queries (a lane) against a
bounded partition of candidates (a block) and emits one histogram per query. The merged histograms locate the bin of the
kth score, which each further pass subdivides until a bin holds a single value. After the first pass, a query is only
scored against the blocks that had a score in or above that bin.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpot.functions.arrays import list_lengths
from stockpot.operators.ordering import top_n_per_group
from stockpot.session import ship_package
from stockpot.storage import (
    Store,
    materialize,
    materialize_with_metric,
    temporary_tables,
)

BLOCK_VALUES = 2**20

_BIN_BITS = 11
_BINS = 2**_BIN_BITS
_MAX_SCORES_PER_BATCH = 2**20
# NumPy dtypes, fastest first, mapped to the magnitude below which integer addition is exact.
_EXACT_INTEGER_LIMITS = {np.float32: 2**24, np.float64: 2**53, np.int64: 2**62}


class _VectorTable(NamedTuple):
    """A materialized table of ``id`` and ``vector``, with its row count and maximum vector dimension and norm."""

    rows: DataFrame
    size: int
    width: int
    norm: float

    @classmethod
    def quantize(cls, df: DataFrame, scale: float) -> _VectorTable:
        valid = df.filter(
            "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
        )
        quantized = valid.selectExpr(
            "bigint(vec_id) AS id",
            f"transform(embedding, x -> floor(x * {scale}D)) AS vector",
        )
        norm = "sqrt(aggregate(vector, 0D, (squares, x) -> squares + double(x) * x))"
        stats_expr = F.expr(
            f"struct(count(*), greatest(1, max(size(vector))), greatest(0D, max({norm})))"
        )
        vectors, stats = materialize_with_metric(
            quantized.groupBy("id").agg(F.max("vector").alias("vector")), stats_expr
        )
        return cls(vectors, *stats)


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < list_lengths(vectors)[:, None]] = pc.list_flatten(vectors)
    return matrix


def _iter_score_offsets(
    queries: pa.Table, held: pa.Table, width: int, dtype: type
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their scores against the candidates in ``held``, as offsets from each query's ``low``.

    Self-matches get an offset of -1, which excludes them.
    """
    candidates = _to_padded_matrix(held["vector"], width, dtype)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(held), _BINS))
    for batch in (
        queries.slice(start, batch_size) for start in range(0, len(queries), batch_size)
    ):
        offsets = (
            _to_padded_matrix(batch["vector"], width, dtype) @ candidates.T
        ).astype(np.int64)
        offsets -= np.asarray(batch["low"])[:, None]
        offsets[np.equal.outer(batch["id"], held["id"])] = -1
        yield batch, offsets


def _compute_histograms(
    k: int, shift: int, queries: pa.Table, _held: pa.Table, heights: np.ndarray
) -> list:
    """Bin the score offsets in ``heights`` and return the ``id, block, low, count`` of each non-empty bin.

    Bins below the block's own kth score cannot affect the result and are dropped.
    """
    flat_bins = (
        (heights >> shift).clip(-1, _BINS)
        + np.arange(len(queries))[:, None] * (_BINS + 2)
        + 1
    )
    counts = np.bincount(
        flat_bins.ravel(), minlength=len(queries) * (_BINS + 2)
    ).reshape(len(queries), -1)[:, 1:]
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bins = np.nonzero((counts > 0) & (count_above < k))
    ids, blocks, lower_bounds = (
        np.asarray(queries[name])[query_idx] for name in ("id", "block", "low")
    )
    return [ids, blocks, lower_bounds + (bins << shift), counts[query_idx, bins]]


def _select_block_top_k(
    k: int, queries: pa.Table, held: pa.Table, heights: np.ndarray
) -> list:
    """Return ``query_id, vec_id, score`` for all candidates above the kth score, plus the block's first k ties."""
    is_tie = heights == 0
    query_idx, candidate_idx = np.nonzero(
        (heights > 0) | (is_tie & (is_tie.cumsum(axis=1) <= k))
    )
    ids, thresholds = (np.asarray(queries[name])[query_idx] for name in ("id", "low"))
    return [
        ids,
        np.asarray(held["id"])[candidate_idx],
        thresholds + heights[query_idx, candidate_idx],
    ]


class _TileGrid:
    """Queries and candidates hash-partitioned by id into lanes and blocks, so duplicate vectors do not cause skew."""

    def __init__(
        self, queries: _VectorTable, candidates: _VectorTable, block_values: int
    ):
        self.width = max(queries.width, candidates.width)
        self.bound = math.ceil(queries.norm * candidates.norm * (1 + 1e-9)) + 1
        self.number_type = next(
            (
                dtype
                for dtype, limit in _EXACT_INTEGER_LIMITS.items()
                if self.bound < limit
            ),
            None,
        )
        if self.number_type is None:
            raise ValueError("The scores might not fit 64 bits; choose a smaller scale")
        num_lanes, min_blocks = (
            1 + table.size * self.width // block_values
            for table in (queries, candidates)
        )
        self.blocks = max(
            min_blocks,
            math.ceil(
                queries.rows.sparkSession.sparkContext.defaultParallelism / num_lanes
            ),
        )
        self.asked = queries.rows.selectExpr(
            "*", f"pmod(xxhash64(id), {num_lanes}) AS lane"
        )
        self.held = candidates.rows.selectExpr(
            "*",
            f"pmod(xxhash64(id), {self.blocks}) AS block",
            f"explode(sequence(0L, {num_lanes - 1})) AS lane",
        )

    def first_visits(self) -> DataFrame:
        """Pair every query with every ``block``, setting ``low`` to a lower bound on all scores."""
        block_expr = f"explode(sequence(0L, {self.blocks - 1})) AS block"
        return self.asked.selectExpr("*", block_expr, f"{-self.bound}L AS low")

    def score(
        self, query_blocks: DataFrame, reducer: Callable[..., list], *columns: str
    ) -> DataFrame:
        """Score each query against its assigned blocks and return the integer ``columns`` produced by ``reducer``."""
        width = self.width
        dtype = self.number_type
        schema = pa.schema(dict.fromkeys(columns, pa.int64()))

        def score_tile(queries: pa.Table, held: pa.Table) -> pa.Table:
            held = held.sort_by("id")
            results = (
                reducer(batch, held, offsets)
                for batch, offsets in _iter_score_offsets(queries, held, width, dtype)
            )
            return pa.Table.from_batches(
                [pa.record_batch(arrays, schema) for arrays in results], schema
            )

        tiles = query_blocks.groupBy("lane", "block").cogroup(
            self.held.groupBy("lane", "block")
        )
        return tiles.applyInArrow(
            score_tile, ", ".join(f"{name} bigint" for name in columns)
        )


def _plan_next_pass(histograms: DataFrame, k: int) -> DataFrame:
    """For each query, return the lower bound ``low`` of its kth score's bin and the blocks scoring at or above it."""
    totals = histograms.groupBy("id", "low").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("id").orderBy(F.desc("low"))
    ) - F.col("count")
    kth_bins = (
        totals.withColumn("above", count_above)
        .filter(f"above < {k}")
        .groupBy("id")
        .agg(F.min("low").alias("low"))
    )
    block_maxima = histograms.groupBy("id", "block").agg(F.max("low").alias("highest"))
    return block_maxima.join(kth_bins, "id").filter("highest >= low").drop("highest")


def _select_top_k(grid: _TileGrid, k: int) -> DataFrame:
    query_blocks = grid.first_visits()
    shift = (2 * grid.bound).bit_length()
    while shift:
        shift = max(0, shift - _BIN_BITS)
        histograms = materialize(
            grid.score(
                query_blocks,
                partial(_compute_histograms, k, shift),
                "id",
                "block",
                "low",
                "count",
            )
        )
        query_blocks = grid.asked.join(_plan_next_pass(histograms, k), "id")
    block_top_k = grid.score(
        query_blocks, partial(_select_block_top_k, k), "query_id", "vec_id", "score"
    )
    ranked = top_n_per_group(block_top_k, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the ``k`` candidates with the highest inner product for each query, or all of them if there are fewer.

    Both inputs need ``vec_id`` and ``embedding`` columns and can be of any size. Components are quantized to
    ``floor(scale * value)``, so scores are exact and reproducible across machines. A query never matches its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``. Rows with a
    null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are zero-padded. Rows with
    the same id are deduplicated by keeping the lexicographically greatest vector. Other columns are ignored, and the
    result is empty if either input is. Raises ``ValueError`` instead of rounding if the scores could overflow.
    """
    if k < 1:
        raise ValueError("A search must ask for at least one result")
    ship_package(candidates.sparkSession)
    with temporary_tables(candidates.sparkSession):
        grid = _TileGrid(
            _VectorTable.quantize(queries, scale),
            _VectorTable.quantize(candidates, scale),
            block_values,
        )
        return Store(candidates.sparkSession).save("neighbours", _select_top_k(grid, k))
