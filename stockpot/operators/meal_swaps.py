"""Optimize meal plans with a greedy local search that swaps one meal at a time.

Each step applies the swap with the lowest score, breaking ties by first slot and then lowest recipe id. All plans
converge in a single pass. A small corpus is broadcast. A larger one is sorted into cells of similar amounts, and for
each swap a task reads only the cells that could contain the best recipe. Both strategies produce the same plans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpot.functions.arrays import to_matrix
from stockpot.functions.nutrition import (
    GOOD_SCORE_THRESHOLD,
    MACRO_WEIGHTS,
    score_deviations,
)
from stockpot.operators.bounded import collect_bounded, collect_if_small
from stockpot.operators.meals import get_recipe_amounts
from stockpot.operators.ordering import top_n_per_group, number_rows
from stockpot.operators.partitioning import repartition_for_compute
from stockpot.sources.ordered import SortedTable
from stockpot.storage import materialize, materialize_with_metric, materialize_sorted

MIN_GAIN = 1e-9
MAX_POOL_SIZE = 150_000

# Amounts are quantized on a logarithmic grid for Z-ordering, with this many bits per macro.
_GRID_BITS, _STEPS_PER_LOG_UNIT = 13, 128
# Each task keeps an LRU cache of cells, limited to this many recipes (160 MB).
_MAX_CACHED_RECIPES = 2**22
_PLAN_COLUMNS = [
    "request_id",
    "start_score",
    "targets",
    "recipe_ids",
    "amounts",
    "score",
]


class _Swap(NamedTuple):
    """A candidate recipe for a slot and the resulting plan score. Swaps are ordered so that the minimum is the best."""

    score: float
    slot: int = -1
    recipe_id: int = 0
    amounts: tuple[float, ...] = ()


class _CandidateRecipes(NamedTuple):
    """Recipe ids in ascending order and their amounts as a matrix with one row per macro."""

    ids: np.ndarray
    amounts: np.ndarray

    def best_for(self, plan: _PlanState, slot: int) -> _Swap:
        scores = score_deviations(
            self.amounts + plan.misses_without(slot), plan.targets
        )
        positions = self.ids.searchsorted(plan.ids) % len(self.ids)
        scores[positions[self.ids[positions] == plan.ids]] = np.inf
        best_index = scores.argmin()
        return _Swap(
            scores[best_index],
            slot,
            self.ids[best_index],
            tuple(self.amounts[:, best_index]),
        )

    def open(self) -> _CandidateRecipes:
        return self

    def best_swap(self, plan: _PlanState) -> _Swap:
        return (
            min(self.best_for(plan, slot) for slot in range(len(plan.ids)))
            if len(self.ids)
            else _Swap(plan.score)
        )


def _to_candidate_recipes(recipes: pa.Table) -> _CandidateRecipes:
    return _CandidateRecipes(
        np.asarray(recipes["recipe_id"]).copy(),
        to_matrix(recipes["amounts"], len(MACRO_WEIGHTS)).T.copy(),
    )


class _CellIndex(NamedTuple):
    """Recipes sorted by ``cell``, ``size`` per cell, with each cell's min and max amounts (one row per macro)."""

    table: SortedTable
    size: int
    low: np.ndarray
    high: np.ndarray

    def open(self) -> _CellSearcher:
        return _CellSearcher(self)


class _CellSearcher:
    """Searches a cell index within one task, caching recently read cells."""

    def __init__(self, index: _CellIndex):
        def read_cell(cell: int) -> _CandidateRecipes:
            return _to_candidate_recipes(
                pa.concat_tables(index.table.read(cell, cell + 1))
            )

        self._low = index.low
        self._high = index.high
        self._read = lru_cache(1 + _MAX_CACHED_RECIPES // index.size)(read_cell)

    def best_swap(self, plan: _PlanState) -> _Swap:
        """Search (slot, cell) pairs by ascending score lower bound, stopping once the bound exceeds the best score."""
        deviations = np.stack(
            [plan.misses_without(slot) for slot in range(len(plan.ids))], axis=1
        )
        min_deviations = np.minimum(
            np.maximum(self._low[:, None] + deviations, 0),
            self._high[:, None] + deviations,
        )
        lower_bounds = score_deviations(min_deviations, plan.targets).ravel()
        best = _Swap(plan.score)
        candidates = np.flatnonzero(lower_bounds < plan.score)
        for candidate in candidates[lower_bounds[candidates].argsort()]:
            if lower_bounds[candidate] > best.score:
                break
            slot, cell = divmod(int(candidate), self._low.shape[1])
            best = min(best, self._read(cell).best_for(plan, slot))
        return best


class _PlanState:
    """Mutable state of a plan during local search."""

    def __init__(self, row: dict):
        self.ids = np.array(row["recipe_ids"])
        self.amounts = np.array(row["amounts"])
        self.targets = np.array(row["targets"])
        self.score = row["score"]

    def misses_without(self, slot: int) -> np.ndarray:
        return (
            self.amounts[:slot].sum(axis=0)
            + self.amounts[slot + 1 :].sum(axis=0)
            - self.targets
        )[:, None]

    def try_swap(self, swap: _Swap) -> bool:
        """Apply the swap if it lowers the score by more than ``MIN_GAIN``, and return whether it was applied."""
        if not self.score - swap.score > MIN_GAIN:
            return False
        amounts = self.amounts.copy()
        amounts[swap.slot] = swap.amounts
        score = score_deviations(amounts.sum(axis=0) - self.targets, self.targets)
        if not self.score - score > MIN_GAIN:
            return False
        self.ids[swap.slot], self.amounts, self.score = swap.recipe_id, amounts, score
        return True


def _descend(plans: DataFrame, corpus: _CandidateRecipes | _CellIndex) -> DataFrame:
    """Repeatedly apply the best swap to each plan until its score is good or stops improving."""
    broadcast_corpus = plans.sparkSession.sparkContext.broadcast(corpus)

    def improve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        searcher = broadcast_corpus.value.open()

        def improve_plan(row: dict) -> dict:
            plan, improved = _PlanState(row), True
            while improved and plan.score >= GOOD_SCORE_THRESHOLD:
                improved = plan.try_swap(searcher.best_swap(plan))
            return row | {
                "recipe_ids": plan.ids,
                "amounts": plan.amounts.tolist(),
                "score": plan.score,
            }

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [improve_plan(row) for row in batch.to_pylist()], batch.schema
            )

    return repartition_for_compute(plans, "request_id").mapInArrow(
        improve_partition, plans.schema
    )


def _z_order(columns: list[str]) -> Column:
    """Interleave the bits of ``columns`` into a Z-order key, so rows close in all of them tend to sort together."""
    bit_exprs = (
        f"bigint(bit_get({column}, {bit}))"
        for bit in range(_GRID_BITS)
        for column in reversed(columns)
    )
    return F.expr(
        " | ".join(
            f"shiftleft({bit_expr}, {position})"
            for position, bit_expr in enumerate(bit_exprs)
        )
    )


def _build_cell_index(recipes: DataFrame, max_slots: int, max_cells: int) -> _CellIndex:
    """Z-order recipes into about sqrt(n) cells of equal size, regardless of skew in their amounts."""
    midpoint = 2 ** (_GRID_BITS - 1)
    quantize_sql = f"sign(amounts[{{0}}]) * least(log1p(abs(amounts[{{0}}])) * {_STEPS_PER_LOG_UNIT}, {midpoint - 1}) + {midpoint}"
    grid_columns = {
        macro: F.expr(quantize_sql.format(index)).cast("int")
        for index, macro in enumerate(MACRO_WEIGHTS)
    }
    # A recipe with a non-finite amount can never lower a score.
    finite = recipes.filter(
        "array_min(amounts) > double('-inf') AND array_max(amounts) < double('inf')"
    )
    # Recipes with identical amounts are interchangeable, so keeping one more than a plan can hold is enough.
    candidates = top_n_per_group(
        finite, ["amounts"], ["recipe_id"], max_slots + 1
    ).withColumns(grid_columns)
    with_z_order = materialize(
        candidates.select(
            "recipe_id", "amounts", _z_order(list(grid_columns)).alias("place")
        )
    )
    numbered, total = number_rows(with_z_order, "place", "recipe_id")
    cell_size = 1 + max(math.isqrt(total), total // max_cells)
    with_cell = numbered.selectExpr(
        f"pos div {cell_size} AS cell", "recipe_id", "amounts"
    )
    cell_bounds = with_cell.groupBy("cell").agg(
        F.expr(
            f"array({', '.join(f'min(amounts[{i}])' for i in range(len(MACRO_WEIGHTS)))}) AS low"
        ),
        F.expr(
            f"array({', '.join(f'max(amounts[{i}])' for i in range(len(MACRO_WEIGHTS)))}) AS high"
        ),
    )
    cell_bounds = collect_bounded(cell_bounds, max_cells, "The list of cells").sort_by(
        "cell"
    )
    low, high = (
        to_matrix(cell_bounds[bound], len(MACRO_WEIGHTS)).T.copy()
        for bound in ("low", "high")
    )
    return _CellIndex(
        materialize_sorted(with_cell, "cell", "recipe_id", group_rows=cell_size),
        cell_size,
        low,
        high,
    )


def improve_plans(
    plans: DataFrame, recipes: DataFrame, max_pool_size: int = MAX_POOL_SIZE
) -> DataFrame:
    """Swap meals until each plan's ``score`` is good or no single swap lowers it. ``start_score`` is the initial score."""
    plans = plans.withColumn("start_score", F.col("score")).select(_PLAN_COLUMNS)
    collected_recipes = collect_if_small(get_recipe_amounts(recipes), max_pool_size)
    if collected_recipes is not None:
        corpus = _to_candidate_recipes(collected_recipes.sort_by("recipe_id"))
    else:
        plans, max_slots = materialize_with_metric(
            plans, F.expr("coalesce(max(size(recipe_ids)), 0)")
        )
        corpus = _build_cell_index(
            get_recipe_amounts(recipes), max_slots, max_pool_size
        )
    return _descend(plans, corpus).select(
        "request_id", "start_score", "recipe_ids", "score"
    )
