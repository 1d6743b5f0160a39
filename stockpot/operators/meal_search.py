"""Random search for meal plans. Sampling is deterministic: each draw is a seeded hash of the request and attempt."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpot.functions.arrays import from_matrix, to_matrix
from stockpot.functions.nutrition import (
    GOOD_SCORE_THRESHOLD,
    MACRO_WEIGHTS,
    plan_score,
    score_deviations,
)
from stockpot.operators.bounded import collect_if_small
from stockpot.operators.meals import get_recipe_amounts
from stockpot.operators.ordering import SEED, number_rows, random_key
from stockpot.operators.partitioning import repartition_for_compute
from stockpot.sources.ordered import SortedTable
from stockpot.storage import materialize_sorted

DEFAULT_ATTEMPTS = 5000
FEWEST_MEALS, MOST_MEALS = 3, 5
# The ids and amounts of this many recipes take 40 MB.
MAX_BROADCAST_RECIPES = 2**20
# Above the broadcast limit, each task reads one shard at a time. The amounts for one chunk of attempts take 80 MB.
SHARD_RECIPES, ATTEMPTS_AT_ONCE = 2**16, 2**19

_PLAN_KEY = ("request_id", "attempt")
_SLOTS = range(MOST_MEALS)
_EMPTY_SLOT = -1


def _sample_attempts(
    requests_df: DataFrame, num_recipes: int, num_attempts: int, seed: int
) -> DataFrame:
    """Return one row per request and attempt, with a recipe index per slot in ``positions``, sampled without replacement."""
    if num_attempts < 1:
        raise ValueError("A search needs at least one attempt")
    plan_size = FEWEST_MEALS + F.pmod(
        random_key("plan size", *_PLAN_KEY, seed=seed), MOST_MEALS - FEWEST_MEALS + 1
    )
    position_cols = {
        f"pos{k}": F.pmod(
            random_key(f"meal {k}", *_PLAN_KEY, seed=seed), max(1, num_recipes - k)
        )
        for k in _SLOTS
    }
    plans_df = repartition_for_compute(
        requests_df.filter(F.lit(num_recipes > 0)), "request_id"
    )
    plans_df = plans_df.withColumn(
        "attempt", F.expr(f"explode(sequence(1, {num_attempts}))")
    )
    plans_df = plans_df.withColumns(
        {"size": F.least(plan_size, F.lit(num_recipes)), **position_cols}
    )
    # Each draw indexes the remaining recipes. Shift it past earlier draws, in reverse order, to get an absolute index.
    for earlier_slot in reversed(_SLOTS[:-1]):
        later_slots = _SLOTS[earlier_slot + 1 :]
        plans_df = plans_df.withColumns(
            {
                f"pos{k}": F.expr(f"pos{k} + int(pos{k} >= pos{earlier_slot})")
                for k in later_slots
            }
        )
    positions_sql = ", ".join(
        f"if(size > {slot}, pos{slot}, {_EMPTY_SLOT})" for slot in _SLOTS
    )
    return plans_df.selectExpr(
        *requests_df.columns, "attempt", f"array({positions_sql}) AS positions"
    )


def _select_best_attempts(
    attempts: pa.RecordBatch | pa.Table, totals: np.ndarray
) -> list[int]:
    """Return the row index of each request's first attempt scoring below ``GOOD_SCORE_THRESHOLD``.

    Falls back to the lowest score, breaking ties by earliest attempt. NaN sorts last, as in Spark.
    """
    best_indices = []
    for row_indices in np.split(
        np.arange(len(attempts)), np.flatnonzero(np.diff(attempts["request_id"])) + 1
    ):
        targets = attempts["targets"][row_indices[0]].as_py()
        scores = np.nan_to_num(
            score_deviations((totals[row_indices] - targets).T, targets), nan=np.inf
        )
        best_indices.append(
            row_indices[np.where(scores < GOOD_SCORE_THRESHOLD, 0, scores).argmin()]
        )
    return best_indices


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _sum_amounts_from_shards(shards: SortedTable, positions: np.ndarray) -> np.ndarray:
    """Sum the recipe amounts for each row of ``positions`` in a single pass over the shards."""
    sorted_pos, meal_indices = np.divmod(
        np.sort(positions.T.ravel() * positions.size + np.arange(positions.size)),
        positions.size,
    )
    amounts = np.zeros((positions.size, len(MACRO_WEIGHTS)))
    for shard in shards.read():
        offset = shard["pos"][0].as_py()
        in_shard = slice(*sorted_pos.searchsorted([offset, offset + len(shard)]))
        amounts[meal_indices[in_shard]] = np.column_stack(
            [
                shard[macro].to_numpy()[sorted_pos[in_shard] - offset]
                for macro in MACRO_WEIGHTS
            ]
        )
    return sum(amounts.reshape(MOST_MEALS, -1, len(MACRO_WEIGHTS)))


def _shortlist_attempts(
    attempts_df: DataFrame, indexed_recipes_df: DataFrame
) -> DataFrame:
    """Keep each request's best attempt per chunk. Scoring runs map-side, so discarded attempts are never shuffled."""
    amounts_df = indexed_recipes_df.selectExpr(
        "pos",
        *(f"amounts[{index}] AS {macro}" for index, macro in enumerate(MACRO_WEIGHTS)),
    )
    shards = materialize_sorted(amounts_df, "pos", group_rows=SHARD_RECIPES)
    chunk_size = ATTEMPTS_AT_ONCE

    def shortlist_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for attempts in _coalesce_batches(batches, chunk_size):
            totals = _sum_amounts_from_shards(
                shards, to_matrix(attempts["positions"], MOST_MEALS)
            )
            yield from attempts.take(
                _select_best_attempts(attempts, totals)
            ).to_batches()

    return attempts_df.mapInArrow(shortlist_partition, attempts_df.schema)


def generate_random_plans(
    requests_df: DataFrame,
    recipes_df: DataFrame,
    num_attempts: int,
    seed: int = SEED,
    shortlist: bool = False,
) -> DataFrame:
    """Generate a random plan per request and 1-based ``attempt``, with sorted, distinct ``recipe_ids`` and ``totals``.

    Uses a single join on narrow rows, regardless of the number of recipes. Totals are summed in slot order.
    If ``shortlist`` is set, plans that rank below another plan for their request's ``targets`` may be pruned.
    """
    indexed_recipes_df, num_recipes = number_rows(
        get_recipe_amounts(recipes_df), "recipe_id"
    )
    attempts_df = _sample_attempts(requests_df, num_recipes, num_attempts, seed)
    if shortlist:
        attempts_df = _shortlist_attempts(attempts_df, indexed_recipes_df)
    slots_df = attempts_df.selectExpr("*", "posexplode(positions) AS (slot, pos)")
    # A left join stops Spark from broadcasting the slots, whose size it underestimates from the small requests table.
    meals_df = (
        slots_df.filter(f"pos != {_EMPTY_SLOT}")
        .join(indexed_recipes_df, "pos", "left")
        .repartition("request_id")
    )
    recipe_ids_sql = ", ".join(
        f"max(if(slot = {slot}, recipe_id, NULL))" for slot in _SLOTS
    )
    total_exprs = (
        " + ".join(f"sum(if(slot = {k}, amounts[{macro}], 0))" for k in _SLOTS)
        for macro in range(len(MACRO_WEIGHTS))
    )
    return meals_df.groupBy(*requests_df.columns, "attempt").agg(
        F.expr(f"sort_array(array_compact(array({recipe_ids_sql}))) AS recipe_ids"),
        F.expr(f"array({', '.join(total_exprs)}) AS totals"),
    )


def _generate_best_plans(
    targets_df: DataFrame, recipes: pa.Table, num_attempts: int, seed: int
) -> DataFrame:
    """Vectorized, broadcast variant of :func:`generate_random_plans` that emits each request's best plan per batch."""
    amounts = np.vstack(
        [
            to_matrix(recipes["amounts"], len(MACRO_WEIGHTS)),
            np.zeros(len(MACRO_WEIGHTS)),
        ]
    )
    recipes_broadcast = targets_df.sparkSession.sparkContext.broadcast(
        (np.asarray(recipes["recipe_id"]), amounts)
    )

    def select_best_plans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        recipe_ids, amounts_by_position = recipes_broadcast.value
        for batch in batches:
            positions = to_matrix(batch["positions"], MOST_MEALS)
            totals = sum(
                amounts_by_position[slot_positions] for slot_positions in positions.T
            )
            best_indices = _select_best_attempts(batch, totals)
            best_recipe_ids = pa.array(
                [
                    np.sort(recipe_ids[row[row != _EMPTY_SLOT]])
                    for row in positions[best_indices]
                ]
            )
            plans = (
                batch.drop_columns("positions")
                .take(best_indices)
                .append_column("recipe_ids", best_recipe_ids)
            )
            yield plans.append_column("totals", from_matrix(totals[best_indices]))

    schema = f"{targets_df.schema.toDDL()}, attempt int, recipe_ids array<bigint>, totals array<double>"
    return _sample_attempts(targets_df, len(recipes), num_attempts, seed).mapInArrow(
        select_best_plans, schema
    )


def search_plans(
    targets_df: DataFrame,
    recipes_df: DataFrame,
    num_attempts: int = DEFAULT_ATTEMPTS,
    seed: int = SEED,
) -> DataFrame:
    """For each ``request_id, targets`` row, return the first random plan with ``score`` below ``GOOD_SCORE_THRESHOLD``.

    Falls back to the lowest-scoring plan, breaking ties by earliest attempt.
    """
    collected_recipes = collect_if_small(
        get_recipe_amounts(recipes_df), MAX_BROADCAST_RECIPES
    )
    if collected_recipes is None:
        plans_df = generate_random_plans(
            targets_df, recipes_df, num_attempts, seed, shortlist=True
        )
    else:
        plans_df = _generate_best_plans(
            targets_df, collected_recipes.sort_by("recipe_id"), num_attempts, seed
        )
    sort_key_sql = f"struct(if(score < {GOOD_SCORE_THRESHOLD}, 0, score), attempt)"
    return (
        plans_df.withColumn("score", plan_score())
        .groupBy("request_id")
        .agg(
            F.expr(
                f"min_by(struct(targets, attempt, recipe_ids, totals, score), {sort_key_sql}) AS plan"
            )
        )
        .select("request_id", "plan.*")
    )
