"""A keyed permutation of ``range(count)`` as a column expression (Black and Rogaway 2002)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.llm.expressions import let

_NUM_ROUNDS = 8


def permute(index: Column, count: int, key: int) -> Column:
    """Map ``index``, from 0 to ``count - 1``, to its position in the permutation selected by ``key``.

    A Feistel network permutes the smallest near-square grid with at least ``count`` cells. Out-of-range results are
    handled by cycle walking: the network is reapplied until the value is in range. There are fewer out-of-range cells
    than the square root of ``count``, which bounds both how many values need cycle walking and the steps each takes.
    """
    height = math.isqrt(max(count, 1) - 1) + 1
    width = -(-max(count, 1) // height)

    def apply_round(cell: Column, round_number: Column) -> Column:
        row = F.call_function("div", cell, F.lit(width))
        column = cell % width
        shift = F.pmod(
            F.xxhash64(F.lit(key).cast("long"), round_number, column), F.lit(height)
        )
        return column * height + (row + shift) % height

    def apply_network(cell: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(_NUM_ROUNDS)), cell, apply_round)

    def cycle_walk(start: Column) -> Column:
        steps = F.array_repeat(start, height * width - count)
        end = F.aggregate(
            steps,
            start,
            lambda cell, _: F.when(cell < count, cell).otherwise(apply_network(cell)),
        )
        return F.when(start < count, start).otherwise(end)

    return let(apply_network(index.cast("long")), cycle_walk)
