"""Helpers for building column expressions over arrays within a row."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a literal of a nested type. It is parsed once, during plan optimization."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the exclusive prefix sums (or other fold starting at 0) of an integer array, followed by the total.

    Appending to an array copies it, so this scans small blocks first and then scans the block totals.
    """

    def scan(array: Column) -> Column:
        return F.aggregate(
            array,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(array, start, _SCAN_BLOCK_SIZE))
        )

    def apply_offset(block: Column, offset: Column) -> Column:
        return F.transform(
            F.slice(block, 1, _SCAN_BLOCK_SIZE), lambda x: combine(offset, x)
        )

    def merge_blocks(blocks: Column) -> Column:
        offsets = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(offsets, 1, F.size(blocks)), apply_offset)
        )

    return let(let(values, scan_blocks), merge_blocks)


def expand_struct(
    df: DataFrame, result: Column, passthrough: Column | None = None
) -> DataFrame:
    """Expand the structs ``passthrough`` (by default, all columns of ``df``) and ``result`` into top-level columns.

    ``result`` is evaluated only once, even if the output is filtered.
    """
    row = F.struct("*") if passthrough is None else passthrough
    nested_df = df.select(row.alias("row"), F.explode(F.array(result)).alias("result"))
    result_fields = nested_df.schema["result"].dataType.names
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in nested_df.select("row.*").drop(*result_fields).columns
    ]
    return nested_df.select(*passthrough_cols, "result.*")
